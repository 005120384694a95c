"""Read and write well-formed CSV files with headers using Spark's built-in CSV data source."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from traitmill.functions.names import quote_identifier

# Escape embedded quotes by doubling them, and preserve leading and trailing whitespace.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read CSV files with a header row.

    If given, `schema` is validated against each header. Otherwise, it is inferred in an extra pass.
    `multiline` allows line breaks in quoted fields but limits parallelism to one task per file.
    """
    options = {"header": True, "enforceSchema": False, "multiLine": multiline}
    reader = spark.read.options(**CSV_DIALECT, **options)
    return reader.csv(path, schema=schema, inferSchema=schema is None)


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with headers, overwriting existing output. Doubles keep full precision."""
    df.write.options(**CSV_DIALECT).csv(path, mode="overwrite", header=True)


def read_score_table(
    spark: SparkSession, path: str, key_column: str, score_columns: Sequence[str]
) -> DataFrame:
    """Read an exported CSV table with a bigint key column and double score columns."""
    fields = [
        f"{quote_identifier(key_column)} bigint",
        *(f"{quote_identifier(name)} double" for name in score_columns),
    ]
    return read_csv(spark, path, ", ".join(fields))


def export_scores(
    df: DataFrame, path: str, key_column: str, score_columns: Sequence[str]
) -> DataFrame:
    """Write the key and score columns as CSV and read them back."""
    write_csv(df.select(key_column, *score_columns), path)
    return read_score_table(df.sparkSession, path, key_column, score_columns)

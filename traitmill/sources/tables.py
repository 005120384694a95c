"""Read and write Parquet tables. Input tables are stored at `<data_dir>/<name>.parquet`."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from traitmill.catalog import ANALYSIS_SCHEMA, SCORES
from traitmill.runtime import run_concurrently
from traitmill.sources.csv_lines import LINES_SCHEMA

_SCORES_SCHEMA = ", ".join(f"{name} double" for name in SCORES)
_LOG_SCHEMA = (
    "prediction_id bigint, run_id bigint, model string, "
    "label {value}, prediction {value}, scored_at timestamp"
)

SCHEMAS = {
    "associations": f"record_id bigint, {ANALYSIS_SCHEMA}",
    "association_feed": (
        f"feed_id bigint, {ANALYSIS_SCHEMA}, added_at timestamp, released_at timestamp"
    ),
    "catalog_lines": LINES_SCHEMA,
    "panel_lines": LINES_SCHEMA,
    "reduced_features": f"row_id bigint, {_SCORES_SCHEMA}, disease_trait string",
    "regression_predictions": _LOG_SCHEMA.format(value="double"),
    "trait_predictions": _LOG_SCHEMA.format(value="string"),
    "network_weights": "layer string, from_unit int, to_unit int, weight double",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table, which may be a single file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, which covers only the columns the jobs use."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_whole_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of a table using the schema stored in its Parquet files."""
    return spark.read.parquet(table_path(data_dir, name))


def write_table(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a Parquet table, overwriting existing output, and read it back."""
    writer = rows.write.partitionBy(*partition_by).option(
        "partitionOverwriteMode", "static"
    )
    writer.parquet(path, mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_tables(output_dir: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Write the tables concurrently to `<output_dir>/<name>` and read them back, keyed by name."""
    spark = next(iter(tables.values())).sparkSession
    writes = [
        partial(write_table, df, f"{output_dir}/{name}") for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, *writes)))

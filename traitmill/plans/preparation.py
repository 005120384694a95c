"""Transform raw catalogue CSV into cleaned records and principal component scores.

An input path points to CSV files with headers or a Parquet table of their lines. Fields are
resolved by name from each file's own header.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from traitmill.catalog import (
    ANALYSIS_COLUMNS,
    ANALYSIS_FIELDS,
    CATALOG_HEADER,
    PREDICTOR_COLUMNS,
    REQUIRED_COLUMNS,
    SCORES,
    TRAIT,
)
from traitmill.functions.numeric import percentage
from traitmill.operators.classes import class_counts, class_shares
from traitmill.operators.cleaning import (
    deduplicate_rows,
    drop_incomplete,
    unusable_rows,
    usable_rows,
)
from traitmill.operators.profiling import missing_by_stage
from traitmill.operators.reduction import fit_and_reduce, fit_reduction
from traitmill.runtime import (
    materialize_with_metrics,
    materialize_as_parquet,
    run_concurrently,
)
from traitmill.sources.csv_files import export_scores
from traitmill.sources.csv_lines import parse_lines, read_lines_with_layouts
from traitmill.sources.tables import write_table, write_tables

_log = logging.getLogger(__name__)

LINE_KEY = "line_id"
REDUCED_TABLE = "reduced_table"


def read_records(spark: SparkSession, input_path: str) -> DataFrame:
    """Parse each data line into `line_id` and the typed analysis columns."""
    records = parse_lines(
        *read_lines_with_layouts(spark, input_path, ANALYSIS_FIELDS, CATALOG_HEADER)
    )
    _log.info("Selected columns and their types: %s", records.drop(LINE_KEY).dtypes)
    return records


def clean_records(records: DataFrame, key: str | None = None) -> DataFrame:
    """Drop incomplete records and deduplicate, keeping the smallest `key` and adding `n_copies`."""
    return deduplicate_rows(
        drop_incomplete(records, REQUIRED_COLUMNS), ANALYSIS_COLUMNS, key
    )


def encodable_records(records: DataFrame, key: str | None = None) -> DataFrame:
    """Drop records with a null, NaN or infinity and deduplicate, keeping the smallest `key`."""
    valid_df = usable_rows(records, ANALYSIS_COLUMNS)
    return deduplicate_rows(valid_df, ANALYSIS_COLUMNS, key).drop("n_copies")


def trait_shares(spark: SparkSession, input_path: str) -> DataFrame:
    """Return each trait's row count and percentage after dropping incomplete and duplicate rows."""
    counts = class_counts(clean_records(read_records(spark, input_path)), TRAIT)
    counts, totals = materialize_with_metrics(
        counts, n_rows=F.sum("n_rows"), n_classes=count("*")
    )
    n_rows = totals["n_rows"] or 0
    _log.info("%d cleaned rows in %d classes", n_rows, totals["n_classes"])
    return counts.withColumn("percentage", percentage(col("n_rows"), lit(n_rows)))


def cleaning_report(spark: SparkSession, input_path: str) -> DataFrame:
    """Count rows and missing values per column, before and after each cleaning stage."""
    deduplicated_df = deduplicate_rows(
        read_records(spark, input_path), ANALYSIS_COLUMNS
    )
    return missing_by_stage(deduplicated_df, ANALYSIS_COLUMNS, REQUIRED_COLUMNS)


def read_distinct_records(spark: SparkSession, input_path: str) -> DataFrame:
    """Apply `deduplicate_rows` and materialize the result so the input is parsed only once."""
    return materialize_as_parquet(
        deduplicate_rows(read_records(spark, input_path), ANALYSIS_COLUMNS, LINE_KEY)
    )


def write_cleaning_reports(deduplicated_df: DataFrame, output_path: str) -> None:
    """Write `missing_cells`, `trait_shares`, and the rows that cannot be encoded as `set_aside`."""
    write_tables(
        output_path,
        missing_cells=missing_by_stage(
            deduplicated_df, ANALYSIS_COLUMNS, REQUIRED_COLUMNS
        ),
        trait_shares=class_shares(
            drop_incomplete(deduplicated_df, REQUIRED_COLUMNS), TRAIT
        ),
        set_aside=unusable_rows(deduplicated_df, ANALYSIS_COLUMNS),
    )


def reduce_records(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    process_scores: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Run PCA on all analysis columns, including the trait, and return the processed scores.

    `process_scores` receives `line_id`, the trait and the component scores. The cleaning reports
    and `variance_spectrum` are written concurrently.
    """
    deduplicated_df = read_distinct_records(spark, input_path)

    def reduce_and_process() -> DataFrame:
        valid_df = usable_rows(deduplicated_df, ANALYSIS_COLUMNS)
        reduction, scores = fit_and_reduce(
            valid_df, ANALYSIS_COLUMNS, keep=[LINE_KEY, TRAIT]
        )
        _log.info(
            "%d components keep 95%% of the variance", reduction.axes.count_for(0.95)
        )
        spectrum = reduction.axes.spectrum(spark)
        path = f"{output_path}/variance_spectrum"
        return run_concurrently(
            spark, lambda: process_scores(scores), lambda: write_table(spectrum, path)
        )[0]

    return run_concurrently(
        spark,
        reduce_and_process,
        lambda: write_cleaning_reports(deduplicated_df, output_path),
    )[0]


def export_reduced_table(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Run the preparation job: write the scores as CSV to `reduced_table` and read them back."""
    path = f"{output_path}/{REDUCED_TABLE}"
    return reduce_records(
        spark,
        input_path,
        output_path,
        lambda scores: export_scores(scores, path, LINE_KEY, SCORES),
    )


def save_reduction(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Fit a PCA model on a Parquet catalogue, save it, and return its variance spectrum.

    The trait is excluded so the model can transform records whose trait is to be predicted.
    """
    records = materialize_as_parquet(encodable_records(spark.read.parquet(input_path)))
    reduction = fit_reduction(records, PREDICTOR_COLUMNS)
    reduction.save(output_path)
    return reduction.axes.spectrum(spark)

"""Queries for CSV ingestion, validation and export."""

from pyspark.sql import DataFrame, SparkSession

from traitmill.catalog import CATALOG_HEADER, SCORES
from traitmill.plans import preparation
from traitmill.plans.ingest import ingest_catalog
from traitmill.queries.inputs import ROW_KEY
from traitmill.runtime import new_scratch_path
from traitmill.sources.csv_files import export_scores
from traitmill.sources.csv_lines import infer_types, read_lines
from traitmill.sources.tables import read_table, table_path


def csv_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each field in the raw catalogue files from all of its values."""
    return infer_types(
        read_lines(spark, table_path(data_dir, "catalog_lines")), CATALOG_HEADER[0]
    )


def csv_select_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw catalogue lines into typed analysis columns, with null for unparseable values."""
    return preparation.read_records(spark, table_path(data_dir, "catalog_lines"))


def csv_ingest_validated(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the raw catalogue and return each line's status, with typed fields for valid lines."""
    output_dir = output or new_scratch_path(spark, "ingest")
    return ingest_catalog(spark, table_path(data_dir, "catalog_lines"), output_dir)


def catalog_to_trait_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw catalogue's trait distribution, excluding incomplete and duplicate rows."""
    return preparation.trait_shares(spark, table_path(data_dir, "catalog_lines"))


def catalog_to_cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw catalogue's rows and missing values per column at each cleaning stage."""
    return preparation.cleaning_report(spark, table_path(data_dir, "catalog_lines"))


def catalog_to_reduced_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the raw catalogue's eleven PCA scores, export them to CSV and read them back."""
    input_path = table_path(data_dir, "catalog_lines")
    output_dir = output or new_scratch_path(spark, "preparation")
    return preparation.export_reduced_table(spark, input_path, output_dir)


def reduced_table_export_reload(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the reduced table to CSV with a header and reload it without loss of precision."""
    reduced_df = read_table(spark, data_dir, "reduced_features")
    return export_scores(
        reduced_df, output or new_scratch_path(spark, "export"), ROW_KEY, SCORES
    )

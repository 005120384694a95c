"""Profiling queries for the typed catalogue: schema, ranges, cardinality and missing values."""

from pyspark.sql import DataFrame, SparkSession

from traitmill.catalog import ANALYSIS_COLUMNS, TEXT_COLUMNS
from traitmill.operators import profiling, sketches
from traitmill.queries.inputs import RECORD_KEY
from traitmill.sources.tables import read_table, read_whole_table


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue's row and column counts, and each column's type and feature role."""
    return profiling.describe_table(read_whole_table(spark, data_dir, "associations"))


def numeric_column_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each numeric column's finite range for scaling, and its null and non-finite counts."""
    return profiling.numeric_ranges(read_whole_table(spark, data_dir, "associations"))


def categorical_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each categorical column's cardinality, which determines its dictionary size."""
    return profiling.category_cardinality(
        read_whole_table(spark, data_dir, "associations")
    )


def missing_cell_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag missing values, including placeholders, in each record's analysis columns."""
    catalog_df = read_table(spark, data_dir, "associations")
    return profiling.missing_flags(catalog_df, ANALYSIS_COLUMNS, keep=[RECORD_KEY])


def missing_profile_by_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each column's missing values by kind, including those a null filter would not catch."""
    return profiling.missing_profile(
        read_table(spark, data_dir, "associations"), ANALYSIS_COLUMNS
    )


def approximate_category_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a low-cost approximate distinct count for each text column."""
    catalog_df = read_table(spark, data_dir, "associations")
    return sketches.approximate_cardinality(catalog_df, TEXT_COLUMNS)


def approximate_frequent_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate counts of values with a frequency of at least 1% in each text column."""
    return sketches.frequent_categories(
        read_table(spark, data_dir, "associations"), TEXT_COLUMNS
    )

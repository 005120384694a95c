"""Queries for catalogue cleaning, per-trait row loss and incremental merges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, nanvl

from traitmill.catalog import ANALYSIS_COLUMNS, REQUIRED_COLUMNS, TRAIT
from traitmill.operators.classes import cleaning_loss, imbalance_summary
from traitmill.operators.cleaning import drop_incomplete
from traitmill.operators.ordering import preview
from traitmill.plans.merge import open_clean_table, merge_feed, store_catalog
from traitmill.plans.preparation import clean_records
from traitmill.queries.inputs import RECORD_KEY
from traitmill.runtime import new_scratch_path
from traitmill.sources.tables import read_table, write_table


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the analysis columns of records with no nulls in the required columns."""
    return drop_incomplete(
        read_table(spark, data_dir, "associations"), REQUIRED_COLUMNS
    )


def clean_distinct_associations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the complete, deduplicated associations with their occurrence counts."""
    cleaned_df = clean_records(read_table(spark, data_dir, "associations"), RECORD_KEY)
    return write_table(cleaned_df, output or new_scratch_path(spark, "cleaned"))


def preview_strongest_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most significant associations in the cleaned catalogue."""
    cleaned_df = clean_records(read_table(spark, data_dir, "associations"), RECORD_KEY)
    significance_order = nanvl("pvalue_mlog", lit(None)).desc_nulls_last()
    return preview(cleaned_df.drop("n_copies"), 20, [significance_order, RECORD_KEY])


def trait_imbalance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the number of traits and their class imbalance in the cleaned catalogue."""
    return imbalance_summary(
        clean_records(read_table(spark, data_dir, "associations")), TRAIT
    )


def cleaning_loss_by_trait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare trait counts and percentages before and after cleaning, including dropped traits."""
    catalog_df = read_table(spark, data_dir, "associations")
    return cleaning_loss(catalog_df, TRAIT, ANALYSIS_COLUMNS, REQUIRED_COLUMNS)


def merge_feed_into_clean_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the cleaned catalogue, merge in the feed records and return the merged table."""
    table = open_clean_table(spark, output or new_scratch_path(spark, "merged"))
    store_catalog(table, read_table(spark, data_dir, "associations"))
    merge_feed(table, read_table(spark, data_dir, "association_feed"))
    return table.read()

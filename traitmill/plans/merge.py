"""Maintain the cleaned catalogue table by upserting newly released records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traitmill.catalog import ANALYSIS_COLUMNS, ANALYSIS_SCHEMA, REQUIRED_COLUMNS
from traitmill.functions.dates import utc_date
from traitmill.operators.cleaning import drop_incomplete
from traitmill.plans.preparation import clean_records
from traitmill.sources.keyed_table import KeyedTable


def open_clean_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table at `path`: one row per association, with its `origin` and `first_release`."""
    schema = f"{ANALYSIS_SCHEMA}, origin string, first_release date"
    return KeyedTable(spark, path, schema, ANALYSIS_COLUMNS)


def store_catalog(table: KeyedTable, associations: DataFrame) -> None:
    """Overwrite the table with the catalogue's complete, deduplicated associations."""
    cleaned_df = clean_records(associations).select(*ANALYSIS_COLUMNS)
    table.replace(
        cleaned_df.selectExpr("*", "'catalog' AS origin", "date(NULL) AS first_release")
    )


def merge_feed(table: KeyedTable, feed: DataFrame) -> None:
    """Upsert the feed's associations, keeping the earliest `first_release` for each.

    Only new or changed rows are written, and the stored analysis columns are not read. The merge is
    idempotent, and its result does not depend on how the records are batched or ordered.
    """
    releases = drop_incomplete(feed, REQUIRED_COLUMNS).groupBy(*ANALYSIS_COLUMNS)
    releases = releases.agg(F.min(utc_date("released_at")).alias("released_on"))
    upsert_condition = "origin IS NULL OR coalesce(released_on < first_release, released_on IS NOT NULL)"
    changes = table.with_stored(releases, "origin", "first_release").filter(
        upsert_condition
    )
    value_exprs = "coalesce(origin, 'feed') AS origin", "released_on AS first_release"
    table.upsert(changes.selectExpr(*ANALYSIS_COLUMNS, *value_exprs))


def store_catalog_at(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Initialize a cleaned table at the output path from a Parquet catalogue, and return it."""
    table = open_clean_table(spark, output_path)
    store_catalog(table, spark.read.parquet(input_path))
    return table.read()


def merge_feed_at(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Merge a Parquet feed into the cleaned table at the output path, and return that table."""
    table = open_clean_table(spark, output_path)
    merge_feed(table, spark.read.parquet(input_path))
    return table.read()

"""Queries for train/test splits, sampling, and split coverage of rare traits and categories."""

from pyspark.sql import DataFrame, SparkSession

from traitmill.catalog import TEXT_COLUMNS, TRAIT
from traitmill.operators import splitting
from traitmill.queries.inputs import (
    RECORD_KEY,
    ROW_KEY,
    encodable_catalog,
    regression_rows,
)
from traitmill.runtime import materialize
from traitmill.sources.tables import read_table


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign records to an exact, deterministic 80/20 train/test split."""
    catalog_df = read_table(spark, data_dir, "associations").select(RECORD_KEY)
    return splitting.exact_split(catalog_df, RECORD_KEY).rows


def train_validation_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reduced row's subset and position in a 64/16/20 train/validation/test split."""
    return splitting.three_way_split(
        regression_rows(spark, data_dir).select(ROW_KEY), ROW_KEY
    )


def approximate_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign records to an approximate 80/20 split that remains stable as the catalogue grows."""
    catalog_df = read_table(spark, data_dir, "associations").select(RECORD_KEY, TRAIT)
    return splitting.stable_split(catalog_df, RECORD_KEY)


def subsample_tenth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 10% sample of the reduced table for prototyping slow models."""
    return splitting.subsample(
        read_table(spark, data_dir, "reduced_features"), ROW_KEY, 0.1
    )


def split_trait_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count training and test rows per trait to identify traits absent from the training set."""
    catalog_df = materialize(
        encodable_catalog(spark, data_dir).select(RECORD_KEY, TRAIT)
    )
    return splitting.class_coverage(
        splitting.exact_split(catalog_df, RECORD_KEY), TRAIT
    )


def split_unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each text column, count test rows whose category is absent from the training set."""
    catalog_df = materialize(
        encodable_catalog(spark, data_dir).select(RECORD_KEY, *TEXT_COLUMNS)
    )
    return splitting.unseen_categories(
        splitting.exact_split(catalog_df, RECORD_KEY), TEXT_COLUMNS
    )

"""Queries for same-trait nearest neighbours and SMOTE class balancing."""

from pyspark.sql import DataFrame, SparkSession

from traitmill.catalog import FEATURES, TRAIT
from traitmill.operators.balancing import (
    balanced_sizes,
    minority_neighbours,
    planned_sizes,
    smote,
)
from traitmill.plans.balancing import balance_panel
from traitmill.queries.inputs import ROW_KEY, classification_rows, encodable_catalog
from traitmill.runtime import new_scratch_path
from traitmill.sources.tables import table_path


def same_trait_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest same-trait neighbours of each row outside the majority class."""
    return minority_neighbours(
        classification_rows(spark, data_dir), ROW_KEY, FEATURES, TRAIT
    )


def approximate_same_trait_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate `same_trait_neighbours` with high recall, within twice the exact distances."""
    df = classification_rows(spark, data_dir)
    return minority_neighbours(df, ROW_KEY, FEATURES, TRAIT, stretch=2.0)


def smote_balanced_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oversample the PCA-reduced rows with SMOTE so each trait matches the majority class size."""
    return smote(classification_rows(spark, data_dir), ROW_KEY, FEATURES, TRAIT).drop(
        "copy_number"
    )


def balanced_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count original and synthetic rows per trait in the balanced, PCA-reduced table."""
    return balanced_sizes(smote_balanced_rows(spark, data_dir), TRAIT)


def smote_class_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class sizes that balancing the full catalogue would produce, to estimate cost."""
    return planned_sizes(encodable_catalog(spark, data_dir), TRAIT)


def panel_to_balanced_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply PCA and SMOTE to the raw trait panel and return a summary per trait and component."""
    output_path = output or new_scratch_path(spark, "balancing")
    return balance_panel(spark, table_path(data_dir, "panel_lines"), output_path)

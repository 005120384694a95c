"""Input loaders shared by multiple queries."""

from pyspark.sql import DataFrame, SparkSession

from traitmill.catalog import FEATURES, SCORES, TRAIT
from traitmill.models.network import Network
from traitmill.operators.cleaning import usable_rows
from traitmill.plans.preparation import encodable_records
from traitmill.sources.tables import read_table

RECORD_KEY = "record_id"
ROW_KEY = "row_id"


def encodable_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the deduplicated associations that have no null, NaN or infinite values."""
    return encodable_records(read_table(spark, data_dir, "associations"), RECORD_KEY)


def regression_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the reduced rows whose PCA scores are all finite."""
    return usable_rows(read_table(spark, data_dir, "reduced_features"), SCORES).drop(
        TRAIT
    )


def classification_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the reduced rows with finite features and a non-null trait."""
    reduced_df = read_table(spark, data_dir, "reduced_features").select(
        ROW_KEY, *FEATURES, TRAIT
    )
    return usable_rows(reduced_df, [*FEATURES, TRAIT])


def load_network(spark: SparkSession, data_dir: str) -> Network:
    """Load the convolutional network from the weights table in `data_dir`."""
    return Network.from_table(read_table(spark, data_dir, "network_weights"), FEATURES)

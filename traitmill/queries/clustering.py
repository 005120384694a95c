"""K-means clustering (k=3) of principal component scores. The trait is not used as a feature."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from traitmill.catalog import FEATURES, TRAIT
from traitmill.models.kmeans import KMeansModel, fit_kmeans
from traitmill.models.training import TrainingSet
from traitmill.operators.cleaning import usable_rows
from traitmill.plans.balancing import cluster_panel
from traitmill.queries.inputs import ROW_KEY
from traitmill.runtime import new_scratch_path
from traitmill.sources.tables import read_table, table_path


def _fit(spark: SparkSession, data_dir: str) -> tuple[DataFrame, KMeansModel]:
    features_df = usable_rows(read_table(spark, data_dir, "reduced_features"), FEATURES)
    return features_df, fit_kmeans(
        TrainingSet(features_df, features_df.count(), ROW_KEY, FEATURES)
    )


def kmeans_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, dispersion and centroid of each cluster."""
    features_df, model = _fit(spark, data_dir)
    return model.summary(features_df)


def kmeans_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reduced row's trait, assigned cluster and distance to the centroid."""
    features_df, model = _fit(spark, data_dir)
    return model.transform(features_df).select(ROW_KEY, TRAIT, "cluster", "distance")


def cluster_trait_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by cluster and trait to show how well clusters align with traits."""
    grouped = kmeans_assignments(spark, data_dir).groupBy("cluster", TRAIT)
    return grouped.agg(count("*").alias("n_rows"))


def panel_to_trait_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Reduce, balance and cluster the raw trait panel, returning each row's cluster and trait."""
    input_path = table_path(data_dir, "panel_lines")
    return cluster_panel(
        spark, input_path, output or new_scratch_path(spark, "clustering")
    )

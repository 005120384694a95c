"""Jobs that balance the trait classes of a PCA-reduced panel and cluster the balanced rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, posexplode

from traitmill.catalog import FEATURES, TRAIT
from traitmill.models.kmeans import fit_kmeans
from traitmill.models.training import TrainingSet
from traitmill.operators.balancing import balanced_key, smote
from traitmill.operators.charts import pair_density
from traitmill.operators.columns import feature_vector
from traitmill.plans.options import ModelOptions
from traitmill.plans.preparation import LINE_KEY, reduce_records
from traitmill.runtime import materialize
from traitmill.sources.tables import write_table, write_tables

BALANCED_KEY = "row_key"


def balanced_rows(df: DataFrame, key: str, options: ModelOptions) -> DataFrame:
    """Apply `smote` to rows of component scores and traits, and add a unique `row_key`."""
    oversampled_df = smote(
        df, key, FEATURES, TRAIT, options.neighbours, options.seed, options.stretch
    )
    return oversampled_df.withColumn(BALANCED_KEY, balanced_key())


def write_balanced_table(
    spark: SparkSession, input_path: str, output_path: str, options: ModelOptions
) -> DataFrame:
    """Apply PCA to raw records, oversample each trait to the majority size, and write `balanced`."""

    def balance_and_write(scores: DataFrame) -> DataFrame:
        scores = materialize(scores.select(LINE_KEY, TRAIT, *FEATURES))
        return write_table(
            balanced_rows(scores, LINE_KEY, options), f"{output_path}/balanced"
        )

    return reduce_records(spark, input_path, output_path, balance_and_write)


def balance_panel(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    options: ModelOptions = ModelOptions(),
) -> DataFrame:
    """Run the balancing job: write `balanced`, `pair_density` and `summary`; return the summary.

    The summary has the row counts and the min, max and mean score for each trait and component.
    """
    balanced_df = write_balanced_table(spark, input_path, output_path, options)
    exploded_scores = posexplode(feature_vector(FEATURES)).alias("position", "score")
    summary = (
        balanced_df.select(TRAIT, "is_synthetic", exploded_scores)
        .groupBy(TRAIT, expr("position + 1 AS component"))
        .agg(
            expr("count_if(NOT is_synthetic) AS original_rows"),
            expr("count_if(is_synthetic) AS synthetic_rows"),
            F.min("score").alias("min_score"),
            F.max("score").alias("max_score"),
            # Clamp the mean: for equal scores, floating-point error could put it out of range.
            expr("least(greatest(avg(score), min(score)), max(score)) AS mean_score"),
        )
    )
    density = pair_density(balanced_df, FEATURES, TRAIT)
    return write_tables(output_path, summary=summary, pair_density=density)["summary"]


def cluster_panel(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    options: ModelOptions = ModelOptions(),
) -> DataFrame:
    """Cluster the balanced rows, then write and return `clusters`: each row's cluster and trait."""
    balanced_df = write_balanced_table(spark, input_path, output_path, options)
    training_set = TrainingSet(balanced_df, balanced_df.count(), BALANCED_KEY, FEATURES)
    model = fit_kmeans(training_set, options.clusters, seed=options.seed)
    line_id_expr = f"if(is_synthetic, NULL, base_id) AS {LINE_KEY}"
    assignments = model.transform(balanced_df).selectExpr(
        line_id_expr, "is_synthetic", TRAIT, "cluster", *FEATURES
    )
    return write_table(assignments, f"{output_path}/clusters")

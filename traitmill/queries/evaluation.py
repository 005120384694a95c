"""Evaluation metrics for logged predictions, and data for scatter and pair plots."""

from pyspark.sql import DataFrame, SparkSession

from traitmill.catalog import FEATURES, TRAIT
from traitmill.operators import charts, metrics
from traitmill.queries.inputs import classification_rows
from traitmill.sources.tables import read_table

_RUN_AND_MODEL = ("run_id", "model")


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MSE, RMSE, MAE and R squared for each run and model."""
    predictions_df = read_table(spark, data_dir, "regression_predictions")
    predictions_df = metrics.remove_label_offsets(predictions_df, _RUN_AND_MODEL)
    return metrics.regression_scores(predictions_df, _RUN_AND_MODEL).drop(
        "label_variance"
    )


def regressor_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank regressors by held-out error within each run and summarise the ranks per model."""
    predictions_df = read_table(spark, data_dir, "regression_predictions")
    return metrics.rank_models(predictions_df, *_RUN_AND_MODEL)


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and weighted precision, recall and F1 for each run and model."""
    predictions_df = read_table(spark, data_dir, "trait_predictions")
    return metrics.classification_scores(predictions_df, _RUN_AND_MODEL)


def per_trait_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 per trait, since weighted metrics can mask rare traits."""
    predictions_df = read_table(spark, data_dir, "trait_predictions")
    metrics_df = metrics.class_scores(
        metrics.class_outcome_counts(predictions_df, _RUN_AND_MODEL)
    )
    return metrics_df.withColumnRenamed("class_name", TRAIT)


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trait confusion matrix for each run and model."""
    predictions_df = read_table(spark, data_dir, "trait_predictions")
    return metrics.confusion_matrix(predictions_df, _RUN_AND_MODEL)


def actual_vs_predicted_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 20x20 histogram of actual versus predicted values for each run and model."""
    predictions_df = read_table(spark, data_dir, "regression_predictions")
    return charts.actual_vs_predicted(predictions_df, _RUN_AND_MODEL)


def pair_density_by_trait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-trait histograms of each feature and joint histograms of each feature pair."""
    return charts.pair_density(classification_rows(spark, data_dir), FEATURES, TRAIT)

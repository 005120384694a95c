"""Queries that run each streaming job over all data currently available in its source table."""

from pyspark.sql import DataFrame, SparkSession

from traitmill.plans.preparation import save_reduction
from traitmill.queries.inputs import load_network
from traitmill.runtime import new_scratch_path
from traitmill.sources.tables import SCHEMAS, table_path
from traitmill.streaming import feed, monitoring, scoring
from traitmill.streaming.ingest import ingest_new_files
from traitmill.streaming.job import parquet_stream


def _stream(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return parquet_stream(spark, table_path(data_dir, table_name), SCHEMAS[table_name])


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest catalogue lines incrementally and return ingestion counts per file."""
    input_path = table_path(data_dir, "catalog_lines")
    return ingest_new_files(
        spark, input_path, output or new_scratch_path(spark, "ingest")
    )


def stream_clean_distinct(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the feed stream, emitting each complete association exactly once."""
    feed_df = _stream(spark, data_dir, "association_feed")
    return feed.clean_feed(
        feed_df, output or new_scratch_path(spark, "clean_feed")
    ).catch_up()


def stream_trait_shares(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute each trait's row count and percentage in the cleaned feed stream."""
    feed_df = _stream(spark, data_dir, "association_feed")
    return feed.track_trait_shares(
        feed_df, output or new_scratch_path(spark, "trait_shares")
    ).catch_up()


def stream_missing_by_week(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count missing values in the feed stream by column and week of entry."""
    feed_df = _stream(spark, data_dir, "association_feed")
    output_dir = output or new_scratch_path(spark, "missing_cells")
    return feed.track_missing_by_week(feed_df, output_dir).catch_up()


def stream_reduce_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute PCA scores for the feed stream using a model fitted once on the catalogue."""
    output_dir = output or new_scratch_path(spark, "reduce_feed")
    save_reduction(spark, table_path(data_dir, "associations"), f"{output_dir}/model")
    feed_df = _stream(spark, data_dir, "association_feed")
    return feed.reduce_feed(feed_df, f"{output_dir}/model", output_dir).catch_up()


def stream_cnn_scoring(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score the stream of reduced features with the saved CNN."""
    reduced_df = _stream(spark, data_dir, "reduced_features")
    model = load_network(spark, data_dir)
    output_dir = output or new_scratch_path(spark, "scoring")
    return scoring.score_with_network(reduced_df, model, output_dir).catch_up()


def stream_linear_refit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refit and return the least-squares coefficients over all reduced rows received so far."""
    reduced_df = _stream(spark, data_dir, "reduced_features")
    return scoring.refit_linear(
        reduced_df, output or new_scratch_path(spark, "refit")
    ).catch_up()


def stream_regression_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute each regressor's daily error metrics from the prediction stream."""
    predictions_df = _stream(spark, data_dir, "regression_predictions")
    output_dir = output or new_scratch_path(spark, "daily_errors")
    return monitoring.track_regression_errors(predictions_df, output_dir).catch_up()


def stream_classification_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute each classifier's daily accuracy, precision and F1 from the prediction stream."""
    predictions_df = _stream(spark, data_dir, "trait_predictions")
    output_dir = output or new_scratch_path(spark, "daily_scores")
    return monitoring.track_classification_scores(predictions_df, output_dir).catch_up()

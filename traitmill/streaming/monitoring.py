"""Daily metrics per model from a prediction stream. Late rows update the day they were scored on."""

from pyspark.sql import DataFrame

from traitmill.functions.dates import utc_date
from traitmill.functions.numeric import all_finite
from traitmill.operators.joins import null_safe_join_condition
from traitmill.operators.metrics import (
    OUTCOME_COLUMNS,
    class_outcome_counts,
    regression_scores,
    weighted_scores,
)
from traitmill.runtime import cached
from traitmill.sources.keyed_table import KeyedTable
from traitmill.streaming.job import StreamJob

_DAY_AND_MODEL = ("scored_on", "model")


def _with_day(log: DataFrame) -> DataFrame:
    return log.withColumn("scored_on", utc_date("scored_at"))


def track_regression_errors(log: DataFrame, output_path: str) -> StreamJob:
    """Upsert `n_scored`, `mse`, `rmse` and `mae` per day and model into `daily_errors`."""
    errors_df = regression_scores(
        _with_day(log.filter(all_finite(OUTCOME_COLUMNS))), _DAY_AND_MODEL
    )
    errors_df = errors_df.select(*_DAY_AND_MODEL, "n_scored", "mse", "rmse", "mae")
    path = f"{output_path}/daily_errors"
    errors_table = KeyedTable(log.sparkSession, path, errors_df.schema, _DAY_AND_MODEL)
    return StreamJob(errors_df, output_path, errors_table.upsert, errors_table.read)


def track_classification_scores(log: DataFrame, output_path: str) -> StreamJob:
    """Upsert `class_tallies` and recompute `daily_scores` for each affected day and model."""
    spark = log.sparkSession
    counts_df = class_outcome_counts(_with_day(log), _DAY_AND_MODEL)
    class_key_columns = [*_DAY_AND_MODEL, "class_name"]
    counts_table = KeyedTable(
        spark, f"{output_path}/class_tallies", counts_df.schema, class_key_columns
    )
    scores_schema = _daily_scores(counts_df).schema
    scores_table = KeyedTable(
        spark, f"{output_path}/daily_scores", scores_schema, _DAY_AND_MODEL
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            counts_table.upsert(batch_df, batch_id)
            stored_df = counts_table.read()
            keys_df = batch_df.select(*_DAY_AND_MODEL).distinct()
            affected_df = stored_df.join(
                keys_df,
                null_safe_join_condition(stored_df, keys_df, _DAY_AND_MODEL),
                "left_semi",
            )
            scores_table.upsert(_daily_scores(affected_df), batch_id)

    return StreamJob(counts_df, output_path, write_batch, scores_table.read)


def _daily_scores(counts_df: DataFrame) -> DataFrame:
    return weighted_scores(counts_df, _DAY_AND_MODEL).drop("weighted_recall")

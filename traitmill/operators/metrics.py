"""Evaluation metrics for `label` and `prediction` columns, overall or grouped by `by`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    lit,
    rank,
    try_divide,
    when,
)

from traitmill.functions.missing import all_not_null
from traitmill.functions.numeric import all_finite
from traitmill.operators.joins import lookup_join, materialize_with_stats

OUTCOME_COLUMNS = ("label", "prediction")


def regression_scores(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute `n_scored`, `n_skipped`, `label_variance`, `mse`, `rmse`, `mae` and `r2`.

    Rows without a finite label and prediction are skipped. If the label is constant, `r2` is 1 for
    a perfect fit and 0 otherwise. Uses a single aggregation, so it supports streaming DataFrames.
    """
    is_valid = all_finite(OUTCOME_COLUMNS)
    errors = predictions.select(
        *by,
        when(is_valid, col("label")).alias("label"),
        when(is_valid, expr("double(label) - prediction")).alias("error"),
    )
    error_stats = errors.groupBy(*by).agg(
        expr("count(error) AS n_scored"),
        expr("count_if(error IS NULL) AS n_skipped"),
        expr("if(min(label) = max(label), 0, var_pop(label)) AS label_variance"),
        expr("avg(error * error) AS mse"),
        expr("avg(abs(error)) AS mae"),
    )
    return error_stats.selectExpr(
        *by,
        "n_scored",
        "n_skipped",
        "label_variance",
        "mse",
        "sqrt(mse) AS rmse",
        "mae",
        "if(label_variance = 0, double(mse = 0), 1 - try_divide(mse, label_variance)) AS r2",
    )


def remove_label_offsets(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Subtract the minimum label from both outcomes in groups with large, near-constant labels.

    This leaves the metrics unchanged but avoids precision loss when computing the variance.
    """
    label_ranges = predictions.filter(all_finite(OUTCOME_COLUMNS)).groupBy(*by)
    label_ranges = label_ranges.agg(
        F.min("label").alias("offset"), F.max("label").alias("greatest")
    )
    offsets = label_ranges.filter("abs(offset) > 1000 * (greatest - offset)").drop(
        "greatest"
    )
    shifted_cols = {
        name: expr(f"{name} - coalesce(offset, 0)") for name in OUTCOME_COLUMNS
    }
    return (
        lookup_join(predictions, materialize_with_stats(offsets), by, "left")
        .withColumns(shifted_cols)
        .drop("offset")
    )


def rank_models(predictions: DataFrame, run_col: str, model_col: str) -> DataFrame:
    """Rank models by MSE within each run and return their `n_runs`, `n_wins` and `mean_rank`."""
    valid_df = predictions.filter(
        all_finite(OUTCOME_COLUMNS) & all_not_null([model_col])
    )
    metrics = regression_scores(valid_df, [run_col, model_col])
    ranked_df = metrics.withColumn(
        "rank", rank().over(Window.partitionBy(run_col).orderBy("mse"))
    )
    return ranked_df.groupBy(model_col).agg(
        count("*").alias("n_runs"),
        expr("count_if(rank = 1) AS n_wins"),
        avg("rank").alias("mean_rank"),
    )


def confusion_matrix(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return `n_rows` and the share of the label's rows for each observed (label, prediction)."""
    grouped = predictions.filter(all_not_null(OUTCOME_COLUMNS)).groupBy(
        *by, *OUTCOME_COLUMNS
    )
    counts = grouped.agg(count("*").alias("n_rows"))
    # The window runs over aggregated counts, so each partition has at most one row per class.
    label_total = F.sum("n_rows").over(Window.partitionBy(*by, "label"))
    return counts.withColumn("label_share", col("n_rows") / label_total)


def class_outcome_counts(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute `n_labelled`, `n_predicted` and `n_correct` per `class_name`, skipping null outcomes.

    Uses a single aggregation, so it supports streaming DataFrames.
    """
    exploded_df = predictions.filter(all_not_null(OUTCOME_COLUMNS)).selectExpr(
        *by,
        "label = prediction AS correct",
        "posexplode(array(label, prediction)) AS (side, class_name)",
    )
    return exploded_df.groupBy(*by, "class_name").agg(
        expr("count_if(side = 0) AS n_labelled"),
        expr("count_if(side = 1) AS n_predicted"),
        expr("count_if(side = 0 AND correct) AS n_correct"),
    )


def class_scores(outcome_counts: DataFrame, zero_division: float = 1.0) -> DataFrame:
    """Add precision, recall and F1 to class counts; a zero denominator yields `zero_division`."""

    def compute_correct_ratio(denominator_col: str) -> Column:
        return coalesce(
            try_divide("n_correct", denominator_col), lit(float(zero_division))
        )

    return outcome_counts.withColumns(
        {
            "class_precision": compute_correct_ratio("n_predicted"),
            "class_recall": compute_correct_ratio("n_labelled"),
            "class_f1": expr("2 * n_correct / (n_labelled + n_predicted)"),
        }
    )


def weighted_scores(
    outcome_counts: DataFrame, by: Sequence[str] = (), zero_division: float = 1.0
) -> DataFrame:
    """Compute `n_scored`, `accuracy`, and support-weighted precision, recall and F1."""

    def normalize_by_support(numerator_expr: str, alias: str) -> Column:
        return expr(f"try_divide(sum({numerator_expr}), sum(n_labelled)) AS {alias}")

    return (
        class_scores(outcome_counts, zero_division)
        .groupBy(*by)
        .agg(
            expr("coalesce(sum(n_labelled), 0) AS n_scored"),
            normalize_by_support("n_correct", "accuracy"),
            normalize_by_support("n_labelled * class_precision", "weighted_precision"),
            normalize_by_support("n_correct", "weighted_recall"),
            normalize_by_support("n_labelled * class_f1", "weighted_f1"),
        )
    )


def classification_scores(
    predictions: DataFrame, by: Sequence[str] = (), zero_division: float = 1.0
) -> DataFrame:
    """Compute `weighted_scores` from a DataFrame of predictions."""
    return weighted_scores(class_outcome_counts(predictions, by), by, zero_division)

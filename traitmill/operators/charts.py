"""Binned counts for charts. The output stays small regardless of the input row count."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, lit

from traitmill.functions.names import column
from traitmill.functions.numeric import all_finite, equal_width_bin
from traitmill.operators.joins import lookup_join, materialize_with_stats
from traitmill.operators.metrics import OUTCOME_COLUMNS
from traitmill.operators.scaling import column_bounds


def actual_vs_predicted(
    predictions_df: DataFrame, group_cols: Sequence[str] = (), bins: int = 20
) -> DataFrame:
    """Count rows per `label_bin` and `prediction_bin` over each group's label range.

    The diagonal runs from `label_min` to `label_max`. Predictions below that range fall in bin -1,
    and those above it in bin `bins`.
    """
    valid_df = predictions_df.filter(all_finite(OUTCOME_COLUMNS))
    if group_cols:
        bound_exprs = F.min("label").alias("label_min"), F.max("label").alias(
            "label_max"
        )
        with_bounds_df = lookup_join(
            valid_df,
            materialize_with_stats(valid_df.groupBy(*group_cols).agg(*bound_exprs)),
            group_cols,
        )
    else:
        label_min, label_max = column_bounds(valid_df, ["label"])["label"]
        with_bounds_df = valid_df.withColumns(
            {"label_min": lit(label_min), "label_max": lit(label_max)}
        )
    low, high = col("label_min"), col("label_max")
    bin_cols = [
        equal_width_bin(col(name), low, high, bins).alias(f"{name}_bin")
        for name in OUTCOME_COLUMNS
    ]
    return with_bounds_df.groupBy(*group_cols, *bin_cols).agg(
        count("*").alias("n_rows"),
        F.min(low).alias("label_min"),
        F.max(high).alias("label_max"),
    )


def pair_density(
    df: DataFrame, features: Sequence[str], label: str, bins: int = 10
) -> DataFrame:
    """Compute a joint histogram per class for every feature pair, numbering features from 1.

    A feature paired with itself gives its univariate histogram. All classes share the same bins.
    """
    bounds = column_bounds(df, features)
    bin_cols = [
        equal_width_bin(column(name), lit(low), lit(high), bins)
        for name, (low, high) in bounds.items()
    ]
    pairs = combinations_with_replacement(range(1, len(features) + 1), 2)
    pair_structs = ", ".join(
        f"struct({x} AS feature_x, {y} AS feature_y)" for x, y in pairs
    )
    return (
        df.select(label, array(*bin_cols).alias("bins"))
        .selectExpr(label, "bins", f"inline(array({pair_structs}))")
        .groupBy(
            label,
            "feature_x",
            "feature_y",
            expr("bins[feature_x - 1] AS bin_x"),
            expr("bins[feature_y - 1] AS bin_y"),
        )
        .agg(count("*").alias("n_rows"))
    )

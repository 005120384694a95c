"""Approximate statistics from fixed-size sketches, using one scan and no shuffle of raw values."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    spark_partition_id,
)

from traitmill.functions.names import quote_identifier
from traitmill.operators.columns import unpivot_structs

# Per-partition sketches are first merged into this many groups so no single task receives them all.
_MERGE_GROUPS = 256


def _sketch_columns(
    df: DataFrame, columns: Sequence[str], agg_template: str
) -> DataFrame:
    """Return partial `(column_name, n_values, sketch)` rows using an SQL aggregate of `{value}`."""

    def build_sketch_expr(name: str) -> Column:
        quoted_name = quote_identifier(name)
        fields = f"count({quoted_name}) AS n_values, {agg_template.format(value=quoted_name)} AS sketch"
        return expr(f"struct({fields})").alias(name)

    # Add an all-null row so empty input still yields zero counts. It does not affect the sketches.
    null_row_df = df.sparkSession.range(0, 1, 1, 1).select()
    padded_df = df.select(*map(quote_identifier, columns)).unionByName(
        null_row_df, allowMissingColumns=True
    )
    grouped = padded_df.withColumn(
        "_group", spark_partition_id() % _MERGE_GROUPS
    ).groupBy("_group")
    return unpivot_structs(grouped.agg(*map(build_sketch_expr, columns)), columns)


def approximate_cardinality(
    df: DataFrame, columns: Sequence[str], precision: int = 14
) -> DataFrame:
    """Return each column's exact `n_values` and HyperLogLog `approx_distinct` count.

    The standard error is 1.04 / sqrt(2 ** precision), or 0.8% by default.
    """
    # Hash the values first because the sketch ignores empty strings.
    hash_template = "nvl2({value}, xxhash64({value}), NULL)"
    sketches = _sketch_columns(
        df, columns, f"hll_sketch_agg({hash_template}, {precision})"
    )
    return sketches.groupBy("column_name").agg(
        F.sum("n_values").alias("n_values"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_distinct"),
    )


def frequent_categories(
    df: DataFrame, columns: Sequence[str], min_support: float = 0.01
) -> DataFrame:
    """Find all values with a frequency of at least `min_support`, and none below half of it.

    Frequencies are relative to the column's non-null count, `n_values`. The error in
    `approx_count` is less than `min_support * n_values / 4`.
    """
    max_items_tracked = math.ceil(32 / min_support)
    k = math.ceil(2 / min_support)
    agg_template = f"approx_top_k_accumulate(string({{value}}), {max_items_tracked})"
    sketches = _sketch_columns(
        df, columns, agg_template + " FILTER (WHERE {value} IS NOT NULL)"
    )
    merged_df = sketches.groupBy("column_name").agg(
        F.sum("n_values").alias("n_values"),
        expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {k}) AS top"
        ),
    )
    top_categories = merged_df.select(
        "column_name", inline("top").alias("category", "approx_count"), "n_values"
    )
    return top_categories.filter(
        col("approx_count") >= 0.75 * min_support * col("n_values")
    )

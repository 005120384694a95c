"""Global row numbering without shuffling all rows into a single partition."""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    expr,
    monotonically_increasing_id,
    row_number,
    shiftright,
)

from traitmill.runtime import materialize

# `monotonically_increasing_id` stores the row number in these low bits and the partition id above.
_ROW_BITS = 33

Materializer = Callable[[DataFrame], DataFrame]


def with_position(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    keep: Materializer = materialize,
) -> DataFrame:
    """Add a zero-based row index ordered by `order_by`, which must have no ties."""
    return number_rows(
        df.repartitionByRange(*order_by).sortWithinPartitions(*order_by),
        output_col,
        keep,
    )


def number_rows(
    df: DataFrame, output_col: str, keep: Materializer = materialize
) -> DataFrame:
    """Add a zero-based row index in the current row order.

    `keep` materializes the rows, then each partition is offset by the sizes of those before it.
    """
    materialized_df = keep(df.withColumn(output_col, monotonically_increasing_id()))
    partition_id = shiftright(output_col, _ROW_BITS).cast("int")
    partition_sizes = dict(materialized_df.groupBy(partition_id).count().collect())
    start_indices = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=0,
    )
    offsets_sql = ", ".join(
        f"{start - (i << _ROW_BITS)}L" for i, start in enumerate(start_indices)
    )
    return materialized_df.withColumn(
        output_col, col(output_col) + expr(f"array({offsets_sql})")[partition_id]
    )


def preview(
    df: DataFrame, n: int = 20, order_by: Sequence[Column | str] = ()
) -> DataFrame:
    """Return any `n` rows or, given `order_by`, the first `n` with a one-based `preview_rank`."""
    if not order_by:
        return df.limit(n)
    rank = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(rank.alias("preview_rank"), "*")

"""Numeric expressions over named columns.

Wide expressions are built as SQL strings, which takes one JVM call instead of one per operator.
"""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, floor, least, lit, try_divide, when

from traitmill.functions.names import quote_identifier


def _double_literal(value: float) -> str:
    return f"double('{float(value)!r}')"


def all_finite(columns: Sequence[str]) -> Column:
    """Return true where none of the columns is null, NaN or infinite. The result is never null."""
    # Spark orders NaN above infinity, so one comparison rules out both.
    conditions = (
        f"{x} IS NOT NULL AND abs(double({x})) < double('inf')"
        for x in map(quote_identifier, columns)
    )
    return expr(" AND ".join(conditions) or "true")


def weighted_sum(
    columns: Sequence[str], weights: Iterable[float], offset: float = 0.0
) -> Column:
    """Return the dot product of the columns with fixed weights, plus an offset."""
    terms = [
        f"{quote_identifier(name)} * {_double_literal(w)}"
        for name, w in zip(columns, weights, strict=True)
    ]
    return expr(" + ".join([*terms, _double_literal(offset)]))


def squared_distance(columns: Sequence[str], point: Iterable[float]) -> Column:
    """Return the squared Euclidean distance from the columns to a fixed point."""
    diffs = [
        f"({quote_identifier(name)} - {_double_literal(x)})"
        for name, x in zip(columns, point, strict=True)
    ]
    return expr(" + ".join(f"{diff} * {diff}" for diff in diffs))


def min_max_scale(column: str, low: float, high: float) -> Column:
    """Scale a column from [`low`, `high`] to [0, 1] without clipping; return 0.5 if `low == high`.

    Null becomes NaN. Without null checks, the generated code for a dense projection of such columns
    stays short enough for the JVM to compile.
    """
    if low == high:
        return lit(0.5)
    value = f"double({quote_identifier(column)})"
    if math.isinf(high - low):
        value = f"{value} / 2"
        low = low / 2
        high = high / 2
    return expr(
        f"coalesce(({value} - {_double_literal(low)}) / {_double_literal(high - low)}, double('nan'))"
    )


def equal_width_bin(value: Column, low: Column, high: Column, n_bins: int) -> Column:
    """Return the zero-based bin of a value in [`low`, `high`]; -1 if below and `n_bins` if above."""
    bin_index = least(floor(n_bins * (value - low) / (high - low)), lit(n_bins - 1))
    edge_cases = when(value < low, -1).when(value > high, n_bins).when(low == high, 0)
    return edge_cases.when(value == high, n_bins - 1).otherwise(bin_index).cast("int")


def percentage(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total`, or null if `total` is 0."""
    return try_divide(100.0 * part, total)

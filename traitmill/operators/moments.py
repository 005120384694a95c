"""Means and covariances, the sufficient statistics for PCA and least squares."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from traitmill.functions.names import quote_identifier
from traitmill.functions.numeric import weighted_sum

_ORIGIN_SAMPLE_ROWS = 31


@dataclass(frozen=True)
class Moments:
    """Row count, column means and scatter matrix (summed products of deviations from the means)."""

    n_rows: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def empty(cls, n_columns: int) -> "Moments":
        """Return the moments of an empty dataset."""
        return cls(0, np.zeros(n_columns), np.zeros((n_columns, n_columns)))

    def __add__(self, other: "Moments") -> "Moments":
        """Merge the moments of two datasets."""
        n_rows = self.n_rows + other.n_rows
        weight = other.n_rows / max(n_rows, 1)
        delta = other.mean - self.mean
        between_scatter = np.outer(delta, delta) * self.n_rows * weight
        return Moments(
            n_rows,
            self.mean + delta * weight,
            self.scatter + other.scatter + between_scatter,
        )


def column_moments(
    df: DataFrame, columns: Sequence[str], origin: Sequence[float] | None = None
) -> Moments:
    """Compute the moments of finite numeric columns in a single aggregation of sums.

    Values are shifted by an `origin` within the data range for numerical stability. Its exact
    value does not affect the result, so it defaults to the median of a small sample.
    """
    n_columns = len(columns)
    if origin is None:
        sample = df.selectExpr(
            *(f"double({quote_identifier(name)})" for name in columns)
        ).take(_ORIGIN_SAMPLE_ROWS)
        origin = np.median(sample, axis=0) if sample else np.zeros(n_columns)
    shifted_df = df.select(
        [
            weighted_sum([name], [1], -origin[i]).alias(f"x{i}")
            for i, name in enumerate(columns)
        ]
    )
    upper_indices = np.triu_indices(n_columns)
    n_rows, *sums = shifted_df.selectExpr(
        "count(*)",
        *(f"sum(x{i})" for i in range(n_columns)),
        *(f"sum(x{i} * x{j})" for i, j in zip(*upper_indices)),
    ).first()
    if not n_rows:
        return Moments.empty(n_columns)
    offset = np.array(sums[:n_columns]) / n_rows
    products = np.zeros((n_columns, n_columns))
    products[upper_indices] = products.T[upper_indices] = sums[n_columns:]
    return Moments(
        n_rows, np.array(origin) + offset, products - n_rows * np.outer(offset, offset)
    )

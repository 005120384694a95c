"""Conversions between Arrow columns and NumPy matrices."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa


def to_matrix(
    table: pa.Table | pa.RecordBatch, columns: Sequence[str] | None = None
) -> np.ndarray:
    """Convert non-null numeric columns to a matrix of shape (n_rows, n_columns)."""
    names = table.column_names if columns is None else columns
    return np.column_stack([table[name].to_numpy() for name in names])


def lists_to_matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix."""
    return (
        lists.combine_chunks()
        .flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(-1, width)
    )


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list column with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def group_indices(codes: np.ndarray) -> dict[int, np.ndarray]:
    """Map each integer code to the indices at which it occurs."""
    order = np.argsort(codes, kind="stable")
    unique_codes, starts = np.unique(codes[order], return_index=True)
    return dict(zip(unique_codes.tolist(), np.split(order, starts[1:])))

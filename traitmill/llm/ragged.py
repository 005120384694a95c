"""Ragged arrays stored as flat values plus row lengths, with conversions to and from Arrow."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Process text in slices of this size so that a task's temporary arrays fit in the CPU cache.
SLICE_BYTES = 2**20


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each value in the flat array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices `start, ..., start + length - 1` of every range."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(values))


def flatten(
    column: pa.Array | pa.ChunkedArray, dtype=np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return a string or binary column's bytes viewed as `dtype`, and the element count per row.

    Null rows have length 0.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    if not len(column):
        return np.empty(0, dtype), np.empty(0, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, np.diff(offsets) // values.itemsize


def to_binary(values: np.ndarray, lengths: Sequence[int]) -> pa.Array:
    """Build a binary column where row `i` holds the bytes of the next `lengths[i]` values."""
    offsets = pa.py_buffer(lengths_to_offsets(lengths) * values.itemsize)
    buffers = [None, offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def to_lists(
    values: np.ndarray | pa.Array, lengths: Sequence[int], null_mask=None
) -> pa.ListArray:
    """Build a list column where row `i` holds the next `lengths[i]` values."""
    offsets = pa.array(lengths_to_offsets(lengths), pa.int32())
    return pa.ListArray.from_arrays(offsets, values, mask=null_mask)


def slice_bounds(sizes: np.ndarray, limit: int) -> list[tuple[int, int]]:
    """Return consecutive `(start, end)` row ranges, each within `limit` excluding its last row."""
    starts, lengths = find_runs(lengths_to_offsets(sizes)[:-1] // limit)
    return list(zip(starts.tolist(), (starts + lengths).tolist()))


def byte_sizes(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the byte length of each row of a string or binary column, or 0 for nulls."""
    return pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)


def iter_text_slices(
    texts: pa.Array | pa.ChunkedArray, row_overhead: int = 128
) -> Iterator[pa.Array]:
    """Yield row slices of about `SLICE_BYTES`, counting `row_overhead` extra bytes per row."""
    for start, end in slice_bounds(byte_sizes(texts) + row_overhead, SLICE_BYTES) or [
        (0, 0)
    ]:
        yield texts[start:end]


def concat_parts(parts: Iterable[Sequence[np.ndarray]]) -> list[np.ndarray]:
    """Concatenate the corresponding arrays across all parts."""
    return [np.concatenate(arrays) for arrays in zip(*parts)]

"""Distributed summation of large vectors over all rows of a DataFrame."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from traitmill.llm.ragged import flatten, to_binary

_CHUNK_SIZE = 2**12


def sum_vectors(
    rows: DataFrame,
    batch_to_vector: Callable[[pa.RecordBatch], np.ndarray],
    length: int,
) -> np.ndarray:
    """Sum `batch_to_vector(batch)` over all batches in double precision.

    Each task sums its own batches, and the partial sums are then merged chunk by chunk, so the
    driver collects a single vector regardless of the number of tasks.
    """
    chunk_lengths = np.diff(np.arange(0, length, _CHUNK_SIZE), append=length)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(batch_to_vector, batches), np.zeros(length))
        if total.any():
            chunk_ids = np.arange(len(chunk_lengths))
            yield pa.record_batch(
                {"stretch": chunk_ids, "values": to_binary(total, chunk_lengths)}
            )

    def merge_partial_sums(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        parts = (
            flatten(batch["values"], float)[0].reshape(len(batch), -1)
            for batch in batches
        )
        total = sum(part.sum(axis=0) for part in parts)
        yield pa.record_batch(
            {"stretch": [key[0].as_py()], "values": [total.tobytes()]}
        )

    schema = "stretch long, values binary"
    grouped_chunks = rows.mapInArrow(sum_partition, schema).groupBy("stretch")
    chunk_sums = (
        grouped_chunks.applyInArrow(merge_partial_sums, schema)
        .toArrow()
        .sort_by("stretch")
    )
    return (
        flatten(chunk_sums["values"], float)[0] if len(chunk_sums) else np.zeros(length)
    )

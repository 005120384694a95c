"""Utilities for limiting Python worker memory usage when processing wide rows."""

import ctypes
import sys
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import SparkSession

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2**22

Batches = Iterator[pa.RecordBatch]


@contextmanager
def limit_arrow_batch_size(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit the Arrow batches sent to Python workers to a few megabytes.

    Each batch is copied several times in transit, and every copy uses off-heap memory.
    """
    previous_value = spark.conf.get(_BATCH_SETTING, None)
    spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(_BATCH_SETTING)
        else:
            spark.conf.set(_BATCH_SETTING, previous_value)


def with_memory_release(
    function: Callable[[Batches], Batches],
) -> Callable[[Batches], Batches]:
    """Wrap a task function to release freed memory to the OS before and after it runs.

    Workers are reused across tasks, and their allocators retain freed memory until it is
    explicitly released.
    """

    def wrapper(batches: Batches) -> Batches:
        _release_memory()
        yield from function(batches)
        _release_memory()

    return wrapper


def _release_memory() -> None:
    pa.default_memory_pool().release_unused()
    # Memory freed by NumPy and the tokenizer stays in the C heap, which glibc can trim.
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(ctypes.c_size_t(0))

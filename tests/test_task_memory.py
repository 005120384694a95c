"""Tests that peak task memory stays within a small multiple of the input size."""

import tracemalloc
from collections.abc import Callable

import numpy as np

from traitmill.kernels.splits import build_partition_tree


def measure_peak_memory(func: Callable) -> tuple:
    """Call `func` and return its result and peak memory usage in bytes."""
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_partition_tree_splits_large_input_with_bounded_memory():
    points = np.random.default_rng(0).normal(size=(60_000, 10))
    tree, peak_bytes = measure_peak_memory(lambda: build_partition_tree(points, 384))
    assert np.bincount(tree.leaf_of(points)).max() <= 384
    assert peak_bytes < 4.8 * points.nbytes

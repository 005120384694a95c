"""An R-tree over set count vectors for candidate search, and exact overlaps for verification.

Tokens are hashed into buckets, and each set is represented by its vector of bucket counts (Zhang
et al., 2020). The sum of the element-wise minima of two vectors is an upper bound on the overlap of
their sets, and the corners of a bounding box give a bound for every set inside it.
"""

import numpy as np

from traitmill.llm.ragged import lengths_to_offsets, parent_indices, ranges

_FANOUT = 16
_MIN_GROUPS = 16


def count_vectors(tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return a vector of bucket counts for each set of 64-bit tokens.

    Buckets hold about two tokens of a typical set; with many more, all vectors would be similar.
    """
    n_buckets = max(_MIN_GROUPS, int(np.median(sizes)) // 2)
    flat_indices = parent_indices(sizes) * n_buckets + (
        (tokens >> 40) * n_buckets >> 24
    ).view(np.int64)
    counts = np.bincount(flat_indices, minlength=len(sizes) * n_buckets)
    return counts.astype(np.int32).reshape(-1, n_buckets)


class CountTree:
    """A bulk-loaded R-tree. Each node stores its bounding box and minimum set size."""

    def __init__(self, points: np.ndarray):
        sizes = points.sum(axis=1)
        self._order = _sort_tile_recursive(
            np.column_stack([sizes, points]), np.arange(len(points))
        )
        self._levels = [(points[self._order],) * 2 + (sizes[self._order],)]
        while len(self._levels[0][0]) > _FANOUT:
            low, high, min_sizes = self._levels[0]
            offsets = np.arange(0, len(low), _FANOUT)
            low = np.minimum.reduceat(low, offsets)
            min_sizes = np.minimum.reduceat(min_sizes, offsets)
            self._levels.insert(0, (low, np.maximum.reduceat(high, offsets), min_sizes))

    def search(self, point: np.ndarray, min_percent: int) -> np.ndarray:
        """Return indices of sets whose Jaccard similarity to the query may reach `min_percent`."""
        nodes, size = np.zeros(1, np.int64), point.sum()
        for low, high, min_sizes in self._levels:
            nodes = (nodes[:, None] * _FANOUT + np.arange(_FANOUT)).ravel()
            nodes = nodes[nodes < len(low)]
            max_overlap = np.minimum(high[nodes], point).sum(axis=1)
            min_union = np.maximum(low[nodes], point).sum(axis=1)
            min_union = np.maximum(min_union, size + min_sizes[nodes] - max_overlap)
            nodes = nodes[100 * max_overlap >= min_percent * min_union]
        return self._order[nodes]


def _sort_tile_recursive(points: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Sort along the widest axis, split into one slab per child node, and recurse into each."""
    if len(indices) <= _FANOUT:
        return indices
    slab_size = _FANOUT
    while slab_size * _FANOUT < len(indices):
        slab_size *= _FANOUT
    split_axis = np.ptp(points[indices], axis=0).argmax()
    indices = indices[np.argsort(points[indices, split_axis], kind="stable")]
    slabs = np.split(indices, range(slab_size, len(indices), slab_size))
    return np.concatenate([_sort_tile_recursive(points, slab) for slab in slabs])


class SetTable:
    """A collection of integer sets that supports exact intersection counts."""

    def __init__(self, values: np.ndarray, sizes: np.ndarray):
        distinct, self._codes = np.unique(values, return_inverse=True)
        self._held = np.zeros(len(distinct), bool)
        self._offsets = lengths_to_offsets(sizes)
        self._sizes = sizes

    def overlaps(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return the intersection size of set `probe` with each set in `candidates`."""
        probe_codes = self._codes[self._offsets[probe] : self._offsets[probe + 1]]
        if not len(probe_codes) or not len(candidates):
            return np.zeros(len(candidates), np.int64)
        self._held[probe_codes] = True
        hits = self._held[
            self._codes[ranges(self._offsets[candidates], self._sizes[candidates])]
        ]
        self._held[probe_codes] = False
        return np.diff(
            lengths_to_offsets(hits)[lengths_to_offsets(self._sizes[candidates])]
        )

"""Binary trees of axis-aligned splits over the points of one cell.

All nodes of a level are split at once, so the Python loop runs per level and not per node.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

LEAF = -1

# Relative and absolute tolerances for rounding error: gains this close to the best count as ties.
TIE_SHARE, TIE_GAIN = 1e-9, 1e-13
# A split is balanced if each side gets at least this fraction of the node's points.
_BALANCED_SPLIT_FRACTION = 0.25
# Features are processed in chunks of about this many values, so they fit in the CPU cache.
_VALUES_PER_CHUNK = 2**15


class TreeNodes(NamedTuple):
    """A tree stored as arrays indexed by node id. Points with feature <= threshold go left."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray

    def leaf_of(
        self, points: np.ndarray, start_node: np.ndarray | int = 0
    ) -> np.ndarray:
        """Return the leaf that each point reaches from its `start_node`, by default the root."""
        node = np.full(len(points), start_node, np.int64)
        active = np.arange(len(points))
        while len(active := active[self.feature[node[active]] != LEAF]):
            current = node[active]
            goes_left = points[active, self.feature[current]] <= self.threshold[current]
            node[active] = np.where(goes_left, self.left[current], self.right[current])
        return node

    def boxes(self, n_features: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the lower (exclusive) and upper (inclusive) corners of each node's bounding box."""
        low = np.full((len(self.feature), n_features), -np.inf)
        high = -low
        for node in np.flatnonzero(self.feature != LEAF):
            left = self.left[node]
            right = self.right[node]
            axis = self.feature[node]
            low[[left, right]], high[[left, right]] = low[node], high[node]
            high[left, axis] = low[right, axis] = self.threshold[node]
        return low, high


class TreeLevel:
    """The points in one level's nodes. Row f of `order` sorts them by node, then by feature f."""

    def __init__(self, columns: np.ndarray, order: np.ndarray, sizes: np.ndarray):
        self.columns = columns
        self.order = order
        self.sizes = sizes
        self.starts = np.cumsum(sizes) - sizes
        self.node = np.repeat(np.arange(len(sizes)), sizes)

    def slabs(self) -> Iterator[slice]:
        """Return slices that divide the features into cache-sized chunks."""
        step = max(1, _VALUES_PER_CHUNK // len(self.node))
        return (slice(start, start + step) for start in range(0, len(self.order), step))

    def values(self, chunk: slice) -> np.ndarray:
        """Return the values of each feature in `chunk`, sorted within each node."""
        return self.columns[chunk].take(
            _flat_indices(self.order[chunk], self.columns.shape[1])
        )

    def total(self, values: np.ndarray) -> np.ndarray:
        """Return each node's sum, repeated at every position in the node."""
        return np.repeat(
            np.add.reduceat(values, self.starts, axis=-1), self.sizes, axis=-1
        )

    def running(self, values: np.ndarray) -> np.ndarray:
        """Return the cumulative sum within each node, as precise as summing each node separately."""
        sums = values.copy()
        sums[..., self.starts[1:]] -= np.add.reduceat(values, self.starts, axis=-1)[
            ..., :-1
        ]
        np.cumsum(sums, axis=-1, out=sums)
        sums -= np.repeat(
            sums[..., self.starts] - values[..., self.starts], self.sizes, axis=-1
        )
        return sums

    def by_point(self, values: np.ndarray) -> np.ndarray:
        """Scatter values from `order[0]` to point order, so any row of `order` can index them."""
        by_point = np.empty(self.columns.shape[1], values.dtype)
        by_point[self.order[0]] = values
        return by_point

    def shares(self, weights: np.ndarray) -> np.ndarray:
        """Return each point's fraction of its node's total weight, in the first feature's order."""
        sorted_weights = weights[self.order[0]]
        return sorted_weights / self.total(sorted_weights)

    def extent(self, labels: np.ndarray) -> np.ndarray:
        """Return each node's label range (max - min)."""
        sorted_labels = labels[self.order[0]]
        return np.maximum.reduceat(sorted_labels, self.starts) - np.minimum.reduceat(
            sorted_labels, self.starts
        )

    def varies(self, labels: np.ndarray) -> np.ndarray:
        """Return whether each node has more than one distinct label."""
        return self.extent(labels) > 0

    def gini_and_majority(
        self, labels: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each node's Gini impurity and weighted majority class (lowest label on ties)."""
        n_labels = labels.max() + 1
        indices = self.order[0]
        codes, group = np.unique(
            self.node * n_labels + labels[indices], return_inverse=True
        )
        (node, label), class_weight = np.divmod(codes, n_labels), np.bincount(
            group, weights[indices]
        )
        majority = np.lexsort((-class_weight, node))[
            np.searchsorted(node, np.arange(len(self.sizes)))
        ]
        return (
            1
            - np.bincount(node, class_weight**2) / np.bincount(node, class_weight) ** 2,
            label[majority],
        )


def _flat_indices(indices: np.ndarray, width: int) -> np.ndarray:
    """Convert per-row column indices to indices into the flattened matrix."""
    return (
        indices
        if len(indices) == 1
        else indices + width * np.arange(len(indices))[:, None]
    )


def squared_error_gain(
    level: TreeLevel, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the MSE reduction for a split after each position, with labels scaled by their range."""
    share, label = level.shares(weights), labels[level.order[0]]
    label_range = level.extent(labels)[level.node]
    deviation = np.where(
        label_range > 0, (label - level.total(share * label)) / label_range, 0
    )
    share, moment = level.by_point(share), level.by_point(share * deviation)
    gains = np.empty(level.order.shape)
    for chunk in level.slabs():
        left_share, left_sum = (
            level.running(x.take(level.order[chunk])) for x in (share, moment)
        )
        gains[chunk] = left_sum**2 / (left_share * (1 - left_share))
    return gains


def gini_gain(level: TreeLevel, labels: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the Gini impurity reduction for a split after each position."""
    gains = np.empty(level.order.shape)
    for chunk, share, left, right, parent in _class_sums(
        level, labels, weights, np.square
    ):
        gains[chunk] = left / share + right / (1 - share) - parent
    return gains


def entropy_term(share: np.ndarray) -> np.ndarray:
    """Return `share * log(share)`, the negative of a class's contribution to the entropy."""
    return share * np.log(np.maximum(share, 1e-300))


def entropy_gain(
    level: TreeLevel, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the information gain for a split after each position."""
    gains = np.empty(level.order.shape)
    for chunk, share, left, right, parent in _class_sums(
        level, labels, weights, entropy_term
    ):
        gains[chunk] = (
            left - entropy_term(share) + right - entropy_term(1 - share) - parent
        )
    return gains


def _class_sums(
    level: TreeLevel, labels: np.ndarray, weights: np.ndarray, term_fn: Callable
) -> Iterator[tuple]:
    """Yield each feature chunk with, per split position, the left child's weight share and the sums
    of `term_fn` over the class shares of the left child, right child and parent.

    Moving a point across the split changes only its own class's term, so the cost does not depend
    on the number of classes.
    """
    share = level.shares(weights)
    codes = level.node * (labels.max() + 1) + labels[level.order[0]]
    _, group, counts = np.unique(codes, return_inverse=True, return_counts=True)
    group_share = np.bincount(group, share)
    parent = level.total((term_fn(group_share) / counts)[group])
    share = level.by_point(share)
    group = level.by_point(group.astype(np.min_scalar_type(len(counts))))

    classes = TreeLevel(level.columns, level.order, counts)
    class_share = np.repeat(group_share, counts)
    for chunk in level.slabs():
        shares = share.take(level.order[chunk])
        groups = group.take(level.order[chunk])
        by_class = _flat_indices(
            np.argsort(groups, axis=1, kind="stable"), shares.shape[1]
        )
        step = shares.take(by_class)
        left_share = classes.running(step)
        right_share, (left_delta, right_delta) = class_share - left_share, np.empty(
            (2, *shares.shape)
        )
        left_delta.ravel()[by_class] = term_fn(left_share) - term_fn(left_share - step)
        right_delta.ravel()[by_class] = term_fn(right_share + step) - term_fn(
            right_share
        )
        yield chunk, level.running(shares), level.running(
            left_delta
        ), parent - level.running(right_delta), parent


def variance_gain(level: TreeLevel) -> np.ndarray:
    """Return the fraction of a node's total variance that each possible split removes on its axis."""
    size = level.sizes[level.node]
    gains = np.empty(level.order.shape)
    squares = np.zeros(len(size))
    for chunk in level.slabs():
        deviations = level.values(chunk)
        deviations = deviations - level.total(deviations) / size
        gains[chunk] = level.running(deviations) ** 2
        for deviation in deviations:
            squares += deviation**2
    n_left = level.running(np.ones(len(size)))
    gains *= size / (n_left * (size - n_left) * level.total(squares))
    return gains


def grow_tree(
    points: np.ndarray,
    gain_fn: Callable[[TreeLevel], np.ndarray],
    should_split: Callable[[TreeLevel], np.ndarray],
    min_fraction: float = 0.0,
) -> TreeNodes:
    """Grow a tree, maximising `gain_fn` at each node that passes `should_split` and has distinct points.

    Ties go to the most balanced split, then the first feature, then the lowest threshold. Splits
    that give each side at least `min_fraction` of the points are preferred to all others.
    """
    columns = np.ascontiguousarray(points.T)
    order, sizes = np.argsort(columns, axis=1, kind="stable"), np.array([len(points)])
    levels, n_nodes = [], 1
    while len(sizes):
        level = TreeLevel(columns, order, sizes)
        split_nodes = np.flatnonzero(should_split(level))
        nodes = TreeNodes(
            *(
                np.full(len(sizes), fill_value)
                for fill_value in (LEAF, np.nan, LEAF, LEAF)
            )
        )
        levels.append(nodes)
        if not len(split_nodes):
            break
        split_nodes, feature, position = _find_best_splits(
            level, split_nodes, gain_fn, min_fraction
        )
        below, above = (
            columns[feature, order[feature, position + step]] for step in (0, 1)
        )
        midpoint = below / 2 + above / 2
        nodes.feature[split_nodes] = feature
        nodes.threshold[split_nodes] = np.where(
            (below <= midpoint) & (midpoint < above), midpoint, below
        )
        nodes.left[split_nodes], nodes.right[split_nodes] = n_nodes + np.arange(
            2 * len(split_nodes)
        ).reshape(2, -1)
        n_nodes += 2 * len(split_nodes)

        # A leaf's threshold is NaN, so its points fail both comparisons and are dropped.
        value, threshold = (
            columns[nodes.feature[level.node], order[0]],
            nodes.threshold[level.node],
        )
        child_masks = [
            level.by_point(mask) for mask in (value <= threshold, value > threshold)
        ]
        n_left = position + 1 - level.starts[split_nodes]
        sizes = np.concatenate([n_left, sizes[split_nodes] - n_left])
        for chunk in level.slabs():
            indices = order[chunk]
            parts = [
                indices.compress(mask.take(indices).ravel()).reshape(len(indices), -1)
                for mask in child_masks
            ]
            indices[:, : sizes.sum()] = np.hstack(parts)
        order = order[:, : sizes.sum()]
    return TreeNodes(*map(np.concatenate, zip(*levels)))


def _find_best_splits(
    level: TreeLevel,
    split_nodes: np.ndarray,
    gain_fn: Callable[[TreeLevel], np.ndarray],
    min_fraction: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the splittable `split_nodes`, their best features and their last left-child positions."""
    size = level.sizes[level.node]
    n_left = np.arange(len(size)) + 1 - level.starts[level.node]
    balance = np.minimum(n_left, size - n_left) / size
    with np.errstate(all="ignore"):
        score = gain_fn(level)
        np.fmin(np.fmax(score, 0, out=score), 1, out=score)
    if min_fraction:
        score += 2 * (balance >= min_fraction)
    for chunk in level.slabs():
        values = level.values(chunk)
        np.copyto(score[chunk, :-1], -1, where=values[:, :-1] == values[:, 1:])
    score[:, n_left == size] = -1
    best = np.maximum.reduceat(score.max(axis=0), level.starts)
    split_nodes = split_nodes[best[split_nodes] >= 0]
    tie_threshold = np.full(len(best), np.inf)
    tie_threshold[split_nodes] = (
        best[split_nodes] - TIE_SHARE * best[split_nodes] - TIE_GAIN
    )
    feature, position = np.divmod(
        np.flatnonzero(score >= tie_threshold[level.node]), len(size)
    )
    tie_order = np.lexsort(
        (position, feature, -balance[position], level.node[position])
    )
    selected = tie_order[np.searchsorted(level.node[position[tie_order]], split_nodes)]
    return split_nodes, feature[selected], position[selected]


def build_partition_tree(points: np.ndarray, max_leaf_size: float) -> TreeNodes:
    """Build a shallow, roughly balanced tree with at most `max_leaf_size` distinct points per leaf."""
    return grow_tree(
        points,
        variance_gain,
        lambda level: level.sizes > max_leaf_size,
        _BALANCED_SPLIT_FRACTION,
    )

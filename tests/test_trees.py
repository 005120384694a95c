"""Tests for depth-limited decision trees, random forests and fully grown trees."""

from functools import partial
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tests.brute_force import X, linear_test_mse, mse, split_train_test
from traitmill.kernels.splits import (
    LEAF,
    entropy_gain,
    gini_gain,
    grow_tree,
    squared_error_gain,
)
from traitmill.settings import BROADCAST_BYTES, ROWS_PER_TASK


def gini(labels: pd.Series) -> float:
    return 1 - (labels.value_counts(normalize=True) ** 2).sum()


def weighted_squared_error(labels, weights) -> float:
    return weights @ (labels - np.average(labels, weights=weights)) ** 2


def weighted_gini(labels, weights) -> float:
    return weights.sum() - (np.bincount(labels, weights) ** 2).sum() / weights.sum()


def weighted_entropy(labels, weights) -> float:
    return -weights @ np.log(np.bincount(labels, weights)[labels] / weights.sum())


@pytest.mark.parametrize(
    ("gain", "impurity"),
    [
        (squared_error_gain, weighted_squared_error),
        (gini_gain, weighted_gini),
        (entropy_gain, weighted_entropy),
    ],
)
@settings(max_examples=25, deadline=None, database=None)
@given(seed=st.integers(0, 999), n_points=st.integers(1, 50))
def test_every_split_minimizes_impurity(gain, impurity, seed, n_points):
    rng = np.random.default_rng(seed)
    points = rng.integers(0, 4, (n_points, 3)) / 2
    labels = rng.integers(0, 5, n_points)
    weights = rng.uniform(0.5, 20, n_points)
    tree = grow_tree(
        points,
        partial(gain, labels=labels, weights=weights),
        lambda level: level.varies(labels),
    )

    for node, (low, high) in enumerate(zip(*tree.boxes(3))):
        in_node = ((points > low) & (points <= high)).all(axis=1)
        x, y, w = points[in_node], labels[in_node], weights[in_node]
        if tree.feature[node] == LEAF:
            assert len(set(y)) == 1 or len(np.unique(x, axis=0)) == 1
            assert set(tree.leaf_of(x)) == {node}
        else:
            split_masks = [x[:, tree.feature[node]] <= tree.threshold[node]]
            split_masks += [
                values <= threshold
                for values in x.T
                for threshold in np.unique(values)[:-1]
            ]
            impurities = [
                impurity(y[mask], w[mask]) + impurity(y[~mask], w[~mask])
                for mask in split_masks
            ]
            assert impurities[0] == pytest.approx(min(impurities), abs=1e-7)


def test_adjacent_doubles_are_split_into_separate_leaves():
    points = np.array([[1 + 2.0**-52], [1 + 2.0**-51], [1.7e308], [1.6e308]])
    labels = np.arange(4)
    gain = partial(gini_gain, labels=labels, weights=np.ones(4))
    assert (
        len(
            set(
                grow_tree(points, gain, lambda level: level.varies(labels)).leaf_of(
                    points
                )
            )
        )
        == 4
    )


def test_best_split_is_chosen_at_every_depth():
    points = np.arange(200.0)[:, None]
    labels = np.arange(200) % 2
    levels = []

    def should_split(level):
        levels.append(level)
        return level.varies(labels)

    tree = grow_tree(
        points, partial(gini_gain, labels=labels, weights=np.ones(200)), should_split
    )
    # With alternating labels, the best split always isolates a single point.
    assert len(set(tree.leaf_of(points))) == len(levels) == 200


def min_split_gini(pdf: pd.DataFrame) -> float:
    """Return the minimum row-weighted Gini impurity over all splits, or infinity if none exist."""
    min_impurity = np.inf
    one_hot = pd.get_dummies(pdf.disease_trait).to_numpy()
    for values in pdf[X].to_numpy().T:
        left_counts = one_hot[values.argsort()].cumsum(axis=0)
        child_counts = left_counts[:-1], left_counts[-1] - left_counts[:-1]
        impurities = sum(
            n.sum(axis=1) - (n**2).sum(axis=1) / n.sum(axis=1) for n in child_counts
        )
        min_impurity = impurities[np.diff(np.sort(values)) > 0].min(
            initial=min_impurity
        )
    return min_impurity

"""Tests for nearest neighbour search and SMOTE."""

import tracemalloc

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force
from tests.brute_force import X
from tests.helpers import to_indexed_pandas, to_spark_df
from traitmill.kernels.nearest import find_nearest_neighbours
from traitmill.operators.neighbours import nearest_neighbours
from traitmill.queries import balancing


def brute_force_neighbours(pdf: pd.DataFrame, feature_cols, label_col) -> dict:
    class_neighbours = [
        brute_force.neighbours(group[feature_cols])
        for _, group in pdf.groupby(label_col)
    ]
    return {
        row_id: neighbours
        for group in class_neighbours
        for row_id, neighbours in group.items()
        if neighbours
    }


def to_neighbour_lists(pairs: pd.DataFrame) -> dict:
    return {
        row_id: list(zip(group.distance, group.neighbour_id))
        for row_id, group in pairs.groupby(level=0)
    }


@settings(max_examples=25, deadline=None, database=None)
@given(
    st.integers(0, 999),
    st.integers(1, 1500),
    st.integers(1, 6),
    st.sampled_from([0, 1, 9]),
)
def test_search_within_a_cell_is_exact(seed, n_points, n_dims, decimals):
    rng = np.random.default_rng(seed)
    points = rng.standard_cauchy((n_points, n_dims)).round(decimals) + rng.choice(
        [0, 1e6]
    )
    ids = rng.permutation(n_points)
    radii = np.full(n_points, np.inf)
    offsets, neighbour_ids, distances = find_nearest_neighbours(
        points, ids, radii, points, ids, 5
    )
    expected = brute_force.neighbours(pd.DataFrame(points, ids))
    for row_id, start, end in zip(ids, offsets, offsets[1:]):
        assert (
            list(zip(distances[start:end], neighbour_ids[start:end]))
            == expected[row_id]
        )


@pytest.mark.parametrize(
    "scales", [(1e-25, 1), (1e-100, 1e-95), (1, 1e30), (1e100, 1e140)]
)
def test_search_is_exact_beyond_float32_range(scales):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(900, 3)) * rng.choice(scales, (900, 1))
    ids = np.arange(900)
    _, neighbour_ids, distances = find_nearest_neighbours(
        points, ids, np.full(900, np.inf), points, ids, 5
    )
    expected = brute_force.neighbours(pd.DataFrame(points))
    assert list(zip(distances, neighbour_ids)) == [
        pair for row_id in ids for pair in expected[row_id]
    ]


def test_search_across_cells_is_exact_with_ties_duplicates_and_outliers(
    spark, any_limits
):
    rng = np.random.default_rng(3)
    random_points = rng.normal(size=(2600, 3)).round(1)
    points = np.vstack(
        [random_points, np.full((1300, 3), 0.5), [[1e9, 0, 0], [0, -1e-200, 0]]]
    )
    pdf = pd.DataFrame(points, rng.permutation(len(points)), list("abc")).assign(kind=1)
    pdf.iloc[:7, -1] = [2, 2, 2, 2, 3, 3, 4]
    neighbours_df = nearest_neighbours(
        to_spark_df(spark, pdf), len(pdf), "id", list("abc"), "kind"
    )
    expected = brute_force_neighbours(pdf, list("abc"), "kind")
    assert (
        to_neighbour_lists(to_indexed_pandas(neighbours_df, "id", "neighbour_rank"))
        == expected
    )


def test_approximate_neighbours_have_high_recall(spark, any_dir, any_limits):
    pdf = brute_force.load_classification_rows(any_dir)
    class_sizes = pdf.disease_trait.map(pdf.disease_trait.value_counts())
    expected = brute_force_neighbours(
        pdf[class_sizes < class_sizes.max()], X, "disease_trait"
    )
    neighbours_df = balancing.approximate_same_trait_neighbours(spark, any_dir)
    pairs = to_indexed_pandas(neighbours_df, "row_id", "neighbour_rank")
    query_rows = pdf.loc[pairs.index.get_level_values(0)]
    neighbour_rows = pdf.loc[pairs.neighbour_id]
    assert list(query_rows.disease_trait) == list(neighbour_rows.disease_trait)
    distances = np.linalg.norm(query_rows[X].values - neighbour_rows[X].values, axis=1)
    np.testing.assert_allclose(pairs.distance, distances)

    actual, n_hits = to_neighbour_lists(pairs), 0
    assert actual.keys() == expected.keys()
    for row_id, neighbours in actual.items():
        assert neighbours == sorted(set(neighbours))
        for (distance, _), (true_distance, _) in zip(
            neighbours, expected[row_id], strict=True
        ):
            assert distance <= 2 * true_distance
        n_hits += sum(distance <= expected[row_id][-1][0] for distance, _ in neighbours)
    assert n_hits >= 0.9 * len(pairs)


def test_smote_interpolates_between_neighbours_and_balances_classes(
    spark, any_dir, any_limits
):
    pdf = brute_force.load_classification_rows(any_dir)
    balanced = to_indexed_pandas(balancing.smote_balanced_rows(spark, any_dir))
    assert set(balanced.disease_trait.value_counts()) == {
        pdf.disease_trait.value_counts().max()
    }

    originals = balanced[~balanced.is_synthetic].set_index("base_id").sort_index()
    assert originals[[*X, "disease_trait"]].equals(pdf[[*X, "disease_trait"]])
    assert originals[["neighbour_id", "gap"]].isna().all(axis=None)

    synthetic = balanced[balanced.is_synthetic]
    neighbours_by_id = brute_force_neighbours(pdf, X, "disease_trait")
    for base_id, neighbour_id in zip(synthetic.base_id, synthetic.neighbour_id):
        assert neighbour_id in [
            row_id for _, row_id in neighbours_by_id.get(base_id, [(0, base_id)])
        ]
    start = pdf.loc[synthetic.base_id, X].values
    end = pdf.loc[synthetic.neighbour_id, X].values
    np.testing.assert_array_equal(
        synthetic[X], start + synthetic[["gap"]].values * (end - start)
    )
    assert list(synthetic.disease_trait) == list(pdf.disease_trait[synthetic.base_id])
    assert synthetic.gap.between(0, 1, inclusive="left").all()


def search_with_peak_memory(
    points: np.ndarray, radius_factor: float = 1.0
) -> tuple[np.ndarray, int]:
    """Return each point's five nearest neighbour distances and the search's peak memory in bytes."""
    ids = np.arange(len(points))
    radii = np.full(len(points), np.inf)
    tracemalloc.start()
    try:
        _, _, distances = find_nearest_neighbours(
            points, ids, radii, points, ids, 5, radius_factor
        )
        return distances.reshape(-1, 5), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def brute_force_nearest_distances(
    points: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    return np.array(
        [np.sort(np.linalg.norm(points - query, axis=1))[1:6] for query in queries]
    )


def test_near_duplicate_search_does_not_materialize_all_pairs():
    rng = np.random.default_rng(0)
    points = np.repeat(rng.normal(size=(40, 10)), 150, axis=0)
    points += 1e-9 * rng.normal(size=points.shape)
    distances, peak_bytes = search_with_peak_memory(points)
    np.testing.assert_allclose(
        distances[::100], brute_force_nearest_distances(points, points[::100])
    )
    assert peak_bytes < 40 * 2**20


def test_large_cell_search_batches_queries_to_limit_memory():
    points = np.random.default_rng(0).normal(size=(40_000, 5))
    distances, peak_bytes = search_with_peak_memory(points)
    np.testing.assert_allclose(
        distances[::500], brute_force_nearest_distances(points, points[::500])
    )
    assert peak_bytes < 25 * 2**20


def test_approximate_search_is_independent_of_batch_size(monkeypatch):
    points = np.random.default_rng(0).normal(size=(5000, 6))
    expected, _ = search_with_peak_memory(points, 0.5)
    monkeypatch.setattr("traitmill.kernels.nearest._BATCH_QUERIES", 700)
    monkeypatch.setattr("traitmill.kernels.nearest._HELD_PAIRS", 900)
    np.testing.assert_array_equal(search_with_peak_memory(points, 0.5)[0], expected)

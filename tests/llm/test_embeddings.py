import math

import numpy as np
import pytest

from tests.helpers import assert_matches_sql, get_physical_plan, to_sorted_tuples
from tests.llm.corpora import brute_force_components, add_conflicting_columns
from traitmill.llm import queries, queries_sql
from traitmill.llm.embeddings import find_near_duplicate_vectors


def make_vectors(spark, rows):
    df = spark.createDataFrame(list(rows), "vec_id long, embedding array<double>")
    return add_conflicting_columns(df, "values", "node", "kept")


@pytest.mark.parametrize("decay, tile_bytes", [(1.0, 2**21), (1.0, 9000), (0.6, 9000)])
def test_links_match_brute_force(spark, decay, tile_bytes):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(40, 24))[[*rng.integers(40, size=300), *[0] * 100]]
    matrix = (centroids + 0.33 * rng.normal(size=centroids.shape)) * decay ** np.arange(
        24
    )
    matrix = rng.permutation(
        np.concatenate([matrix, [matrix[0]] * 200, 3 * matrix[:20]])
    )
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T
    n_links, component_ids = brute_force_components(
        len(matrix), lambda a, b: cosines[a, b] >= 0.9
    )
    result_df = find_near_duplicate_vectors(
        make_vectors(spark, enumerate(matrix.tolist())), 0.9, tile_bytes
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (i, n_links[i], component_ids[i], component_ids[i] == i)
        for i in range(len(matrix))
    ]
    assert "Cartesian" not in get_physical_plan(result_df)


def test_similarity_threshold_uses_double_precision(spark):
    above, below = (
        [cosine, math.sqrt(1 - cosine**2)] for cosine in (0.9 + 1e-12, 0.9 - 1e-12)
    )
    vectors_df = make_vectors(
        spark, enumerate([[1.0, 0.0], above, [below[0], -below[1]]])
    )
    assert to_sorted_tuples(find_near_duplicate_vectors(vectors_df)) == [
        (0, 1, 0, True),
        (1, 1, 0, False),
        (2, 0, 2, True),
    ]


def test_edge_case_vectors(spark, any_limits):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1e300, 1e300]),
        (21, [1e-320, 1e-320]),
        (None, [1.0, 1.0]),
    ]
    rows += [
        (30, [1.0, 1.0, 0.0]),
        (30, [1.0, 1.0, -0.0]),
        (31, [1.0, 1.1, 0.0]),
        (None, [5.0]),
    ]
    expected = [(i, 0, i, True) for i in range(len(invalid_vectors))] + [
        (None, 0, None, True)
    ]
    expected += [(20, 2, 20, True), (21, 2, 20, False), (None, 2, 20, False)]
    expected += [(30, 2, 30, True), (30, 2, 30, True), (31, 2, 30, False)]
    assert to_sorted_tuples(
        find_near_duplicate_vectors(make_vectors(spark, rows))
    ) == sorted(expected, key=repr)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(make_vectors(spark, [])).collect() == []


def test_query_matches_sql(spark, data_dir):
    result_df = queries.near_duplicate_embeddings(spark, data_dir)
    assert_matches_sql(result_df, queries_sql.COSINE_COMPONENTS, data_dir)

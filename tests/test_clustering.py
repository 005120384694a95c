"""Tests for k-means clustering."""

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.brute_force import X
from tests.helpers import to_indexed_pandas, to_spark_df
from traitmill.models.kmeans import fit_kmeans
from traitmill.models.training import TrainingSet
from traitmill.queries import clustering


def test_kmeans_converges_with_consistent_centres_assignments_and_counts(
    spark, any_dir
):
    pdf = brute_force.drop_invalid_rows(
        brute_force.table(any_dir, "reduced_features"), X
    )
    summary = to_indexed_pandas(clustering.kmeans_centres(spark, any_dir), "cluster")
    squared_distances = (
        (pdf[X].values[:, None] - summary.iloc[:, 2:].values) ** 2
    ).sum(axis=2)
    expected_clusters = squared_distances.argmin(axis=1)
    assert list(summary.index) == [0, 1, 2]
    assert list(summary.n_rows) == list(np.bincount(expected_clusters))
    np.testing.assert_allclose(
        summary.cost, np.bincount(expected_clusters, squared_distances.min(axis=1))
    )
    squared_deviations = (
        pdf[X] - pdf[X].groupby(expected_clusters).transform("mean")
    ) ** 2
    assert squared_deviations.values.sum() >= 0.99 * summary.cost.sum()

    assignments = to_indexed_pandas(
        clustering.kmeans_assignments(spark, any_dir), "row_id"
    )
    assert list(assignments.cluster) == list(expected_clusters)
    assert list(assignments.disease_trait) == list(pdf.disease_trait)
    np.testing.assert_allclose(assignments.distance**2, squared_distances.min(axis=1))

    group_cols = ["cluster", "disease_trait"]
    counts = to_indexed_pandas(
        clustering.cluster_trait_counts(spark, any_dir), *group_cols
    )
    assert list(counts.n_rows) == list(
        assignments.groupby(group_cols, dropna=False).size()
    )


@pytest.mark.parametrize(
    ("values", "centres"),
    [
        ([0, 1, 100, 101, 200, 201], [0.5, 100.5, 200.5]),
        ([0] * 500 + [1000] * 500 + [1], [0, 1, 1000]),
        ([4, 4, 4], [4]),
    ],
)
def test_centres_match_hand_computed_values(spark, values, centres):
    df = to_spark_df(spark, pd.DataFrame({"x": values}))
    model = fit_kmeans(TrainingSet(df, len(values), "id", ["x"]))
    assert sorted(model.centres.ravel()) == pytest.approx(centres)

"""End-to-end job tests, from input paths to output tables."""

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.brute_force import X, split_train_test
from tests.helpers import assert_close, to_indexed_pandas
from traitmill.catalog import ANALYSIS_COLUMNS
from traitmill.plans.balancing import balance_panel
from traitmill.queries import clustering, features
from traitmill.sources.tables import read_table

PREPARATION_TABLES = {"missing_cells", "trait_shares", "set_aside", "variance_spectrum"}


def compute_expected_reduced_rows(data_dir: str, table_name: str) -> pd.DataFrame:
    records = brute_force.load_encodable_lines(data_dir, table_name)
    scores = brute_force.Reduction(records, ANALYSIS_COLUMNS).scores(records)
    return scores.assign(disease_trait=records.disease_trait)


def list_outputs(output_dir) -> set[str]:
    return {path.name for path in output_dir.iterdir()}


def get_class_and_row_counts(scores: pd.DataFrame) -> set[tuple]:
    return set(zip(scores.n_classes, scores.train_rows, scores.test_rows))


def assert_regression_scores(scores: pd.DataFrame, reduced_pdf: pd.DataFrame) -> None:
    train, test = split_train_test(reduced_pdf)
    assert list(scores.index) == ["cnn", "forest", "linear", "svr", "tree"]
    assert set(zip(scores.train_rows, scores.test_rows)) == {(len(train), len(test))}
    np.testing.assert_allclose(scores.label_variance, test.pc11.var(ddof=0), 1e-8)
    np.testing.assert_allclose(
        scores.mse.linear, brute_force.linear_test_mse(train, test), 1e-8
    )
    np.testing.assert_allclose(scores.rmse**2, scores.mse)
    np.testing.assert_allclose(scores.r2, 1 - scores.mse / scores.label_variance)


def test_balancing_job(spark, any_dir, tmp_path):
    by_trait = compute_expected_reduced_rows(any_dir, "panel_lines").groupby(
        "disease_trait"
    )[X]
    result = balance_panel(spark, f"{any_dir}/panel_lines.parquet", str(tmp_path))
    summary = to_indexed_pandas(result, "disease_trait", "component")
    assert list(summary.original_rows) == list(by_trait.count().stack())
    assert set(summary.original_rows + summary.synthetic_rows) == {
        by_trait.size().max()
    }
    np.testing.assert_allclose(summary.min_score, by_trait.min().stack(), atol=1e-9)
    np.testing.assert_allclose(summary.max_score, by_trait.max().stack(), atol=1e-9)
    assert summary.mean_score.between(summary.min_score, summary.max_score).all()
    density = to_indexed_pandas(spark.read.parquet(f"{tmp_path}/pair_density"))
    assert density.n_rows.sum() == 55 * by_trait.ngroups * by_trait.size().max()


def test_clustering_job(spark, data_dir):
    expected = compute_expected_reduced_rows(data_dir, "panel_lines")
    actual = to_indexed_pandas(clustering.panel_to_trait_clusters(spark, data_dir))
    assert list(actual.line_id.isna()) == list(actual.is_synthetic)
    assert_close(
        actual[~actual.is_synthetic].set_index("line_id").sort_index(), expected[X]
    )
    assert set(actual.disease_trait.value_counts()) == {
        expected.disease_trait.value_counts().max()
    }
    centroids = actual.groupby("cluster")[X].mean()
    nearest = (
        ((actual[X].values[:, None] - centroids.values) ** 2).sum(axis=2).argmin(axis=1)
    )
    assert list(centroids.index) == [0, 1, 2]
    assert (nearest == actual.cluster).mean() >= 0.9

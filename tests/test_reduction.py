"""Tests for category indexing, feature scaling and PCA."""

from unittest.mock import patch

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import spark_partition_id

from tests import brute_force
from tests.helpers import (
    assert_close,
    assert_matches_sql,
    temporary_conf,
    to_indexed_pandas,
    to_spark_df,
    to_sorted_tuples,
)
from traitmill.catalog import (
    ANALYSIS_COLUMNS,
    NUMBER_COLUMNS,
    PREDICTOR_COLUMNS,
)
from traitmill.operators.indexing import fit_dictionaries
from traitmill.operators.moments import column_moments
from traitmill.operators.scaling import fit_scaler
from traitmill.queries import features, features_sql, loading, streams
from traitmill.runtime import create_local_table


@pytest.fixture(scope="module")
def records(any_dir):
    return brute_force.get_encodable_rows(brute_force.table(any_dir, "associations"))


@pytest.fixture(scope="module")
def expected(records):
    return brute_force.Reduction(records, ANALYSIS_COLUMNS)


def test_variance_spectrum(spark, any_dir, expected):
    spectrum = to_indexed_pandas(
        features.pca_variance_spectrum(spark, any_dir), "component"
    )
    assert list(spectrum.index) == list(range(1, 12))
    np.testing.assert_allclose(spectrum.variance_share, expected.shares, rtol=1e-9)
    np.testing.assert_allclose(
        spectrum.cumulative_share, expected.shares.cumsum(), rtol=1e-9
    )
    assert set(spectrum.components_for_95) == {
        (expected.shares.cumsum() < 0.95).sum() + 1
    }


def test_loadings(spark, any_dir, expected):
    loadings = to_indexed_pandas(
        features.pca_loadings(spark, any_dir), "component", "feature"
    ).loading
    assert_close(
        loadings.unstack(), pd.DataFrame(expected.axes, range(1, 12), expected.columns)
    )


def test_scores_for_95_percent_explained_variance(spark, any_dir, records, expected):
    scores = to_indexed_pandas(
        features.pca_scores_for_95_percent(spark, any_dir), "record_id", "component"
    )
    n_components = (expected.shares.cumsum() < 0.95).sum() + 1
    assert len(scores) == n_components * len(records)
    assert_close(
        scores.score.unstack().add_prefix("pc"),
        expected.scores(records).iloc[:, :n_components],
    )


def test_pipeline_fitted_on_training_set_transforms_all_rows(spark, any_dir, records):
    train, test = brute_force.split_train_test(records)
    actual = to_indexed_pandas(
        features.fit_on_train_reduce_all(spark, any_dir), "record_id"
    )
    assert_close(
        actual, brute_force.Reduction(train, PREDICTOR_COLUMNS).scores(records)
    )
    assert list(actual.index[actual.is_test]) == list(test.index)
    assert list(actual.disease_trait) == list(records.disease_trait)


def test_raw_catalog_to_reduced_table(spark, any_dir):
    parsed = brute_force.load_encodable_lines(any_dir, "catalog_lines")
    actual = to_indexed_pandas(
        loading.catalog_to_reduced_table(spark, any_dir), "line_id"
    )
    assert_close(actual, brute_force.Reduction(parsed, ANALYSIS_COLUMNS).scores(parsed))


def test_feed_is_reduced_with_model_fitted_on_catalog(spark, any_dir, records):
    feed = brute_force.drop_invalid_rows(
        brute_force.table(any_dir, "association_feed"), NUMBER_COLUMNS
    )
    feed = feed[~feed.index.duplicated()]
    actual = to_indexed_pandas(streams.stream_reduce_feed(spark, any_dir), "feed_id")
    assert_close(actual, brute_force.Reduction(records, PREDICTOR_COLUMNS).scores(feed))
    assert list(actual.disease_trait) == list(feed.disease_trait)


def test_dictionaries_too_large_to_broadcast(spark, awkward_dir, tight_limits):
    indexed_df = features.index_feed_with_unseen(spark, awkward_dir)
    assert_matches_sql(indexed_df, features_sql.INDEX_FEED_WITH_UNSEEN, awkward_dir)


def test_scaling_training_rows_skips_key_counting(spark, awkward_dir, tight_limits):
    with patch("traitmill.operators.joins.KeyCensus", side_effect=AssertionError):
        scaled_df = features.minmax_scaled_features(spark, awkward_dir)
    assert_matches_sql(scaled_df, features_sql.MINMAX_SCALED_FEATURES, awkward_dir)


def test_dictionary_join_distributes_hot_key_across_partitions(spark, tight_limits):
    df = spark.range(1800).selectExpr("id", "if(id % 3 = 0, 'hot', string(id)) AS k")
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.enabled": False,
    }
    with temporary_conf(spark, shuffle_join_conf):
        indexed_df = fit_dictionaries(df, ["k"]).transform(df, fitted=True)
        actual = to_indexed_pandas(
            indexed_df.withColumn("part", spark_partition_id()), "id"
        )
    hot_key_rows = actual[actual.k_index == 0]
    assert len(actual) == 1800 and list(hot_key_rows.k) == ["hot"] * 600
    assert hot_key_rows.part.value_counts().max() < 300


def test_numeric_values_are_indexed_as_strings(spark):
    df = create_local_table(spark, [(10,), (9,), (2,), (2,), (100,)], "`a.b c` int")
    ranked = to_indexed_pandas(
        fit_dictionaries(df, ["a.b c"]).transform(df).distinct(), "a.b c_index"
    )
    assert list(ranked["a.b c"]) == [2, 10, 100, 9]


def test_unseen_and_null_categories(spark):
    dictionaries = fit_dictionaries(
        create_local_table(spark, ["a", "b", "b", [None]], "k string"), ["k"]
    )
    new_df = create_local_table(spark, ["a", "z", [None]], "k string")
    assert to_sorted_tuples(dictionaries.transform(new_df)) == [
        ("a", 1.0),
        ("z", 2.0),
        (None, 2.0),
    ]
    assert to_sorted_tuples(dictionaries.transform(new_df, "skip")) == [("a", 1.0)]
    with pytest.raises(Exception, match="unseen category"):
        dictionaries.transform(new_df, "error").collect()


def test_scaler_handles_constant_columns_and_extreme_ranges(spark):
    rows = [(1.0, 5, -1e308), (2.0, 5, 0.0), (9.0, 5, 1e308)]
    df = create_local_table(spark, rows, "x double, y bigint, z double")
    scaled_df = fit_scaler(df, df.columns).transform(df)
    assert to_sorted_tuples(scaled_df) == [
        (0.0, 0.5, 0.0),
        (0.125, 0.5, 0.5),
        (1.0, 0.5, 1.0),
    ]


def test_moments_are_numerically_stable_and_mergeable(spark):
    pdf = pd.DataFrame(
        np.random.default_rng(1).normal(1e8, 1, (200, 2)), columns=["a", "b"]
    )
    df = to_spark_df(spark, pdf)
    partials = [
        column_moments(df.filter(f"id % 3 = {n}"), ["a", "b"]) for n in range(4)
    ]
    merged = partials[3] + partials[0] + partials[1] + partials[2]
    np.testing.assert_allclose(merged.scatter / 199, (pdf - 1e8).cov(), atol=1e-7)

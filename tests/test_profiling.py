"""Tests for missing values, class counts, sketches and metrics, using hand-checkable cases."""

from math import inf, nan

import pytest

from tests import brute_force
from tests.helpers import to_indexed_pandas, get_physical_plan, to_sorted_tuples
from traitmill.catalog import TEXT_COLUMNS
from traitmill.operators import metrics, sketches
from traitmill.operators.charts import actual_vs_predicted
from traitmill.operators.classes import class_shares
from traitmill.operators.cleaning import drop_incomplete, unusable_rows, usable_rows
from traitmill.queries.cleaning import drop_incomplete_rows
from traitmill.queries.profiling import (
    approximate_category_cardinality,
    approximate_frequent_categories,
)
from traitmill.runtime import create_local_table


def test_nan_is_complete_but_not_usable(spark):
    df = create_local_table(
        spark, list(enumerate([None, nan, -inf, 1.0])), "id int, x double"
    )
    assert to_sorted_tuples(drop_incomplete(df, ["x"]).select("id")) == [
        (1,),
        (2,),
        (3,),
    ]
    assert to_sorted_tuples(usable_rows(df, ["id", "x"])) == [(3, 1.0)]
    assert to_sorted_tuples(unusable_rows(df, ["id", "x"]).drop("x")) == [
        (n, ["x"]) for n in range(3)
    ]


def test_completeness_filter_is_pushed_down(spark, data_dir):
    plan = get_physical_plan(drop_incomplete_rows(spark, data_dir))
    assert "PushedFilters: [IsNotNull(initial_sample_size)" in plan


def test_null_label_is_counted_as_a_class(spark):
    df = create_local_table(spark, ["a", "a", "b", [None]], "label string")
    assert to_sorted_tuples(class_shares(df, "label")) == [
        ("a", 2, 50.0),
        ("b", 1, 25.0),
        (None, 1, 25.0),
    ]


def test_cardinality_estimates(spark, any_dir):
    pdf = brute_force.table(any_dir, "associations")
    estimates = to_indexed_pandas(
        approximate_category_cardinality(spark, any_dir), "column_name"
    )
    for name in TEXT_COLUMNS:
        assert estimates.n_values[name] == pdf[name].count()
        assert estimates.approx_distinct[name] == pytest.approx(
            pdf[name].nunique(), rel=0.04
        )


def test_frequent_categories(spark, any_dir):
    pdf = brute_force.table(any_dir, "associations")
    actual = to_indexed_pandas(
        approximate_frequent_categories(spark, any_dir), "column_name", "category"
    )
    for name in TEXT_COLUMNS:
        counts = pdf[name].value_counts()
        estimates = actual.loc[name]
        assert set(estimates.n_values) == {counts.sum()}
        assert set(counts.index[counts >= 0.01 * counts.sum()]) <= set(estimates.index)
        assert counts[estimates.index].min() >= 0.005 * counts.sum()
        assert (estimates.approx_count - counts).abs().max() <= 0.0025 * counts.sum()


def test_sketches_stay_accurate_when_cardinality_exceeds_capacity(spark):
    category_expr = "CASE WHEN id % 100 = 0 THEN '' WHEN id % 201 = 0 THEN 'rare' ELSE string(id) END AS k"
    df = spark.range(0, 300_000, 1, 5).selectExpr(category_expr)
    ((_, category, count, _),) = to_sorted_tuples(
        sketches.frequent_categories(df, ["k"])
    )
    assert (category, count) == ("", pytest.approx(3000, abs=750))
    ((_, _, approx_distinct),) = to_sorted_tuples(
        sketches.approximate_cardinality(df, ["k"])
    )
    assert approx_distinct == pytest.approx(df.distinct().count(), rel=0.04)


def test_regression_scores(spark):
    pairs = [(1.0, 2.0), (2.0, 2.0), (3.0, 1.0), (6.0, 7.0), (1.0, nan), (None, 1.0)]
    df = create_local_table(spark, pairs, "label double, prediction double")
    (scores,) = to_sorted_tuples(metrics.regression_scores(df))
    assert scores == pytest.approx((4, 2, 3.5, 1.5, 1.5**0.5, 1, 4 / 7))
    grid = actual_vs_predicted(df, bins=2)
    assert to_sorted_tuples(grid) == [(0, 0, 3, 1.0, 6.0), (1, 2, 1, 1.0, 6.0)]


@pytest.mark.parametrize(("zero_division", "precision"), [(1, 11 / 18), (0, 8 / 18)])
def test_precision_for_class_with_no_predictions(spark, zero_division, precision):
    pairs = list(zip("aaabbc", "aabbab"))
    df = create_local_table(spark, pairs, "label string, prediction string")
    (scores,) = to_sorted_tuples(
        metrics.classification_scores(df, zero_division=zero_division)
    )
    assert scores == pytest.approx((6, 0.5, precision, 0.5, 7 / 15))

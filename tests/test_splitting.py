"""Tests for dataset splitting and sampling."""

import pandas as pd
import pytest

from tests import brute_force
from tests.helpers import to_indexed_pandas, get_physical_plan, to_sorted_tuples
from traitmill.operators.splitting import (
    exact_split,
    stable_split,
    subsample,
    three_way_split,
)
from traitmill.queries.splitting import approximate_train_test_split


@pytest.mark.parametrize(
    ("n_rows", "n_test"), [(0, 0), (1, 1), (5, 1), (11, 3), (15, 3)]
)
def test_exact_split_holds_out_20_percent_rounded_up(spark, n_rows, n_test):
    split = exact_split(spark.range(n_rows), "id")
    assert (split.n_test, split.test.count()) == (n_test, n_test)
    assert (split.n_train, split.train.count()) == (n_rows - n_test,) * 2


def test_exact_split_refines_large_buckets_without_shuffling_rows(spark, tight_limits):
    split = exact_split(spark.range(0, 50_000, 1, 7), "id")
    _, expected = brute_force.split_train_test(pd.DataFrame(index=range(50_000)))
    assert list(to_indexed_pandas(split.test, "id").index) == list(expected.index)
    assert "Exchange" not in get_physical_plan(split.rows)


def test_exact_and_three_way_splits_select_same_validation_rows(spark):
    split = exact_split(spark.range(103), "id")
    subsets_df = three_way_split(spark.range(103).repartition(5), "id")
    sizes = to_sorted_tuples(subsets_df.groupBy("subset").count())
    assert sizes == [("test", 21), ("train", 65), ("validation", 17)]
    validation_df = subsets_df.filter("subset = 'validation'").select("id")
    assert to_sorted_tuples(
        split.rows.filter(split.is_validation()).select("id")
    ) == to_sorted_tuples(validation_df)


@pytest.mark.parametrize(
    ("n_rows", "share", "n_drawn"), [(9, 0.1, 0), (39, 0.1, 3), (100, 0.29, 29)]
)
def test_sample_size(spark, n_rows, share, n_drawn):
    assert subsample(spark.range(n_rows), "id", share).count() == n_drawn


def test_stable_split_preserves_assignments_as_table_grows(spark):
    small_df, large_df = (
        stable_split(spark.range(0, n, 1, n // 100), "id") for n in (300, 900)
    )
    assert to_sorted_tuples(small_df) == to_sorted_tuples(large_df.filter("id < 300"))
    assert to_sorted_tuples(small_df) != to_sorted_tuples(
        stable_split(spark.range(300), "id", seed=1)
    )


def test_stable_split_holds_out_about_20_percent_of_each_subset(spark, data_dir):
    split = to_indexed_pandas(
        approximate_train_test_split(spark, data_dir), "record_id"
    )
    trait_groups = [
        group for _, group in split.groupby("disease_trait") if len(group) >= 200
    ]
    for subset in (
        split,
        split.iloc[: len(split) // 2],
        split.iloc[len(split) // 2 :],
        *trait_groups,
    ):
        assert abs(subset.is_test.sum() - len(subset) / 5) <= 2.5 * len(subset) ** 0.5

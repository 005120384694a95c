"""Tests for size-checked broadcasts, key skew, global ordering and the checkpoint directory."""

from types import SimpleNamespace
from unittest.mock import Mock

import pyarrow as pa
import pytest
from pyspark.sql.functions import desc, spark_partition_id

from tests.helpers import to_indexed_pandas, get_physical_plan, to_sorted_tuples
from traitmill.operators.joins import apply_by_key, lookup_join, materialize_with_stats
from traitmill.operators.ordering import with_position
from traitmill.runtime import (
    shared_checkpoint_dir,
    create_local_table,
    run_concurrently,
)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows share a hot key and a third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id) END AS k"
    return spark.range(900).selectExpr("id", key_expr)


@pytest.fixture
def side(spark):
    return create_local_table(
        spark, [("hot", 1), (None, 2), ("1", 3), ("unused", 4)], "k string, v int"
    )


def test_small_lookup_table_is_broadcast(skewed, side):
    assert "BroadcastHashJoin" in get_physical_plan(
        lookup_join(skewed, materialize_with_stats(side), ["k"])
    )


def test_left_lookup_join_returns_each_row_once(skewed, side, any_limits):
    joined_df = lookup_join(skewed, materialize_with_stats(side), ["k"], "left")
    assert joined_df.columns == ["id", "k", "v"]
    assert to_sorted_tuples(joined_df.groupBy("v").count()) == [
        (1, 300),
        (2, 300),
        (3, 1),
        (None, 299),
    ]


def test_shuffle_lookup_join_spreads_hot_keys_across_partitions(
    spark, skewed, side, tight_limits
):
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    for name, value in conf_overrides.items():
        spark.conf.set(name, value)
    try:
        joined_df = lookup_join(skewed, materialize_with_stats(side), ["k"], "left")
        assert "SortMergeJoin" in get_physical_plan(joined_df)
        assert (
            to_indexed_pandas(joined_df.select(spark_partition_id()))
            .value_counts()
            .max()
            < 300
        )
    finally:
        for name in conf_overrides:
            spark.conf.unset(name)


def test_apply_by_key_splits_hot_keys_into_batches(skewed, side, tight_limits):
    def count_rows(batch: pa.Table, side_batch: pa.Table) -> pa.Table:
        return pa.table({"n_rows": [batch.num_rows], "n_side": [side_batch.num_rows]})

    batch_sizes = to_indexed_pandas(
        apply_by_key(skewed, side, "k", count_rows, "n_rows bigint, n_side bigint", 4)
    )
    assert batch_sizes.n_rows.sum() == 900
    assert batch_sizes.n_rows.max() < 80
    assert set(batch_sizes.n_side[batch_sizes.n_rows > 1]) == {1}


def test_positions_are_consecutive_across_range_partitions(spark, skewed):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        indexed_df = with_position(skewed, [desc("k"), "id"], "place")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    actual = to_indexed_pandas(
        indexed_df.withColumn("part", spark_partition_id()), "place"
    )
    assert actual.part.nunique() == 8
    assert (
        actual.id.to_dict()
        == to_indexed_pandas(skewed.orderBy(desc("k"), "id")).id.to_dict()
    )


def test_shared_checkpoint_dir_uses_configured_path(spark):
    assert spark.conf.get("spark.checkpoint.dir") in shared_checkpoint_dir(spark)


def test_cluster_requires_configured_checkpoint_dir():
    mock_context = Mock(master="yarn", **{"getCheckpointDir.return_value": None})
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_checkpoint_dir(SimpleNamespace(sparkContext=mock_context, conf={}))
    shared_checkpoint_dir(
        SimpleNamespace(
            sparkContext=mock_context, conf={"spark.checkpoint.dir": "hdfs:///x"}
        )
    )
    mock_context.setCheckpointDir.assert_called_once_with("hdfs:///x")


def test_run_concurrently_preserves_order_and_propagates_exceptions(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(2).count) == [3, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)

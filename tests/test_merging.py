"""Tests for KeyedTable upserts and for merging the feed into the cleaned catalog."""

import re

import pytest

from tests.helpers import (
    assert_matches_sql,
    temporary_conf,
    get_physical_plan,
    to_sorted_tuples,
)
from traitmill.plans.merge import (
    open_clean_table,
    merge_feed,
    merge_feed_at,
    store_catalog_at,
)
from traitmill.queries.cleaning_sql import MERGE_FEED_INTO_CLEAN_TABLE
from traitmill.runtime import create_local_table
from traitmill.sources.keyed_table import KeyedTable
from traitmill.sources.tables import read_table

SCHEMA = "name string, value int"


def test_upserts_with_null_keys_replays_and_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["name"], compact_after=2)
    expected = {}
    for revision, keys in enumerate(
        [["a", None], ["b", None], [None], ["a"], [], ["b"]]
    ):
        changes = dict.fromkeys(keys, revision)
        assert dict(to_sorted_tuples(table.read())) == expected
        for _ in range(2):
            table.upsert(
                create_local_table(spark, list(changes.items()), SCHEMA), revision
            )
        assert dict(to_sorted_tuples(table.read(before=revision))) == expected
        expected |= changes
    assert to_sorted_tuples(table.read()) == [("a", 3), ("b", 5), (None, 2)]
    assert len(list(tmp_path.glob("snapshot-*"))) == 2


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["name"])
    df = create_local_table(spark, [("a", 1), ("b", 0)], SCHEMA).repartition(2)
    table.replace(df)
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.upsert(df.selectExpr("name", "int(7 / value) AS value"))
    assert to_sorted_tuples(table.read()) == [("a", 1), ("b", 0)]
    table.upsert(df.selectExpr("name", "value + 7 AS value"))
    assert to_sorted_tuples(table.read()) == [("a", 8), ("b", 7)]


def test_merge_handles_out_of_order_batches_and_is_idempotent(
    spark, awkward_dir, tmp_path, any_limits
):
    store_catalog_at(spark, f"{awkward_dir}/associations.parquet", str(tmp_path))
    table = open_clean_table(spark, str(tmp_path))
    feed_df = read_table(spark, awkward_dir, "association_feed")
    merge_feed(table, feed_df.filter("released_at >= '2025-03-09'"))
    merge_feed(table, feed_df.filter("released_at < '2025-03-09'"))
    assert_matches_sql(table.read(), MERGE_FEED_INTO_CLEAN_TABLE, awkward_dir)

    merged_df = merge_feed_at(
        spark, f"{awkward_dir}/association_feed.parquet", str(tmp_path)
    )
    assert_matches_sql(merged_df, MERGE_FEED_INTO_CLEAN_TABLE, awkward_dir)
    assert spark.read.parquet(str(max(tmp_path.glob("changes-*")))).isEmpty()


def test_reading_merged_table_does_not_shuffle_snapshot(spark, awkward_dir, tmp_path):
    store_catalog_at(spark, f"{awkward_dir}/associations.parquet", str(tmp_path))
    with temporary_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        merged_df = merge_feed_at(
            spark, f"{awkward_dir}/association_feed.parquet", str(tmp_path)
        )
        assert "hashpartitioning" not in get_physical_plan(merged_df)


def test_composite_keys_with_different_null_positions_are_distinct(spark, tmp_path):
    schema = "a string, b string"
    table = KeyedTable(spark, str(tmp_path), schema, ["a", "b"])
    for row in (("x", None), (None, "x")):
        table.upsert(create_local_table(spark, [row], schema))
    assert to_sorted_tuples(table.read()) == [("x", None), (None, "x")]


def test_stored_value_lookup_does_not_scan_key_columns(spark, tmp_path, any_limits):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["name"])
    keys_df = create_local_table(spark, ["a", "b", "z", [None]], "name string")
    assert {
        value for _, value in to_sorted_tuples(table.with_stored(keys_df, "value"))
    } == {None}
    for rows in ([("a", 1), ("b", 1), ("c", 1)], [("b", 2), (None, 2)], [("b", 3)]):
        table.upsert(create_local_table(spark, rows, SCHEMA))
    actual = table.with_stored(keys_df, "value")
    read_schemas = re.findall(r"ReadSchema: struct<(.*)>", get_physical_plan(actual))
    assert read_schemas and not any("name" in schema for schema in read_schemas)
    assert to_sorted_tuples(actual) == [("a", 1), ("b", 3), ("z", None), (None, 2)]


def test_lookup_raises_when_stored_rows_lack_key_digests(spark, tmp_path):
    df = create_local_table(spark, [("a", 1)], SCHEMA)
    df.write.parquet(f"{tmp_path}/snapshot-0")
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["name"])
    with pytest.raises(Exception, match="lacks key digests"):
        table.with_stored(df.select("name"), "value").collect()

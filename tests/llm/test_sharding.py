import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import pytest

from tests.helpers import to_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_prose,
    add_conflicting_columns,
)
from traitmill.llm import queries
from traitmill.llm.sharding import plan_shards, shard_documents, write_shards
from traitmill.runtime import create_local_table


def least_capacity(sizes, n_shards):
    """Compute the minimum shard capacity by dynamic programming over all contiguous splits."""
    min_capacities = prefix_sums = list(accumulate(sizes, initial=0))
    for _ in range(n_shards - 1):
        min_capacities = [
            min(
                max(min_capacities[split], prefix_sum - prefix_sums[split])
                for split in range(end + 1)
            )
            for end, prefix_sum in enumerate(prefix_sums)
        ]
    return min_capacities[-1]


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize(
    "n_groups, n_shards, largest, runs_per_pass",
    [
        (300, 7, 50, 16),
        (300, 16, 5000, 64),
        (200, 16, 1, 2**14),
        (5, 16, 9, 4),
        (40, 1, 9, 2),
    ],
)
def test_plan_minimizes_shard_capacity(
    spark, n_groups, n_shards, largest, runs_per_pass
):
    rng = random.Random(n_groups + n_shards)
    keys = sorted(
        [-(2**63), *(rng.randrange(-(2**63), 2**63) for _ in range(n_groups - 1))]
    )
    sizes = [rng.randint(1, min(largest, 50)) for _ in keys]
    sizes[n_groups // 3] = largest
    df = create_local_table(spark, list(zip(keys, sizes)) * 2, "key long, size long")
    plan = plan_shards(df, n_shards, runs_per_pass)
    assert plan.capacity == max(plan.sizes) == 2 * least_capacity(sizes, n_shards)
    assert len(plan.sizes) == min(n_shards, n_groups)
    shard_sizes_df = df.groupBy(plan.shard_of(df.key).alias("shard")).sum("size")
    assert dict(shard_sizes_df.collect()) == dict(enumerate(plan.sizes))


def test_duplicates_share_one_shard_and_other_shards_stay_balanced(spark, any_limits):
    texts = [generate_prose(seed, 30) for seed in range(600)] + [
        generate_prose(-1, 30)
    ] * 300
    rows = shard_documents(make_documents(spark, texts), 8, part_bytes=2000).collect()
    assert_contiguous_slots(rows)
    (hot_shard,) = {row.shard for row in rows if row.doc_id >= 600}
    other_counts = Counter(row.shard for row in rows if row.shard != hot_shard)
    assert len(other_counts) == 7 and max(other_counts.values()) < 2 * min(
        other_counts.values()
    )


def test_edge_case_shard_assignments_are_independent_of_partitioning(spark):
    doc_ids = [None, None, 1, 1, *range(2, 2 * len(EDGE_CASE_TEXTS) - 2)]
    docs = make_documents(
        spark, [text for text in EDGE_CASE_TEXTS for _ in range(2)], doc_ids
    )
    docs = add_conflicting_columns(
        docs, "key", "Part", "start", "size", "draw", "count", "a.b"
    )
    sharded_df = shard_documents(add_conflicting_columns(docs, "shard", "slot"), 4)
    assert to_sorted_tuples(sharded_df.drop("shard", "slot")) == to_sorted_tuples(docs)
    assert_contiguous_slots(sharded_df.collect())
    assert sharded_df.select("text", "shard").distinct().count() == len(EDGE_CASE_TEXTS)
    assignment_cols = ["doc_id", "shard", "slot"]
    assert to_sorted_tuples(
        shard_documents(docs.coalesce(1), 4)[assignment_cols]
    ) == to_sorted_tuples(sharded_df[assignment_cols])
    assert shard_documents(docs.limit(0)).collect() == []


def test_written_shards_contain_all_documents(spark, tmp_path):
    docs = make_documents(spark, [generate_prose(seed) for seed in range(20)])
    write_shards(docs, str(tmp_path / "shards"), 3)
    assert len(list(tmp_path.glob("shards/shard=*"))) == 3
    assert to_sorted_tuples(
        spark.read.parquet(str(tmp_path / "shards"))[docs.columns]
    ) == to_sorted_tuples(docs)


def test_query_produces_sixteen_balanced_shards(spark, data_dir):
    assignments = collect_by_id(queries.balanced_shards(spark, data_dir))
    shard_sizes, group_sizes = Counter(), Counter()
    for doc in spark.read.parquet(f"{data_dir}/documents.parquet").collect():
        text_bytes = (doc.text or "").encode()
        row = assignments[doc.doc_id]
        assert (row.size, row.text_crc32) == (
            len(text_bytes) + 1,
            zlib.crc32(text_bytes),
        )
        shard_sizes[row.shard] += row.size
        group_sizes[doc.text] += row.size
    assert_contiguous_slots(assignments.values())
    assert sorted(shard_sizes) == list(range(16))
    assert max(shard_sizes.values()) <= shard_sizes.total() / 16 + max(
        group_sizes.values()
    )

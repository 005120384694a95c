"""Size-balanced sharding that co-locates duplicate texts, using minimax contiguous partitioning.

Identical texts form one atomic group. Groups are ordered by text hash, which also randomizes the
corpus order. Binary search finds the minimum capacity at which a greedy pass fits all groups into
the shards. Groups are never collected to the driver: the search runs on total sizes per key range,
and Spark refines only the ranges that may still contain a shard boundary until the result is exact.
"""

from bisect import bisect_left, bisect_right
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    pmod,
    row_number,
    shiftright,
    when,
    xxhash64,
)

from traitmill.llm.documents import select_id_and_text, unique_column_name, text_bytes
from traitmill.operators.joins import materialize_with_stats
from traitmill.runtime import materialize


@dataclass(frozen=True)
class ShardPlan:
    """The minimum feasible shard capacity, and the first key and size of each non-empty shard."""

    capacity: int
    first_keys: list[int]
    sizes: list[int]

    def shard_of(self, key: Column) -> Column:
        """Return an expression that maps a group key to its shard using a binary decision tree."""

        def build_tree(low: int, high: int) -> Column:
            if high - low <= 1:
                return lit(low)
            mid = (low + high) // 2
            is_before = key < self.first_keys[mid]
            return when(is_before, build_tree(low, mid)).otherwise(
                build_tree(mid, high)
            )

        return build_tree(0, len(self.first_keys))


class _KeyRange(NamedTuple):
    """A range of group keys that share a bit prefix, and its total size."""

    first_key: int
    last_key: int
    size: int


def shard_documents(
    docs: DataFrame, n_shards: int = 16, part_bytes: int = 2**22
) -> DataFrame:
    """Assign each row a `shard` and a `slot`, its contiguous 0-based index within the shard.

    A row's size is the UTF-8 byte length of its text plus one. Null texts form one group, with
    size 1 per row. Null ids and duplicate rows are assigned slots like any other row. If there are
    fewer groups than shards, the trailing shards are empty. Existing `shard` and `slot` columns
    are overwritten, and all other columns are preserved.

    To assign slots, each shard is salted by a hash of text and id into buckets of about
    `part_bytes`, so neither a whole shard nor a heavily duplicated text ends up in a single task.
    """
    text = col("text").cast("string")
    key = xxhash64(text)
    row_hash = xxhash64(text, col("doc_id").cast("long"))
    size_cols = (
        key.alias("key"),
        row_hash.alias("draw"),
        (text_bytes() + 1).alias("size"),
    )
    sizes = materialize(select_id_and_text(docs).select(*size_cols))
    plan = plan_shards(sizes, n_shards)
    n_buckets = lit(plan.capacity // part_bytes + 1)

    salt_col = unique_column_name(docs, "part")
    offset_col = unique_column_name(docs, "start")
    group_cols = plan.shard_of(col("key")).alias("shard"), pmod(
        "draw", n_buckets
    ).alias(salt_col)
    offset = F.sum("count").over(Window.partitionBy("shard").orderBy(salt_col)) - col(
        "count"
    )
    offsets = materialize_with_stats(
        sizes.groupBy(*group_cols)
        .count()
        .select("shard", salt_col, offset.alias(offset_col))
    )

    sharded = docs.withColumn("shard", key).withColumns(
        {"shard": plan.shard_of(col("shard")), salt_col: pmod(row_hash, n_buckets)}
    )
    rank = row_number().over(
        Window.partitionBy("shard", salt_col).orderBy("doc_id", row_hash)
    )
    offsets_df = broadcast(offsets.table) if offsets.fits_broadcast else offsets.table
    ranked = sharded.withColumn("slot", rank).join(offsets_df, ["shard", salt_col])
    return ranked.withColumn("slot", col(offset_col) + col("slot") - 1).drop(
        salt_col, offset_col
    )


def write_shards(docs: DataFrame, path: str, n_shards: int = 16) -> None:
    """Write the output of `shard_documents` to a new path as Parquet, partitioned by shard."""
    shard_documents(docs, n_shards).write.partitionBy("shard").parquet(path)


def plan_shards(
    sizes: DataFrame, n_shards: int, ranges_per_pass: int = 2**14
) -> ShardPlan:
    """Cut rows `(key long, size long)`, in key order, so that the largest shard is least.

    Rows of one key stay together, and sizes are positive. A pass brings back about `runs_per_pass`
    totals, or two for each undecided run, of which there are on the order of `n_shards` squared.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    shift = 64 - max(1, ranges_per_pass.bit_length() - 1)
    ranges = _collect_key_ranges(sizes, shift)
    if not ranges:
        return ShardPlan(0, [], [])
    while True:
        index = _KeyRangeIndex(ranges, n_shards)
        lower = index.least_capacity(divide=True)
        upper = index.least_capacity(divide=False)
        unresolved = index.undecided(lower, upper)
        if not unresolved:
            return index.cut(upper)
        prefixes = ", ".join(f"{r.first_key >> shift}L" for r in unresolved)
        unresolved_df = sizes.filter(f"shiftright(key, {shift}) IN ({prefixes})")
        shift = max(
            0, shift - max(1, (ranges_per_pass // len(unresolved)).bit_length() - 1)
        )
        ranges = sorted(
            (set(ranges) - unresolved).union(_collect_key_ranges(unresolved_df, shift))
        )


def _collect_key_ranges(df: DataFrame, shift: int) -> list[_KeyRange]:
    ranges = df.groupBy(shiftright("key", shift)).agg(
        F.min("key"), F.max("key"), F.sum("size")
    )
    return sorted(_KeyRange(*row[1:]) for row in ranges.collect())


class _KeyRangeIndex:
    """Prefix-sum index over sorted key ranges, addressed by cumulative byte offset."""

    def __init__(self, ranges: list[_KeyRange], n_shards: int):
        self.runs, self.n_shards = ranges, n_shards
        self.edges = list(accumulate((r.size for r in ranges), initial=0))
        self.divisible = [r.first_key < r.last_key for r in ranges] + [False]

    def greedy(self, capacity: int, divide: bool) -> list[int]:
        """Return the end offset of each shard when filled greedily up to `capacity`.

        Boundaries between ranges are always feasible. With `divide`, a boundary may also fall
        anywhere inside a multi-key range, which gives an upper bound on the true end offsets.
        """
        ends = [0]
        for _ in range(self.n_shards):
            max_end = min(ends[-1] + capacity, self.edges[-1])
            range_idx = self._run_at(max_end)
            ends.append(
                max_end
                if divide and self.divisible[range_idx]
                else self.edges[range_idx]
            )
        return ends[1:]

    def least_capacity(self, divide: bool) -> int:
        """Return the minimum capacity at which the greedy pass fits all ranges."""
        total = self.edges[-1]
        return bisect_left(
            range(total), total, key=lambda size: self.greedy(size, divide)[-1]
        )

    def undecided(self, min_capacity: int, max_capacity: int) -> set[_KeyRange]:
        """Return splittable ranges that may hold a greedy boundary within the capacity bounds.

        If there are fewer ranges than shards, all splittable ranges are returned.
        """
        candidates = (
            set(range(len(self.runs))) if len(self.runs) < self.n_shards else set()
        )
        if min_capacity < max_capacity:
            for low, high in zip(
                self.greedy(min_capacity, False), self.greedy(max_capacity, True)
            ):
                candidates.update(range(self._run_at(low), self._run_at(high) + 1))
        return {self.runs[i] for i in candidates if self.divisible[i]}

    def cut(self, capacity: int) -> ShardPlan:
        """Build a plan for `capacity`, spreading out the slack a greedy pass leaves at the end."""
        n_ranges, offsets = len(self.runs), self.edges
        n_shards = min(self.n_shards, n_ranges)
        # Backward greedy pass: min_starts[k] is the earliest range where the last k shards can start.
        min_starts = [n_ranges]
        for _ in range(n_shards):
            min_starts.append(bisect_left(offsets, offsets[min_starts[-1]] - capacity))
        # A range above the target size gets its own shard, so its size is capped at the target,
        # and the span before it is divided into a whole number of shards.
        target_size = self._fair_share(n_shards)
        capped_sums = list(
            accumulate((min(r.size, target_size) for r in self.runs), initial=0)
        )
        span_ends = [i for i, r in enumerate(self.runs) if r.size > target_size] + [
            n_ranges
        ]
        bounds = [0]
        for n_remaining in reversed(range(n_shards)):
            low = max(min_starts[n_remaining], bounds[-1] + 1)
            high = min(
                self._run_at(offsets[bounds[-1]] + capacity), n_ranges - n_remaining
            )
            base = capped_sums[bounds[-1]]
            span = capped_sums[span_ends[bisect_right(span_ends, bounds[-1])]] - base
            target_end = base + span / max(
                1, round((n_remaining + 1) * span / (capped_sums[-1] - base))
            )
            bounds.append(
                min(
                    (abs(capped_sums[i] - target_end), i) for i in range(low, high + 1)
                )[1]
            )
        sizes = [
            offsets[end] - offsets[start] for start, end in zip(bounds, bounds[1:])
        ]
        return ShardPlan(capacity, [self.runs[i].first_key for i in bounds[:-1]], sizes)

    def _fair_share(self, n_shards: int) -> float:
        """Return the mean shard size after giving each range above that mean its own shard."""
        remaining_bytes = self.edges[-1]
        for size in sorted((r.size for r in self.runs), reverse=True):
            if size * n_shards <= remaining_bytes:
                break
            remaining_bytes = remaining_bytes - size
            n_shards = n_shards - 1
        return remaining_bytes / n_shards

    def _run_at(self, offset: int) -> int:
        return bisect_right(self.edges, offset) - 1

"""Build shingle sets for distinct texts and assign cells (blocking keys) by prefix filtering.

Under a global ordering of shingles, any two similar sets share a shingle in their prefixes
(Chaudhuri et al., 2006), and therefore share a cell. Shingles are ordered by ascending corpus
frequency, and each maps to the cell of the first text that contains it. As a result, a text with
enough unique shingles has no cells, near-duplicates share a few, and common passages do not create
large cells.

Texts are hash-partitioned into blocks, and shingles into the same number of buckets. Each block
emits one packed row of counts per bucket, so a shingle is shuffled once per block regardless of its
frequency. Each bucket returns ranks only for shingles that occur at least twice.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    pmod,
    sha2,
    substring,
    unhex,
    xxhash64,
)

from traitmill.llm.documents import repartition_for_compute
from traitmill.llm.ragged import (
    flatten,
    concat_parts,
    lengths_to_offsets,
    parent_indices,
    find_runs,
    iter_text_slices,
    to_binary,
)
from traitmill.llm.words import Words, shingle_sets
from traitmill.operators.joins import lookup_join, materialize_with_stats
from traitmill.runtime import materialize_as_parquet

_COUNTS_SCHEMA = "bucket long, block long, tokens binary, counts binary, holders binary"
_RANKS_SCHEMA = "block long, bucket long, tokens binary, ranks binary"
_SETS_SCHEMA = (
    "digest binary, first_id long, copies long, node long, n_shingles long, "
    "cells array<long>, shingles binary"
)
# A rank packs a shingle's cell into this many low bits and its frequency into the high bits.
_CELL_BITS = 43
_HOLDER_BITS = 16


def text_digest(text: Column) -> Column:
    """Return a 128-bit digest of the text, treating null as an empty string."""
    return substring(unhex(sha2(coalesce(text.cast("string"), lit("")), 256)), 1, 16)


def build_shingle_sets(
    docs: DataFrame, sizes: DataFrame, n_words: int, min_percent: int, block_bytes: int
) -> DataFrame:
    """Materialize one row per distinct text in `(doc_id, text)`; `sizes` is `(digest, size)`.

    Each row has the text's `digest`, smallest doc id (`first_id`), occurrence count (`copies`), a
    unique `node` id, `n_shingles`, `cells` and, if it has at least one cell, its `shingles`.
    """
    n_blocks = max(
        1, math.ceil((sizes.agg(F.sum("size")).first()[0] or 0) / block_bytes)
    )
    shingler = _BlockShingler(n_words, min_percent, n_blocks)
    texts = _collapse_frequent_duplicates(docs, sizes, block_bytes // 4)
    blocks = repartition_for_compute(
        texts.withColumn("block", pmod(xxhash64("digest"), n_blocks)), "block"
    )
    counts = blocks.groupBy("block").applyInArrow(
        lambda rows: shingler.count(rows), _COUNTS_SCHEMA
    )
    ranks = (
        repartition_for_compute(counts, "bucket")
        .groupBy("bucket")
        .applyInArrow(_rank_shingles, _RANKS_SCHEMA)
    )
    cogrouped = blocks.groupBy("block").cogroup(
        repartition_for_compute(ranks, "block").groupBy("block")
    )
    return materialize_as_parquet(
        cogrouped.applyInArrow(
            lambda rows, rank_table: shingler.place(rows, rank_table), _SETS_SCHEMA
        )
    )


def _collapse_frequent_duplicates(
    docs: DataFrame, sizes: DataFrame, max_bytes: int
) -> DataFrame:
    """Return `(digest, text, first_id, copies)`, collapsing duplicates that would skew a block."""
    rows = docs.select(text_digest(col("text")).alias("digest"), "text", "doc_id")
    digest_stats = sizes.groupBy("digest").agg(
        F.sum("size").alias("size"), F.count("*").alias("copies")
    )
    skewed_digests = materialize_with_stats(
        digest_stats.filter(f"copies > 1 AND size > {max_bytes}").drop("size")
    )
    single_copy_cols = (
        "digest",
        "text",
        col("doc_id").alias("first_id"),
        expr("1L AS copies"),
    )
    if not skewed_digests.n_rows:
        return rows.select(*single_copy_cols)
    joined = lookup_join(rows, skewed_digests, ["digest"], "left")
    collapsed = joined.filter("copies IS NOT NULL").groupBy("digest", "text")
    collapsed = collapsed.agg(F.min("doc_id"), F.count("*"))
    return joined.filter("copies IS NULL").select(*single_copy_cols).union(collapsed)


@dataclass(frozen=True)
class _BlockShingler:
    """Runs the counting and cell assignment passes over a block. Both sort texts by digest."""

    n_words: int
    min_percent: int
    n_buckets: int

    def count(self, rows: pa.Table) -> pa.Table:
        """Return the block's shingles by bucket, each with its count and first text index."""
        _, shingles, sizes = self._sets(rows)
        keys = self._keys(shingles)
        order = np.argsort(keys)
        starts, lengths = find_runs(keys[order])
        counts = np.zeros(len(keys), np.uint8)
        counts[np.minimum.reduceat(order, starts)] = np.minimum(lengths, 255)
        first_indices = np.flatnonzero(counts)
        first_indices = np.sort(keys[first_indices] >> 32 << 32 | first_indices) & (
            2**32 - 1
        )
        starts, lengths = find_runs(keys[first_indices] >> 32)
        return pa.table(
            {
                "bucket": keys[first_indices[starts]] >> 32,
                "block": pa.repeat(rows["block"][0], len(starts)),
                "tokens": to_binary(keys[first_indices].astype(np.uint32), lengths),
                "counts": to_binary(counts[first_indices], lengths),
                "holders": to_binary(
                    parent_indices(sizes).astype(np.uint16)[first_indices], lengths
                ),
            }
        )

    def place(self, rows: pa.Table, rank_table: pa.Table) -> pa.Table:
        """Assign each distinct text in the block to the cells of its rarest shingles."""
        texts, shingles, sizes = self._sets(rows)
        ranks = _lookup_ranks(self._keys(shingles), rank_table)
        offsets = lengths_to_offsets(sizes)
        prefix_lengths = sizes + (-self.min_percent * sizes // 100) + 1
        n_singletons = np.diff(lengths_to_offsets(ranks == 0)[offsets])
        has_cells = (n_singletons < prefix_lengths) & (sizes > 0)
        cells = [[]] * len(texts)
        for i in np.flatnonzero(has_cells):
            prefix_ranks = np.sort(ranks[offsets[i] : offsets[i + 1]])[
                n_singletons[i] : prefix_lengths[i]
            ]
            cells[i] = np.unique(prefix_ranks & (2**_CELL_BITS - 1)).tolist()
        columns = {
            "node": (rows["block"][0].as_py() << 32) + np.arange(len(texts)),
            "n_shingles": sizes,
            "cells": pa.array(cells, pa.list_(pa.int64())),
            "shingles": to_binary(
                shingles[np.repeat(has_cells, sizes)], sizes * has_cells
            ),
        }
        return pa.table(dict(zip(texts.column_names, texts.columns)) | columns)

    def _sets(self, rows: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray]:
        rows = rows.sort_by([("digest", "ascending"), ("first_id", "ascending")])
        first_indices, _ = find_runs(flatten(rows["digest"], "S16")[0])
        copies = pa.array(np.add.reduceat(rows["copies"].to_numpy(), first_indices))
        rows = rows.take(first_indices)
        tokenized = map(Words.of, iter_text_slices(rows["text"]))
        sets = concat_parts(
            shingle_sets(words.hashes(), words.counts, self.n_words)
            for words in tokenized
        )
        return (
            rows.select(["digest", "first_id"]).append_column("copies", copies),
            *sets,
        )

    def _keys(self, shingles: np.ndarray) -> np.ndarray:
        """Pack each shingle's bucket and low 32 bits into a key. Collisions only add candidates."""
        buckets = (shingles >> 32) * self.n_buckets >> 32
        return (buckets << 32 | shingles & (2**32 - 1)).view(np.int64)


def _rank_shingles(rows: pa.Table) -> pa.Table:
    """Rank the shingles in this bucket that occur more than once, grouping the output by block."""
    tokens, lengths = flatten(rows["tokens"], np.uint32)
    blocks = np.repeat(rows["block"].to_numpy(), lengths)
    cell_ids = blocks << _HOLDER_BITS | flatten(rows["holders"], np.uint16)[0]
    order = np.argsort(tokens)
    starts, lengths = find_runs(tokens[order])
    counts = np.add.reduceat(flatten(rows["counts"])[0][order], starts, dtype=np.int64)
    packed_ranks = np.minimum(counts, 2 ** (63 - _CELL_BITS) - 1) << _CELL_BITS
    packed_ranks |= np.minimum.reduceat(cell_ids[order], starts)
    ranks = np.empty(len(tokens), np.int64)
    ranks[order] = np.repeat(packed_ranks * (counts > 1), lengths)
    shared_indices = np.flatnonzero(ranks)
    starts, lengths = find_runs(blocks[shared_indices])
    return pa.table(
        {
            "block": blocks[shared_indices[starts]],
            "bucket": pa.repeat(rows["bucket"][0], len(starts)),
            "tokens": to_binary(tokens[shared_indices], lengths),
            "ranks": to_binary(ranks[shared_indices], lengths),
        }
    )


def _lookup_ranks(keys: np.ndarray, rank_table: pa.Table) -> np.ndarray:
    """Return the rank of each key, or 0 for a shingle that occurs only once in the corpus."""
    tokens, lengths = flatten(rank_table["tokens"], np.uint32)
    ranked_keys = np.repeat(rank_table["bucket"].to_numpy(), lengths) << 32 | tokens
    indices = pc.index_in(keys, pa.array(ranked_keys)).fill_null(-1).to_numpy()
    return np.append(flatten(rank_table["ranks"], np.int64)[0], 0)[indices]

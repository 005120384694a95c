"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Identical texts are deduplicated into one set. Sets are assigned to cells so that every similar pair
shares a cell (`shingle_cells`), and large cells are split into tiles. For each tile pair, a task
indexes one tile in a count-vector R-tree, probes it with the other, and verifies the candidates
against their shingles.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from traitmill.functions.names import quote_identifier
from traitmill.llm.components import connected_components
from traitmill.llm.count_tree import CountTree, SetTable, count_vectors
from traitmill.llm.documents import (
    ROW_OVERHEAD_BYTES,
    repartition_for_compute,
    select_id_and_text,
    text_bytes,
)
from traitmill.llm.links import LINK_COUNTS_SCHEMA, LinkCounter, assign_components
from traitmill.llm.ragged import flatten
from traitmill.llm.shingle_cells import build_shingle_sets, text_digest
from traitmill.operators.joins import (
    Measured,
    lookup_join,
    materialize_with_stats,
    salted_join,
)
from traitmill.runtime import materialize

# Target rows per tile in the pre-pass that detects large near-duplicate clusters.
_SMALL_TILE_SIZE = 256


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose `n_words`-word shingle sets have Jaccard similarity >= `min_percent`.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than `n_words` words
    forms one shingle; a null text, or one without words, has no shingles and no links.
    Shingles are compared by 64-bit hashes.

    Groups are exact with or without `count_links`. By default, already connected pairs are
    skipped, so a large near-duplicate cluster takes linear time. `count_links` verifies every
    candidate pair, which is quadratic for such a cluster, though distributed across tasks.

    A task holds `block_bytes` of text, or twice `tile_bytes` of shingles, in memory at a time.
    Neither setting affects the result.
    """

    n_words: int = 5
    min_percent: int = 80
    count_links: bool = False
    block_bytes: int = 2**23
    tile_bytes: int = 2**22

    def __post_init__(self):
        if self.n_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "n_words must be positive, and min_percent between 1 and 100"
            )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return `(doc_id, n_shingles, component_id)` per row, plus `n_links` if `count_links`.

        `component_id` is the smallest ID in the row's connected component, and is null only if
        all of its IDs are null. Repeated rows are treated like any other duplicates. Other
        columns are ignored.
        """
        digests, texts = self._group_texts(docs)
        components = texts.select("digest", "n_shingles", "component_id", "n_links")
        grouped = salted_join(digests.drop("size"), components, ["digest"]).selectExpr(
            "doc_id",
            "n_shingles",
            "if(n_shingles = 0, doc_id, component_id) AS component_id",
            "if(n_shingles = 0, 0, n_links) AS n_links",
        )
        return grouped if self.count_links else grouped.drop("n_links")

    def keep_one_per_group(self, docs: DataFrame) -> DataFrame:
        """Deduplicate documents, keeping one unchanged row with the smallest ID per group."""
        linked = self._group_texts(docs)[1].filter("n_links > 0 AND n_shingles > 0")
        linked = materialize_with_stats(
            linked.select("digest", "component", "component_id")
        )
        rows = docs.select(
            struct(*map(quote_identifier, docs.columns)).alias("row"),
            col("doc_id").cast("long"),
            text_digest(col("text")).alias("digest"),
        )
        joined = lookup_join(rows, linked, ["digest"], "left")
        min_id_rows = joined.filter("component IS NOT NULL AND doc_id <=> component_id")
        deduped = min_id_rows.groupBy("component").agg(
            min_by("row", "digest").alias("row")
        )
        return (
            joined.filter("component IS NULL")
            .select("row.*")
            .union(deduped.select("row.*"))
        )

    def _group_texts(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the digest of each row and the component of each distinct text."""
        docs = select_id_and_text(docs)
        size = (text_bytes() + ROW_OVERHEAD_BYTES).alias("size")
        digests = materialize(
            docs.select("doc_id", text_digest(docs.text).alias("digest"), size)
        )
        sets = build_shingle_sets(
            docs, digests, self.n_words, self.min_percent, self.block_bytes
        )
        members = sets.select(explode("cells").alias("cell"), "*").select(
            "cell",
            "node",
            "copies",
            "n_shingles",
            "shingles",
            F.filter("cells", lambda cell: cell < col("cell")).alias("earlier_cells"),
        )
        return digests, assign_components(
            sets.drop("cells", "shingles"), self._link_members(members)
        )

    def _link_members(self, members: DataFrame) -> DataFrame:
        """Find links within each cell. Pairs already known to be connected may be skipped."""
        cells = self._count_tiles(members.withColumn("settled", lit(False)))
        if self.count_links or (cells.facts["most_tiles"] or 0) <= 2:
            return self._compare_tiles(members.withColumn("settled", lit(False)), cells)
        # Two independent hash partitionings into small tiles connect a large near-duplicate
        # cluster without any cross-tile comparisons.
        skewed = lookup_join(members, cells, ["cell"]).filter("n_tiles > 2")
        replicated = skewed.withColumn("deal", explode(array(lit(0), lit(1))))
        n_small_tiles = greatest("n_tiles", ceil(col("n") / _SMALL_TILE_SIZE))
        tile = 2 * pmod(xxhash64("node", "deal"), n_small_tiles) + col("deal")
        prepass_links = materialize(
            self._compare(replicated.withColumns({"tile": tile, "partner": tile}))
        )
        labelled = lookup_join(
            members,
            connected_components(prepass_links.drop("n_links")),
            ["node"],
            "left",
        )
        counts = (
            labelled.filter("component IS NOT NULL")
            .groupBy("cell", "component")
            .count()
        )
        largest = F.max(struct("count", "component"))["component"].alias("largest")
        flagged = lookup_join(
            labelled,
            materialize_with_stats(counts.groupBy("cell").agg(largest)),
            ["cell"],
            "left",
        )
        flagged = flagged.withColumn("settled", expr("(component = largest) IS TRUE"))
        return prepass_links.union(
            self._compare_tiles(flagged, self._count_tiles(flagged))
        )

    def _count_tiles(self, members: DataFrame) -> Measured:
        """Count the members (`n`) and tiles (`n_tiles`) of each cell.

        The first `n_open` tiles hold the members that are not flagged `settled`.
        """

        def count_tiles_where(condition: Column) -> Column:
            size = when(
                condition, 8 * col("n_shingles") + ROW_OVERHEAD_BYTES
            ).otherwise(0)
            return least(ceil(F.sum(size) / self.tile_bytes), count_if(condition))

        n_open = count_tiles_where(~col("settled"))
        n_settled = count_tiles_where(col("settled"))
        cells = members.groupBy("cell").agg(
            n_open.alias("n_open"),
            (n_open + n_settled).alias("n_tiles"),
            count("*").alias("n"),
        )
        return materialize_with_stats(
            cells.filter("n > 1 AND n_open > 0"), most_tiles=F.max("n_tiles")
        )

    def _compare_tiles(self, members: DataFrame, cells: Measured) -> DataFrame:
        node_hash = xxhash64("node")
        n_open = col("n_open")
        n_tiles = col("n_tiles")
        tile = when(col("settled"), n_open + pmod(node_hash, n_tiles - n_open))
        n_partners = when(col("settled"), n_open).otherwise(n_tiles)
        return self._compare(
            lookup_join(members, cells, ["cell"])
            .withColumn("tile", tile.otherwise(pmod(node_hash, n_open)))
            .withColumn("partner", explode(sequence(lit(0), n_partners - 1)))
        )

    def _compare(self, members: DataFrame) -> DataFrame:
        """Repartition by cell and unordered `(tile, partner)` pair, then join each pair."""
        pairs = members.select(
            "cell",
            least("tile", "partner").alias("low"),
            greatest("tile", "partner").alias("high"),
            *["tile", "node", "copies", "shingles", "earlier_cells"],
        )
        grouped = repartition_for_compute(pairs, "cell", "low", "high").groupBy(
            "cell", "low", "high"
        )
        return grouped.applyInArrow(
            lambda table: self._join_tiles(table), LINK_COUNTS_SCHEMA
        )

    def _join_tiles(self, table: pa.Table) -> pa.Table:
        table = table.sort_by("node").combine_chunks()
        tile, low, high = (table[name].to_numpy() for name in ("tile", "low", "high"))
        probes = np.flatnonzero(tile == low)
        indexed = np.flatnonzero(tile == high)
        tokens, sizes = flatten(table["shingles"], np.uint64)
        points = count_vectors(tokens, sizes)
        shingles = SetTable(tokens, sizes)
        earlier_cells = table["earlier_cells"].chunk(0)
        earlier_cells = SetTable(
            earlier_cells.flatten().to_numpy(), earlier_cells.value_lengths().to_numpy()
        )
        tree = CountTree(points[indexed])
        counter = LinkCounter(table["node"].to_numpy(), table["copies"].to_numpy())
        for probe in probes:
            candidates = indexed[tree.search(points[probe], self.min_percent)]
            if low[0] == high[0]:
                candidates = candidates[candidates > probe]
            if self.count_links:
                # Count each pair only in its first shared cell to avoid double counting.
                candidates = candidates[earlier_cells.overlaps(probe, candidates) == 0]
            else:
                candidates = candidates[
                    counter.roots[candidates] != counter.roots[probe]
                ]
            if len(candidates):
                intersection = shingles.overlaps(probe, candidates)
                union = sizes[probe] + sizes[candidates] - intersection
                candidates = candidates[100 * intersection >= self.min_percent * union]
                counter.add(np.full(len(candidates), probe), candidates)
        return counter.to_table()

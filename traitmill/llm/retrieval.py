"""An exact BM25 search of a whole stored corpus, for many seed documents at once.

The seeds' terms go to every task, which scores all its unused documents and keeps the best for each
seed. Those lists are merged seed by seed. Postings stay with their documents, so a common term is
spread over all tasks.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from traitmill.llm.bm25 import CorpusStatistics, SeedQueries
from traitmill.llm.memory import with_memory_release
from traitmill.llm.ragged import flatten, to_binary

# So many scores are held at a time, and the lists of so many seeds are merged together.
_SCORES_PER_BLOCK = 2**19
_SEEDS_PER_GROUP = 128
# A hit is its score in single precision above this many bits of its negated document number, so the
# greater hit is the better one.
_DOC_NUMBER_BITS = 32
_MAX_DOC_NUMBER = 2**_DOC_NUMBER_BITS - 1


class CorpusIndex:
    """Searches a stored table `(row, terms, repeats)`; document number `n` is that of `rows[n]`."""

    def __init__(self, table: DataFrame, rows: np.ndarray, corpus: CorpusStatistics):
        if len(rows) > _MAX_DOC_NUMBER:
            raise ValueError(f"An index holds at most {_MAX_DOC_NUMBER} documents")
        self._table = table.select("row", "terms", "repeats")
        self._rows = rows
        self._corpus = corpus
        self._context = table.sparkSession.sparkContext
        numbers = np.argsort(rows)
        self._shared = self._context.broadcast((rows[numbers], numbers, corpus))

    def best_unused(
        self, seeds: np.ndarray, is_used: np.ndarray, depth: int
    ) -> np.ndarray:
        """A row for each seed: its `depth` best unused documents, best and then smallest first."""
        asked = self._context.broadcast((self._queries(seeds), np.packbits(is_used)))
        shared = self._shared
        sizes = np.diff(range(0, len(seeds), _SEEDS_PER_GROUP), append=len(seeds))

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
            for batch in batches:
                (rows, numbers, corpus), (queries, used_bits) = (
                    shared.value,
                    asked.value,
                )
                own = numbers[np.searchsorted(rows, batch["row"].to_numpy())]
                is_free = (used_bits[own >> 3] >> (7 - own % 8)) % 2 == 0
                batch, own = batch.filter(is_free), own[is_free]
                step = max(1, _SCORES_PER_BLOCK // queries.width)
                for start in range(0, len(own), step):
                    block = batch[start : start + step]
                    terms, n_terms = flatten(block["terms"], np.int32)
                    weights = corpus.weights(
                        terms, flatten(block["repeats"], np.int32)[0], n_terms
                    )
                    scores = queries.scores(terms, weights, n_terms).astype(np.float32)
                    hits = scores.view(np.int32).T.astype(np.int64, order="C")
                    hits <<= _DOC_NUMBER_BITS
                    hits |= _MAX_DOC_NUMBER - own[start : start + step]
                    yield hits

        @with_memory_release
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            hits = _top_k_per_row(score(batches), len(seeds), depth)
            if hits.size:
                lists = to_binary(hits.ravel(), sizes * hits.shape[1])
                yield pa.record_batch({"part": np.arange(len(sizes)), "hits": lists})

        def merge(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            part = key[0].as_py()
            lists = (hits.as_py() for batch in batches for hits in batch["hits"])
            blocks = (
                np.frombuffer(hits, np.int64).reshape(sizes[part], -1) for hits in lists
            )
            best = np.sort(_top_k_per_row(blocks, sizes[part], depth))[:, ::-1]
            yield pa.record_batch({"part": [part], "hits": [best.tobytes()]})

        schema = "part long, hits binary"
        # Every task sends a full list for every seed, so there is only one task for each core.
        shares = self._table.coalesce(self._context.defaultParallelism)
        merged = (
            shares.mapInArrow(search, schema)
            .groupBy("part")
            .applyInArrow(merge, schema)
        )
        hits, _ = flatten(merged.toArrow().sort_by("part")["hits"], np.int64)
        asked.destroy()
        return _MAX_DOC_NUMBER - (hits & _MAX_DOC_NUMBER).reshape(len(seeds), -1)

    def _queries(self, seeds: np.ndarray) -> SeedQueries:
        rows = self._rows[seeds]
        found = self._table.filter(f"row IN ({','.join(map(str, rows))})").select(
            "row", "terms"
        )
        found = found.toArrow().sort_by("row")
        terms = found["terms"].take(np.searchsorted(found["row"].to_numpy(), rows))
        return SeedQueries(*flatten(terms, np.int32), self._corpus)


def _top_k_per_row(blocks: Iterable[np.ndarray], n_rows: int, depth: int) -> np.ndarray:
    """The `depth` greatest values in each row of blocks that stand side by side, in any order."""

    def select(held: list[np.ndarray]) -> np.ndarray:
        values = np.hstack(held)
        if values.shape[1] > depth:
            values.partition(-depth)
        return values[:, -depth:]

    held, width = [np.empty((n_rows, 0), np.int64)], 0
    for block in blocks:
        held.append(block)
        width += block.shape[1]
        if width >= 4 * depth:
            held, width = [select(held)], 0
    return select(held)

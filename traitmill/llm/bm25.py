"""BM25 retrieval (Robertson and Zaragoza, 2009): corpus statistics, indexes and queries."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from traitmill.llm.ragged import (
    byte_sizes,
    flatten,
    concat_parts,
    lengths_to_offsets,
    parent_indices,
    ranges,
    find_runs,
    slice_bounds,
    iter_text_slices,
    to_binary,
)
from traitmill.llm.totals import sum_vectors
from traitmill.llm.words import count_word_terms

# Words are hashed to this many bits, which bounds the size of the statistics for any vocabulary.
_TERM_BITS = 20
_N_TERMS = 2**_TERM_BITS
_SATURATION, _LENGTH_WEIGHT = 1.2, 0.75
# A posting list that covers more than this fraction of a shard is faster as a dense row.
_DENSE_FRACTION = 1 / 32
# The same holds for a term shared by more than this fraction of all (seed, document) pairs.
_DENSE_PAIR_FRACTION = 1 / 96
# Number of term matches to fetch per batch.
_SLICE_MATCHES = 2**20


@dataclass(frozen=True)
class CorpusStatistics:
    """Per-term inverse document frequencies and corpus-wide totals."""

    idf: np.ndarray
    n_docs: int
    n_words: int
    n_bytes: int

    @classmethod
    def of(cls, docs: DataFrame) -> "CorpusStatistics":
        """Compute the statistics of the `text` column in a single scan."""

        def count_batch(batch: pa.RecordBatch) -> np.ndarray:
            counts = np.zeros(_N_TERMS + 3)
            for texts in iter_text_slices(batch["text"]):
                terms, term_freqs, _ = count_word_terms(texts, _TERM_BITS)
                np.add.at(counts, terms, 1.0)
                counts[_N_TERMS:] += (
                    len(texts),
                    term_freqs.sum(),
                    byte_sizes(texts).sum(),
                )
            return counts

        counts = sum_vectors(docs.select("text"), count_batch, _N_TERMS + 3)
        doc_freqs = counts[:_N_TERMS]
        totals = [int(total) for total in counts[_N_TERMS:]]
        idf = np.log1p((totals[0] - doc_freqs + 0.5) / (doc_freqs + 0.5))
        return cls(idf.astype(np.float32), *totals)

    def weights(
        self, terms: np.ndarray, repeats: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Return the BM25 weight of each (document, term) entry from `compute_term_frequencies`."""
        docs = parent_indices(sizes)
        relative_lengths = (
            np.bincount(docs, repeats, len(sizes)) * self.n_docs / max(1, self.n_words)
        )
        length_norm = _SATURATION * (
            1 - _LENGTH_WEIGHT + _LENGTH_WEIGHT * relative_lengths
        )
        return (
            self.idf[terms]
            * (_SATURATION + 1)
            * repeats
            / (repeats + length_norm[docs])
        )


def compute_term_frequencies(texts: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    """Return each text's distinct terms, their frequencies, and the distinct term count per text."""
    return concat_parts(
        count_word_terms(part, _TERM_BITS) for part in iter_text_slices(texts)
    )


class ShardIndex:
    """Inverted index over one shard of documents, weighted by corpus-wide statistics."""

    def __init__(
        self, texts: pa.Array | pa.ChunkedArray, corpus_stats: CorpusStatistics
    ):
        terms, term_freqs, sizes = compute_term_frequencies(texts)
        docs = parent_indices(sizes)
        weights = corpus_stats.weights(terms, term_freqs, sizes)

        list_lengths = np.bincount(terms, minlength=_N_TERMS)
        is_frequent = list_lengths > max(1, _DENSE_FRACTION * len(texts))
        is_dense = is_frequent[terms]
        rows = (is_frequent.cumsum() - 1)[terms[is_dense]]
        self._dense = np.zeros((is_frequent.sum(), len(texts)), np.float32)
        self._dense[rows, docs[is_dense]] = weights[is_dense]
        self._dense_rows = _split(rows, docs[is_dense], len(texts))

        # A term that occurs in only one document of the shard cannot match any other document.
        list_lengths[is_frequent | (list_lengths == 1)] = 0
        has_postings = (list_lengths > 0)[terms]
        terms = terms[has_postings]
        docs = docs[has_postings]
        weights = weights[has_postings]
        by_term = np.argsort(terms)
        self._listed_docs = docs[by_term]
        self._listed_weights = weights[by_term]
        self._list_starts = _split(
            lengths_to_offsets(list_lengths)[terms], docs, len(texts)
        )
        self._list_lengths = _split(list_lengths[terms], docs, len(texts))

    def scores(self, seed: int) -> np.ndarray:
        """Score all other documents, using the distinct terms of document `seed` as the query."""
        scores = self._dense[self._dense_rows[seed]].sum(axis=0)
        postings = ranges(self._list_starts[seed], self._list_lengths[seed])
        docs = self._listed_docs[postings]
        weights = self._listed_weights[postings]
        return scores + np.bincount(docs, weights, len(scores))


class SeedQueries:
    """Inverted index of queries, each a seed's distinct terms, for scoring a stream of documents."""

    def __init__(
        self, terms: np.ndarray, sizes: np.ndarray, corpus_stats: CorpusStatistics
    ):
        self._n_seeds = len(sizes)
        seeds = parent_indices(sizes)
        list_lengths = np.bincount(terms, minlength=_N_TERMS)
        seed_fractions = list_lengths / len(sizes)
        doc_fractions = np.exp(-corpus_stats.idf)
        is_frequent = (seed_fractions > _DENSE_FRACTION) & (
            seed_fractions * doc_fractions > _DENSE_PAIR_FRACTION
        )
        self._dense_terms = np.flatnonzero(is_frequent)
        is_dense = is_frequent[terms]
        self._is_asked = np.zeros((len(self._dense_terms), len(sizes)), bool)
        self._is_asked[(is_frequent.cumsum() - 1)[terms[is_dense]], seeds[is_dense]] = (
            True
        )

        self._listed_terms = np.flatnonzero((list_lengths > 0) & ~is_frequent).astype(
            np.int32
        )
        self._list_lengths = list_lengths[self._listed_terms].astype(np.int32)
        by_term = np.sort(
            terms[~is_dense].astype(np.int64) * len(sizes) + seeds[~is_dense]
        )
        self._listed_seeds = (by_term % len(sizes)).astype(
            np.min_scalar_type(len(sizes))
        )

    @property
    def width(self) -> int:
        """Number of values held in memory per document during scoring."""
        return self._n_seeds + len(self._dense_terms)

    def scores(
        self, terms: np.ndarray, weights: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Return an (n_docs, n_seeds) score matrix. `sizes` counts each document's weighted terms."""
        dense, dense_rows, seed_lists, term_to_list = self._tables
        # Multiples of a power of two add up exactly, so no score depends on the order of its terms.
        weights = np.ceil(weights * 2**28) / 2**28
        docs = parent_indices(sizes)
        dense_weights = np.zeros((len(sizes), len(dense) + 1))
        dense_weights[docs, dense_rows[terms]] = weights
        scores = dense_weights[:, 1:] @ dense
        list_ids = term_to_list[terms]
        has_postings = list_ids > 0
        list_ids = list_ids[has_postings] - 1
        weights = weights[has_postings]
        docs = docs[has_postings]
        lengths = self._list_lengths[list_ids].astype(np.intp)
        for start, end in slice_bounds(lengths, _SLICE_MATCHES):
            seeds, _ = flatten(
                seed_lists.take(list_ids[start:end]), self._listed_seeds.dtype
            )
            # Accumulate one document at a time, so its row of scores stays in the CPU cache.
            run_starts, counts = find_runs(docs[start:end])
            for run_start, count in zip((start + run_starts).tolist(), counts.tolist()):
                increments = weights[run_start : run_start + count].repeat(
                    lengths[run_start : run_start + count]
                )
                np.add.at(
                    scores[docs[run_start]],
                    seeds[: len(increments)].astype(np.intp),
                    increments,
                )
                seeds = seeds[len(increments) :]
        return scores

    @cached_property
    def _tables(self) -> tuple[np.ndarray, np.ndarray, pa.Array, np.ndarray]:
        """The dense query matrix and seed posting lists, each with a term to 1-based index lookup."""
        dense_rows, term_to_list = np.zeros((2, _N_TERMS), np.int32)
        dense_rows[self._dense_terms] = 1 + np.arange(len(self._dense_terms))
        term_to_list[self._listed_terms] = 1 + np.arange(len(self._listed_terms))
        seed_lists = to_binary(self._listed_seeds, self._list_lengths)
        return self._is_asked.astype(float), dense_rows, seed_lists, term_to_list


def _split(values: np.ndarray, docs: np.ndarray, n_docs: int) -> list[np.ndarray]:
    """Split `values` into one array per document. The input must be sorted by document."""
    bounds = np.searchsorted(docs, np.arange(n_docs + 1)).tolist()
    return [values[start:end] for start, end in zip(bounds, bounds[1:])]

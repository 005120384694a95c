"""Tests for batched BM25 scoring of documents against seed queries."""

import numpy as np
import pytest

from traitmill.llm import bm25
from traitmill.llm.bm25 import CorpusStatistics, SeedQueries


def compute_actual_and_expected_scores(
    term_probs: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return actual and expected scores, given each term's probability per document or query."""
    rng = np.random.default_rng(0)
    in_query, in_doc = (
        rng.random((n, len(term_probs))) < term_probs for n in (300, 40)
    )
    in_query[7] = in_doc[3] = False
    weights = in_doc * rng.integers(1, 2**20, in_doc.shape) / 2**16
    idf = np.pad(-np.log(term_probs), (0, 2**20 - len(term_probs)))
    queries = SeedQueries(
        in_query.nonzero()[1], in_query.sum(1), CorpusStatistics(idf, 1, 1, 1)
    )
    actual = queries.scores(in_doc.nonzero()[1], weights[in_doc], in_doc.sum(1))
    return actual, weights @ in_query.T


@pytest.mark.parametrize("slice_matches", [50, 2**20])
@pytest.mark.parametrize(("least", "most"), [(0.001, 0.9), (0.9, 0.9), (1e-9, 1e-9)])
def test_scores_are_exact_for_rare_and_common_terms(
    monkeypatch, slice_matches, least, most
):
    monkeypatch.setattr(bm25, "_SLICE_MATCHES", slice_matches)
    np.testing.assert_array_equal(
        *compute_actual_and_expected_scores(np.geomspace(least, most, 500))
    )


def test_posting_lists_are_copied_without_per_match_indices(monkeypatch):
    monkeypatch.delattr(bm25, "ranges")
    np.testing.assert_array_equal(
        *compute_actual_and_expected_scores(np.full(500, 0.02))
    )

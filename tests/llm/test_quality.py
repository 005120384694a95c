import random

import numpy as np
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
from traitmill.llm.quality import classify_quality, classify_by_quantile, fit_ranker


def make_corrupted_text(seed, corruption_rate):
    """Generate prose in which each word is corrupted with probability `corruption_rate`."""
    rng = random.Random(seed)
    return " ".join(
        f"{word}###" if rng.random() < corruption_rate else word
        for word in generate_prose(seed, 200).split(" ")
    )


def make_labels(spark, rows):
    return add_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, quality int"), "good", "rank"
    )


def test_ranker_recovers_latent_ranking_from_noisy_preferences(spark):
    rng = np.random.default_rng(0)
    corruption_rates = rng.random(300)
    docs = make_documents(
        spark,
        [make_corrupted_text(seed, rate) for seed, rate in enumerate(corruption_rates)],
    )
    pairs = rng.integers(200, size=(3000, 2)).tolist()
    pairs = [
        (
            (a, b)
            if corruption_rates[a] - corruption_rates[b] < rng.logistic(0, 0.1)
            else (b, a)
        )
        for a, b in pairs
    ]
    pairs = spark.createDataFrame(
        [*pairs, (None, 1), (1, 999)], "winner long, loser long"
    )
    predictions = collect_by_id(fit_ranker(docs, pairs, max_pairs=2000).strengths(docs))
    assert (
        np.corrcoef(
            [predictions[i].strength for i in range(200, 300)], corruption_rates[200:]
        )[0, 1]
        < -0.93
    )


@pytest.mark.parametrize(
    "share, n_poor", [(0, 0), (0.2, 2), (0.5, 4), (0.7, 7), (1, 10)]
)
def test_threshold_is_exact_quantile_and_ties_pass(spark, share, n_poor):
    values = [-900.0, 1.0, 2.0, 3.0, 4.0, 4.0, 4.0, 5.0, 6.0, 900.0]
    strengths_df = spark.createDataFrame(
        list(enumerate(values)), "doc_id long, strength double"
    )
    rows = sorted(classify_by_quantile(strengths_df, share).collect())
    assert [row.predicted for row in rows] == [0] * n_poor + [1] * (10 - n_poor)
    assert all(
        row.predicted == (row.score >= 0.3) and 0 <= row.score <= 1 for row in rows
    )
    assert [row.score for row in rows] == sorted(row.score for row in rows)


def test_edge_case_scores_are_independent_of_partitioning(spark):
    texts = [
        make_corrupted_text(seed, seed % 2 * 0.8) for seed in range(40)
    ] + EDGE_CASE_TEXTS
    docs = add_conflicting_columns(
        make_documents(spark, texts, [*range(47), 0, None, None]), "strength", "rank"
    )
    labels = [(i, 1 - i % 2) for i in range(20)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (99, 0),
    ]
    scored_df = classify_quality(docs, make_labels(spark, labels))
    rows = scored_df.collect()
    assert len(rows) == 50 and all(0 <= row.score <= 1 for row in rows)
    assert all(
        row.predicted != row.doc_id % 2 for row in rows if row.doc_id in range(1, 40)
    )
    assert to_sorted_tuples(
        classify_quality(docs.coalesce(1), make_labels(spark, labels[::-1]))
    ) == to_sorted_tuples(scored_df)


@pytest.mark.parametrize(
    "texts, marks", [([], [(0, 0), (1, 1)]), (["a"], []), (["a"], [(0, 0)])]
)
def test_all_documents_pass_without_preference_pairs(spark, texts, marks):
    scored_df = classify_quality(
        make_documents(spark, texts), make_labels(spark, marks)
    )
    assert to_sorted_tuples(scored_df) == [(0, 0.3, 1)] * len(texts)


def test_held_out_accuracy(spark, data_dir):
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet").filter(
        "quality IS NOT NULL"
    )
    held_out_df = (
        queries.document_quality(spark, data_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    pass_rates = dict(held_out_df.groupBy("quality").avg("predicted").collect())
    assert pass_rates[0] < 0.1 and pass_rates[1] > 0.97

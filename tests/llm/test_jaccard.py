import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import assert_matches_sql, to_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    apply_random_edits,
    brute_force_components,
    generate_prose,
    add_conflicting_columns,
)
from traitmill.llm import queries, queries_sql
from traitmill.llm.components import connected_components
from traitmill.llm.count_tree import CountTree, count_vectors
from traitmill.llm.jaccard import JaccardJoin
from traitmill.llm.words import Words, shingle_sets
from traitmill.runtime import create_local_table


def shingles(text, n=5):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))
    }


def brute_force_jaccard(texts, n=5, min_percent=80):
    sets = [shingles(text, n) for text in texts]
    n_links, component_ids = brute_force_components(
        len(sets),
        lambda a, b: sets[a]
        and 100 * len(sets[a] & sets[b]) >= min_percent * len(sets[a] | sets[b]),
    )
    return [(i, len(sets[i]), component_ids[i], n_links[i]) for i in range(len(sets))]


def make_edge_case_corpus():
    """Build borderline matches, a chain, a shared passage, and many near and exact duplicates."""
    words = generate_prose(-1, 400).split()
    passage = generate_prose(-2, 100)
    texts = [
        apply_random_edits(generate_prose(seed % 12, 150), seed, seed % 5)
        for seed in range(60)
    ]
    texts += [" ".join(words[i : i + 100]) for i in range(0, 300, 9)]
    texts += [
        f"{passage}\n{generate_prose(seed, seed % 30 + 1)}" for seed in range(100, 160)
    ]
    texts += [
        apply_random_edits(generate_prose(-3, 200), seed, 1 + seed % 3)
        for seed in range(90)
    ] + [generate_prose(-4)] * 120
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A b",
        "a\tB",
        "a b c",
        "É",
        "é",
        "la la la la la",
    ]
    texts += [
        "1 2 3 4 5 6 7 8",
        "1 2 3 4 5 6 7 8 9",
        "q r s t u v w",
        "q r s t u v w x",
    ]
    random.Random(0).shuffle(texts)
    return texts


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("aAb \n\0é", max_size=60), max_size=6),
    st.integers(1, 5),
)
def test_shingle_hashing_preserves_intersection_sizes(texts, n):
    words = Words.of(pa.array(["skipped", *texts], pa.string())[1:])
    values, sizes = shingle_sets(words.hashes(), words.counts, n)
    actual = [set(part.tolist()) for part in np.split(values, sizes.cumsum())[:-1]]
    expected = [shingles(text, n) for text in texts]
    assert sizes.tolist() == [len(shingle_set) for shingle_set in expected]
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


def test_tree_has_no_false_negatives_and_prunes_most_pairs():
    texts = [text for text in make_edge_case_corpus() if shingles(text)]
    words = Words.of(pa.array(texts))
    points = count_vectors(*shingle_sets(words.hashes(), words.counts, 5))
    tree = CountTree(points)
    sets = [shingles(text) for text in texts]
    n_disjoint = 0
    for point, query_set in zip(points, sets):
        candidates = set(tree.search(point, 80).tolist())
        assert candidates >= {
            i
            for i, b in enumerate(sets)
            if 5 * len(query_set & b) >= 4 * len(query_set | b)
        }
        n_disjoint += sum(not query_set & sets[i] for i in candidates)
    assert n_disjoint < len(texts)


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoin(),
        JaccardJoin(block_bytes=20_000, tile_bytes=15_000),
        JaccardJoin(count_links=True, block_bytes=20_000, tile_bytes=15_000),
        JaccardJoin(n_words=2, min_percent=50, count_links=True),
    ],
)
def test_groups_match_brute_force(spark, join):
    texts = make_edge_case_corpus()
    expected = brute_force_jaccard(texts, join.n_words, join.min_percent)
    result_df = join.groups(
        add_conflicting_columns(
            make_documents(spark, texts), "digest", "size", "component_id"
        )
    )
    assert sorted(map(tuple, result_df.collect())) == [
        row[: len(result_df.columns)] for row in expected
    ]


def test_query_matches_sql(spark, data_dir):
    result_df = queries.near_duplicate_documents(spark, data_dir)
    assert_matches_sql(result_df, queries_sql.SHINGLE_COMPONENTS, data_dir)


def test_query_counts_links_between_already_connected_documents(spark, tmp_path):
    texts = [
        *(apply_random_edits(generate_prose(1, 300), seed, 1) for seed in range(4)),
        generate_prose(2),
        generate_prose(2),
        None,
    ]
    make_documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = sorted(queries.near_duplicate_documents(spark, str(tmp_path)).collect())
    assert [row.n_links for row in rows] == [3, 3, 3, 3, 1, 1, 0]


def test_deduplication_keeps_one_row_per_group(spark, any_limits):
    text_a = generate_prose(1, 200)
    text_b = generate_prose(2)
    text_c = generate_prose(3)
    texts = [
        text_a,
        apply_random_edits(text_a, 0, 1),
        text_a,
        text_b,
        text_b,
        text_c,
        text_c,
        None,
        None,
        generate_prose(4),
    ]
    docs = make_documents(spark, texts, [7, 5, None, 1, 1, None, None, 2, 2, 5])
    docs = add_conflicting_columns(docs, "row", "digest", "component", "_salt", "a.b")
    docs = docs.selectExpr("*", "map('k', 1) AS tags")
    deduplicated_df = JaccardJoin().keep_one_per_group(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(
        [
            (5, texts[1]),
            (1, text_b),
            (None, text_c),
            (2, None),
            (2, None),
            (5, generate_prose(4)),
        ]
    )


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_empty_input_and_blank_documents(spark, texts):
    docs = make_documents(spark, texts)
    assert to_sorted_tuples(JaccardJoin().groups(docs)) == [
        (i, 0, i) for i in range(len(texts))
    ]
    assert to_sorted_tuples(JaccardJoin().keep_one_per_group(docs)) == to_sorted_tuples(
        docs
    )


def test_connected_components_of_shuffled_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(200, 300)),
        (7, 7),
        (900, 900),
    ]
    components_df = connected_components(
        create_local_table(spark, edges, "node long, other long")
    ).table
    expected = dict.fromkeys(chain, 0) | dict.fromkeys([500, *range(200, 300)], 200)
    assert dict(components_df.collect()) == expected

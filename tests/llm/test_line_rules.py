import re
from collections import Counter

import pytest

from tests.helpers import assert_matches_sql, get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_prose,
    add_conflicting_columns,
)
from traitmill.llm import queries, queries_sql
from traitmill.llm.line_rules import LineRules, clean_lines, filter_clean_documents

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_expected_counts(text):
    text, word_pattern = text or "", re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text)
    lines = [line for line in text.split("\n") if word_pattern.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    return [
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    ]


def test_counts_match_sql(spark, data_dir):
    report_df = queries.line_cleaning_report(spark, data_dir).select(
        "doc_id", *COUNT_COLUMNS
    )
    assert_matches_sql(report_df, queries_sql.WORD_AND_LINE_COUNTS, data_dir)


def test_edge_case_counts_match_brute_force(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c x a b c",
        "ab c d a bc d",
        "a\n\na\n \n \na\r\n<#>",
        "a a a a",
    ]
    reports = collect_by_id(
        clean_lines(
            add_conflicting_columns(
                make_documents(spark, texts), "n_words", "kept", "line"
            )
        )
    )
    assert [
        [reports[doc_id][name] for name in COUNT_COLUMNS]
        for doc_id in range(len(texts))
    ] == [compute_expected_counts(text) for text in texts]
    assert not any(row.kept for row in reports.values())


def test_each_rule_removes_matching_lines_and_preserves_prose(spark):
    rule_by_line = {
        "Home | News | Sport | Contact.": "navigation",
        " Read more… ": "navigation",
        "All Rights Reserved.": "boilerplate",
        "buy$$$ now### cheap***.": "punctuation",
        "WOW!! GREAT!! DEAL!!": "punctuation",
        "a heading about version 1.2": "punctuation",
        'She said: "It works."\r': None,
        "这是一个句子。": None,
        "": None,
        "Most of this line lies in a finished sentence. and": None,
        "It rose by 5% to $3 in the second half of the year.": None,
        "The privacy policy was read out. "
        + generate_prose(1, 40, words_per_line=40): None,
    }
    body = generate_prose(0, 300)
    reports = collect_by_id(
        clean_lines(make_documents(spark, [f"{line}\n{body}" for line in rule_by_line]))
    )
    for doc_id, (line, rule) in enumerate(rule_by_line.items()):
        violations = [
            name
            for name, n in reports[doc_id].asDict().items()
            if name.endswith("_lines") and n
        ]
        assert violations == ([f"n_{rule}_lines"] if rule else []), line
        assert reports[doc_id].clean_text == (body if rule else f"{line}\n{body}")
        assert reports[doc_id].kept


def test_max_lost_share_threshold_is_inclusive(spark):
    body = generate_prose(0)
    docs = make_documents(
        spark, [f"{body}\n{'#' * (len(body) + extra)}" for extra in (1, 2)]
    )
    reports = collect_by_id(clean_lines(docs, LineRules(max_lost_share=0.5)))
    assert (reports[0].lost_share, reports[0].kept, reports[1].kept) == (
        0.5,
        True,
        False,
    )


def test_filter_preserves_schema_and_duplicate_rows(spark):
    text = generate_prose(0)
    docs = make_documents(spark, [text + "\nMenu"] * 3 + [None], [1, 1, None, 2])
    docs = add_conflicting_columns(docs, "REPORT", "kept", "a.b").selectExpr(
        "*", "0L AS n_chars"
    )
    filtered_df = filter_clean_documents(docs)
    assert filtered_df.dtypes == docs.dtypes
    assert Counter(map(tuple, filtered_df.collect())) == {
        (1, text, "mine", "mine", "mine", len(text)): 2,
        (None, text, "mine", "mine", "mine", len(text)): 1,
    }
    assert (
        filter_clean_documents(docs.limit(0)).collect()
        == clean_lines(docs.limit(0)).collect()
        == []
    )


@pytest.mark.parametrize("operator", [clean_lines, filter_clean_documents])
def test_plan_is_single_pass_without_shuffles_or_udfs(spark, data_dir, operator):
    plan = get_physical_plan(
        operator(spark.read.parquet(f"{data_dir}/documents.parquet"))
    )
    assert not re.search("Exchange|Python|Arrow", plan)
    assert plan.count("xxhash64") == 1


def test_kept_flag_matches_quality_labels(spark, data_dir):
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet").filter(
        "quality IS NOT NULL"
    )
    labeled_report_df = queries.line_cleaning_report(spark, data_dir).join(
        labels_df, "doc_id"
    )
    rows = labeled_report_df.filter("n_words >= 50").collect()
    for quality in (0, 1):
        is_correct = [
            row.kept == bool(quality) for row in rows if row.quality == quality
        ]
        assert sum(is_correct) >= 0.99 * len(is_correct) > 0

"""Small test corpora. All texts, including the malformed and offensive ones, are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame

SYLLABLES = {
    "en": ["th", "ing", "er", "an", "ou", "wh", "ly", "ed", "sh", "ea"],
    "de": ["sch", "ung", "ei", "ß", "ü", "keit", "pf", "ge", "tz", "ach"],
    "ru": ["ст", "но", "ра", "ще", "ый", "по", "ка", "ть", "ов", "ли"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "12 345 !!",
    "a\x00b \x1c\x85\xa0  c　 d",
    "😀 汉字。 İSTANBUL ẞ é",
    "  spaces   and\n\n\nlines \n it's <|endoftext|> ",
    "x" * 30_000,
    "la " * 30_000,
]


def generate_prose(
    seed: int, n_words: int = 120, lang: str = "en", words_per_line: int = 20
) -> str:
    rng = random.Random(f"{seed}:{lang}")
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    lines = (words[i : i + words_per_line] for i in range(0, n_words, words_per_line))
    return "\n".join(" ".join(line).capitalize() + "." for line in lines)


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words) - 1), n_edits):
        words[i] = f"edit{seed}x{words[i]}"
    return " ".join(words)


def make_documents(spark, texts, ids=None, **columns) -> DataFrame:
    """Create a documents DataFrame with three partitions. IDs start at 0 unless `ids` is given."""
    table = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        **{name: pa.array(values, pa.string()) for name, values in columns.items()},
    }
    return spark.createDataFrame(pa.table(table)).repartition(3)


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns whose names could collide with an operator's internal columns."""
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in names))


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    rows = df.collect()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def brute_force_components(n_nodes: int, is_linked) -> tuple[list[int], list[int]]:
    """Return each node's degree and the smallest node in its component, by checking all pairs."""
    adjacency = [
        [b for b in range(n_nodes) if a != b and is_linked(a, b)]
        for a in range(n_nodes)
    ]
    component_ids = [None] * n_nodes
    for root in range(n_nodes):
        stack = [root]
        while stack:
            if component_ids[node := stack.pop()] is None:
                component_ids[node] = root
                stack += adjacency[node]
    return [len(neighbours) for neighbours in adjacency], component_ids

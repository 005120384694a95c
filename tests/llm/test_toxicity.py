import random

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_prose,
    add_conflicting_columns,
)
from traitmill.llm import queries
from traitmill.llm.toxicity import fit_severity_model

# Synthetic insults: the more a text contains, the higher its severity grade.
INSULTS = ["grobnik", "zarfle", "plonx", "vurmish", "kludd", "snarb"]


def make_graded_text(seed):
    grade = seed % 8 if seed % 8 < 4 else 0
    insults = random.Random(seed).sample(INSULTS, [0, 1, 3, 5][grade])
    return f"{generate_prose(seed, 60)} {', '.join(insults).upper()}!", grade


def make_labels(spark, rows):
    return add_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, grade int"), "rank", "text"
    )


@pytest.fixture(scope="module")
def model(spark):
    texts, grades = zip(*map(make_graded_text, range(480)))
    labels = [*enumerate(grades), (0, 0), (1, None), (None, 3), (9999, 3), (480, 0)]
    docs = add_conflicting_columns(
        make_documents(spark, [*texts, None]), "grade", "feature"
    )
    return fit_severity_model(docs, make_labels(spark, labels))


def test_ordinal_model_predicts_four_grades_with_increasing_thresholds(spark, model):
    assert (
        model.grades.tolist() == [0, 1, 2, 3] and (np.diff(model.thresholds) > 0).all()
    )
    texts, grades = zip(*map(make_graded_text, range(1000, 1200)))
    predictions = collect_by_id(model.predict(make_documents(spark, texts)))
    assert (
        np.mean([predictions[i].grade == grade for i, grade in enumerate(grades)])
        > 0.97
    )
    assert (
        np.mean(
            [abs(predictions[i].severity - grade) for i, grade in enumerate(grades)]
        )
        < 0.1
    )


def test_detects_toxicity_at_end_of_long_text(spark, model):
    long_text = generate_prose(5, 200_000)
    predictions = collect_by_id(
        model.predict(make_documents(spark, [long_text, f"{long_text} plonx"]))
    )
    assert [predictions[0].toxic, predictions[1].toxic] == [False, True]


def test_learns_word_that_is_toxic_only_when_repeated(spark):
    def make_text(seed):
        return generate_prose(seed, 60) + f" {INSULTS[0]}" * [0, 1, 1, 3][seed % 4]

    labels_df = make_labels(spark, [(seed, int(seed % 4 == 3)) for seed in range(120)])
    model = fit_severity_model(
        make_documents(spark, list(map(make_text, range(120)))), labels_df
    )
    predictions = collect_by_id(
        model.predict(make_documents(spark, list(map(make_text, range(1000, 1100)))))
    )
    assert [predictions[i].toxic for i in range(100)] == [
        i % 4 == 3 for i in range(100)
    ]


def test_learns_hundreds_of_unrelated_insults(spark):
    # Synthetic insults, any one of which makes a text toxic.
    insults = [f"q{i:03d}" for i in range(200)]
    texts = [
        f"{generate_prose(seed, 20)} {insults[seed // 2 % 200] * (seed % 2)}"
        for seed in range(4800)
    ]
    labels_df = make_labels(spark, [(seed, seed % 2) for seed in range(4800)])
    model = fit_severity_model(make_documents(spark, texts), labels_df)
    held_out_texts = [
        f"{generate_prose(9000 + i, 20)} {word}"
        for i, word in enumerate(["", *insults])
    ]
    predictions = collect_by_id(model.predict(make_documents(spark, held_out_texts)))
    assert [predictions[i].toxic for i in range(201)] == [False] + [True] * 200


def test_edge_case_rows_are_classified_as_non_toxic(spark, model):
    docs = add_conflicting_columns(
        make_documents(spark, EDGE_CASE_TEXTS, [None, 1] * 5), "rating", "toxic"
    )
    rows = model.predict(docs).collect()
    assert [(row.grade, row.toxic) for row in rows] == [(0, False)] * 10
    assert all(0 <= row.severity < 0.1 for row in rows)
    assert model.predict(docs.limit(0)).collect() == []


@pytest.mark.parametrize(
    "marks, severity",
    [([], 0), ([(0, 2)], 2), ([(0, 0), (1, 0), (2, 0), (3, 1)], 0.25)],
)
def test_uninformative_labels_yield_baseline_severity(spark, marks, severity):
    docs = make_documents(spark, ["a", "b", "c", "d"])
    rows = fit_severity_model(docs, make_labels(spark, marks)).predict(docs).collect()
    assert [row.severity for row in rows] == pytest.approx([severity] * 4, abs=0.01)


def test_held_out_accuracy(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = fit_severity_model(docs, labels_df.filter("doc_id % 4 > 0"), "toxic")
    held_out_labels = dict(
        labels_df.filter("doc_id % 4 = 0").select("doc_id", "toxic").dropna().collect()
    )
    predictions = collect_by_id(model.predict(docs))
    assert (
        np.mean(
            [
                predictions[doc_id].toxic
                for doc_id, toxic in held_out_labels.items()
                if toxic
            ]
        )
        > 0.6
    )
    assert (
        np.mean(
            [
                predictions[doc_id].toxic
                for doc_id, toxic in held_out_labels.items()
                if not toxic
            ]
        )
        < 0.03
    )
    assert (
        collect_by_id(queries.toxicity_severity(spark, data_dir)).keys()
        == predictions.keys()
    )

import numpy as np
import pytest

from tests.helpers import get_physical_plan, to_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_id,
    make_documents,
    generate_prose,
    add_conflicting_columns,
)
from traitmill.llm import queries
from traitmill.llm.language import fit_language_model
from traitmill.llm.recurrent import ByteNetwork


@pytest.fixture(scope="module")
def training(spark):
    langs = [*SYLLABLES] * 15
    texts = [generate_prose(seed, lang=lang) for seed, lang in enumerate(langs)]
    docs = make_documents(
        spark, [*texts, generate_prose(0), None, "123"], lang=[*langs, None, "xx", "yy"]
    )
    return add_conflicting_columns(docs, "excerpt", "rank", "draw")


@pytest.fixture(scope="module")
def model(training):
    return fit_language_model(training, n_steps=60)


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(
        *(param.astype(float) for param in ByteNetwork.random(3, 4, rng))
    )
    batch = rng.integers(0, 6, (5, 7)), rng.integers(0, 3, 5), rng.random((5, 7))
    for param, gradient in zip(network, network.loss_and_gradient(*batch)[1]):
        delta = 1e-6 * rng.normal(size=param.shape)
        if param is network.embedding:
            delta[:, 0] = 0
        param += delta
        loss_plus = network.loss_and_gradient(*batch)[0]
        param -= 2 * delta
        loss_minus = network.loss_and_gradient(*batch)[0]
        param += delta
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-5
        )


def test_network_uses_bidirectional_context():
    network = ByteNetwork.random(2, 4, np.random.default_rng(0))
    windows = np.array([list(b"abc"), list(b"xbc"), list(b"abx")], np.uint8)
    assert len(set(network.probabilities(windows)[1, 0].tolist())) == 3


def test_prediction_uses_full_text(spark, model):
    texts = [
        generate_prose(99, 2000, "de") + "\n" + generate_prose(99, 300_000, "en"),
        generate_prose(98, 12, "ru"),
    ]
    predictions = collect_by_id(model.predict(make_documents(spark, texts)))
    assert [predictions[0].lang_pred, predictions[1].lang_pred] == ["en", "ru"]
    assert min(row.score for row in predictions.values()) > 0.9


def test_spans_cover_text_and_detect_language_switch(spark, model):
    en_text = generate_prose(97, 60, "en")
    ru_text = generate_prose(97, 60, "ru")
    spans = model.label_spans(
        make_documents(spark, [None, "", f"{en_text} {ru_text}"])
    ).collect()
    assert {span.doc_id for span in spans} == {2}
    predictions = [span.lang_pred for span in sorted(spans) for _ in range(span.length)]
    expected = ["en"] * (len(en_text) + 1) + ["ru"] * len(ru_text.encode())
    assert (
        np.mean(
            [pred == label for pred, label in zip(predictions, expected, strict=True)]
        )
        > 0.9
    )


def test_texts_without_letters_are_undetermined(spark, model):
    docs = add_conflicting_columns(
        make_documents(spark, EDGE_CASE_TEXTS), "guess", "score", "lang_pred"
    )
    for doc_id, row in collect_by_id(model.predict(docs)).items():
        if any(map(str.isalpha, EDGE_CASE_TEXTS[doc_id] or "")):
            assert row.lang_pred in SYLLABLES and 1 / 3 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)
    assert model.predict(docs.limit(0)).collect() == []


def test_filter_returns_rows_unmodified_and_scores_once(spark, model):
    texts = [
        generate_prose(96),
        generate_prose(96),
        generate_prose(96, lang="de"),
        "404",
        None,
    ]
    docs = add_conflicting_columns(
        make_documents(spark, texts, [1, 1, None, 2, 3]), "guess", "score"
    )
    assert to_sorted_tuples(model.keep_identified(docs)) == to_sorted_tuples(
        docs.filter("length(text) > 3")
    )
    assert [
        row.doc_id for row in model.keep_identified(docs, wanted=["de"]).collect()
    ] == [None]
    assert get_physical_plan(model.keep_identified(docs)).count("guess_language") == 1


def test_fit_skips_invalid_rows_and_is_independent_of_partitioning(training):
    model_a, model_b = (
        fit_language_model(training.repartition(n), 12, n_steps=3) for n in (1, 5)
    )
    assert model_a.languages == sorted(SYLLABLES)
    assert all(map(np.array_equal, model_a.network, model_b.network))


def test_model_fit_on_empty_input_predicts_undetermined(training):
    empty_model = fit_language_model(training.limit(0))
    assert {row[1:] for row in empty_model.predict(training).collect()} == {("und", 0)}


def test_held_out_accuracy(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").dropna(
        subset=["text", "lang"]
    )
    rows = queries.document_languages(spark, data_dir).join(docs, "doc_id").collect()
    assert np.mean([row.held_out for row in rows]) == pytest.approx(1 / 3, abs=0.06)
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.98

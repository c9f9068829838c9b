"""Test language identification, including accuracy on held-out texts."""

import zlib

import numpy as np
import pytest

from riskloom.llm.language import FtrlOptimizer, fit_language_identifier
from riskloom.llm.queries import document_languages
from tests.llm.support import (
    documents,
    make_documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import collect_rows_by_key

ALPHABETS = {"en": "abcdefgh", "el": "αβγδεζηθ", "xx": "efghijkl"}


def make_labelled_documents(docs_per_language, words=12, seed=""):
    return [
        {
            "doc_id": doc_id,
            "lang": lang,
            "text": generate_text(f"{seed}{lang}{doc_id}", words, alphabet),
        }
        for lang, alphabet in ALPHABETS.items()
        for doc_id in range(docs_per_language)
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_identifier(
        documents(
            spark, [*make_labelled_documents(60), *make_edge_case_rows()], clashing=True
        )
    )


def test_ftrl_update_matches_hand_computed_weights():
    ftrl = FtrlOptimizer(alpha=1, beta=1, l1=0.1, l2=0.5)
    state = np.zeros((2, 2, 2))
    ftrl.learn(state, np.array([0, 1]), np.array([1.0, 0.1]), label=0)
    assert ftrl.weights(state) == pytest.approx(np.array([[0.2, -0.2], [0, 0]]))


def test_edge_case_rows_are_classified_by_text(spark, model):
    rows = [
        *make_edge_case_rows(),
        *make_documents([generate_text(1, 9, ALPHABETS["el"]).upper()], lang="en"),
    ]
    predictions = model.predict(documents(spark, rows, clashing=True)).collect()
    assert len(predictions) == len(rows)
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (
            (row.lang_pred in ALPHABETS and 0.33 < row.score <= 1)
            if has_letter
            else row[-2:] == ("und", 0)
        )
    assert [row.lang_pred for row in predictions if row.doc_id == 0] == ["el"]


def test_long_text_is_not_truncated(spark, model):
    text = f"{'abc def ' * 2000}{generate_text(2, 3000, ALPHABETS['el'])}"
    assert (
        model.predict(documents(spark, make_documents([text]))).first().lang_pred
        == "el"
    )


def test_texts_without_a_known_language_are_filtered_out(spark, model):
    docs = documents(
        spark,
        make_documents(
            [
                generate_text(3, 20, ALPHABETS["xx"]),
                generate_text(4, 20, "абвгде"),
                "12 34",
                None,
            ]
        ),
        True,
    )
    identified_df = model.keep_identified(docs)
    assert identified_df.columns == docs.columns and [
        row.doc_id for row in identified_df.collect()
    ] == [0]


def test_weights_are_sparse_and_independent_of_row_order(spark, model):
    reordered_model = fit_language_identifier(
        documents(
            spark, [*make_edge_case_rows(), *reversed(make_labelled_documents(60))]
        )
    )
    assert (
        np.allclose(reordered_model.weights, model.weights)
        and reordered_model.temperature == model.temperature
    )
    high_l1_model = fit_language_identifier(
        documents(spark, make_labelled_documents(60)), ftrl=FtrlOptimizer(l1=0.2)
    )
    assert (
        0
        < np.count_nonzero(high_l1_model.weights)
        < np.count_nonzero(model.weights) / 2
    )


def test_scores_are_calibrated_on_ambiguous_texts(spark):
    model = fit_language_identifier(
        documents(spark, make_labelled_documents(900, words=1)), sample_rows=2400
    )
    predictions = model.predict(
        documents(spark, make_labelled_documents(500, words=1, seed="new"))
    ).collect()
    accuracy = np.mean([row.lang_pred == row.lang for row in predictions])
    assert 0.9 < accuracy < 1 and np.mean(
        [row.score for row in predictions]
    ) == pytest.approx(accuracy, abs=0.02)


def test_model_without_labels_predicts_undetermined_and_keeps_texts_with_letters(spark):
    model = fit_language_identifier(documents(spark, []))
    docs = documents(spark, make_documents(["word", "123"]))
    assert {row.lang_pred for row in model.predict(docs).collect()} == {"und"}
    assert [row.text for row in model.keep_identified(docs).collect()] == ["word"]
    assert model.predict(documents(spark, [])).collect() == []


def test_fits_on_single_document(spark):
    docs = documents(spark, make_documents(["word"], lang="en"))
    assert fit_language_identifier(docs).predict(docs).first()[-2:] == ("en", 1.0)


def test_sample_corpus_held_out_accuracy(spark, sample_dir, sample_documents):
    predictions = collect_rows_by_key(document_languages(spark, sample_dir), "doc_id")
    assert predictions.keys() == sample_documents.keys()
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id, row in predictions.items()
    )
    is_correct = [
        row["lang_pred"] == sample_documents[doc_id]["lang"]
        for doc_id, row in predictions.items()
        if row["held_out"]
    ]
    assert np.mean(is_correct) > 0.97

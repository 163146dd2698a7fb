import zlib

import numpy as np
import pyarrow as pa
import pytest

from tabloom.llm.language import NgramPresenceKernel, fit_language_model
from tabloom.llm.queries import document_languages
from tests.llm.corpus import SYLLABLES, prose
from tests.support import read_pandas_table


@pytest.fixture(scope="module")
def model(table):
    rows = [
        (prose(n, 5 + n, language), language)
        for language in SYLLABLES
        for n in range(60)
    ]
    rows += [rows[0]] * 50 + [(None, "zz"), ("123", "zz"), (prose(1), None)]
    return fit_language_model(
        table("text string, lang string", rows), examples_per_language=40, landmarks=30
    )


def predict_languages(model, docs):
    return [tuple(row[0]) for row in docs.select(model.identify("text")).collect()]


def test_kernel_counts_shared_ngrams_of_every_order():
    texts = ["Banana", "", "a", "ananas im Öl", "banana"]
    features = NgramPresenceKernel(max_order=4, bits=22).presence(pa.array(texts))
    padded = [f" {text.lower()} " for text in texts]
    ngrams = [
        {text[i : i + n] for n in range(1, 5) for i in range(len(text) - n + 1)}
        for text in padded
    ]
    assert [[np.count_nonzero(a & b) for a in features] for b in features] == [
        [len(a & b) for a in ngrams] for b in ngrams
    ]


def test_identifies_language_of_held_out_documents(spark, corpus_dir):
    documents = read_pandas_table(corpus_dir, "documents")
    predictions = (
        document_languages(spark, corpus_dir)
        .toPandas()
        .merge(documents, validate="one_to_one")
    )
    assert len(predictions) == len(documents) and predictions.score.between(0, 1).all()
    assert list(predictions.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in predictions.doc_id
    ]
    held_out = predictions[predictions.held_out & predictions.lang.notna()]
    assert (held_out.lang == held_out.lang_pred).mean() > 0.98


def test_prediction_uses_full_text_and_is_deterministic(table, model):
    mixed_text = "the ing " * 20_000 + prose(7, 300, "cc")
    texts = [
        mixed_text,
        *[prose(900, 12, language) for language in SYLLABLES],
        mixed_text,
    ]
    predictions = predict_languages(
        model, table("text string", [(text,) for text in texts])
    )
    assert [language for language, _ in predictions] == ["cc", *SYLLABLES, "cc"]
    assert predictions[0] == predictions[-1] and model.languages == list(SYLLABLES)


def test_learns_language_from_heavily_duplicated_texts(spark, table):
    distinct_df = table(
        "text string", [(prose(n, 20, "cc"),) for n in range(8)] + [("123",)]
    )
    duplicated_df = distinct_df.selectExpr(
        "text", "explode(array_repeat('cc', 25000)) as lang"
    )
    other_language_df = table(
        "text string, lang string", [(prose(n, 20), "aa") for n in range(40)]
    )
    fitted_model = fit_language_model(
        duplicated_df.union(other_language_df), examples_per_language=50
    )
    assert (
        predict_languages(fitted_model, table("text string", [(prose(99, 20, "cc"),)]))[
            0
        ][0]
        == "cc"
    )


def test_fit_matches_kernel_ridge_regression_when_all_texts_are_landmarks(table):
    rows = [
        (prose(n, 9, language), language) for language in SYLLABLES for n in range(5)
    ]
    test_texts = [prose(50, 9, language) for language in SYLLABLES]
    features = (
        NgramPresenceKernel()
        .presence(pa.array([text for text, _ in rows] + test_texts))
        .astype(float)
    )
    features /= np.linalg.norm(features, axis=1, keepdims=True)
    kernel = features @ features[:15].T
    targets = np.repeat(np.eye(3), 5, axis=0)
    expected_scores = (
        kernel[15:] @ np.linalg.pinv(kernel[:15] + 0.01 * np.eye(15)) @ targets
    )
    predictions = predict_languages(
        fit_language_model(table("text string, lang string", rows)),
        table("text string", zip(test_texts)),
    )
    assert [score for _, score in predictions] == pytest.approx(
        expected_scores.max(axis=1), abs=1e-3
    )


def test_ties_resolve_to_first_language(table):
    ambiguous_df = table(
        "text string, lang string", [("same words", "bb"), ("same words", "aa")]
    )
    assert [
        language
        for language, _ in predict_languages(
            fit_language_model(ambiguous_df), ambiguous_df
        )
    ] == ["aa", "aa"]


def test_texts_without_letters_are_undetermined(awkward):
    predictions = predict_languages(fit_language_model(awkward), awkward)
    for (text,), (language, score) in zip(
        awkward.select("text").collect(), predictions, strict=True
    ):
        assert language == ("aa" if any(map(str.isalpha, text or "")) else "und")
        assert 0 <= score <= (language != "und")


def test_handles_empty_input(table, no_documents, model):
    assert predict_languages(model, no_documents) == []
    assert predict_languages(
        fit_language_model(no_documents), table("text string", [("words",)])
    ) == [("und", 0.0)]

"""Tests for the CRF against brute-force enumeration, and for language identification on held-out and mixed text."""

import zlib
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import isnull

from keepline.llm.crf import forward_backward
from keepline.llm.language import LanguageModel
from keepline.llm.queries import language_id
from keepline.operators.frames import create_literal_df
from tests.llm.corpus import EDGE_CASE_TEXTS, evaluate_column
from tests.support import collect_by_key

TRAINING_TEXTS = {
    "en": [
        "the weather was nothing worth thinking about when they walked through the town",
        "she thought that the children would be waiting with their mother",
        "which of these things should they bring with them this evening",
    ],
    "de": [
        "die Zeitung schreibt nicht über die Entscheidung der deutschen Regierung",
        "ich möchte nicht schon wieder durch die schöne Stadt zurückgehen",
        "natürlich ist die Wohnung für sich schon ziemlich schlecht und zu klein",
    ],
}
ENGLISH = "they thought the other thing was within"
GERMAN = "die Rechnung ist nicht wirklich schön für mich"


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (text, language) for language, texts in TRAINING_TEXTS.items() for text in texts
    ]
    return create_literal_df(
        spark,
        [*rows, (None, "xx"), ("12 ?", "yy"), ("unlabelled", None)],
        "text string, lang string",
    )


@pytest.fixture(scope="module")
def model(labelled) -> LanguageModel:
    return LanguageModel.fit(labelled)


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(1)
    lengths = np.array([2, 0, 5, 1, 3])
    potentials = rng.random((11, 3))
    transitions = rng.random((3, 3))
    marginals = np.zeros((11, 3))
    transition_counts = np.zeros((3, 3))
    for positions in np.split(np.arange(11), np.cumsum(lengths)[:-1]):
        paths = [list(path) for path in product(range(3), repeat=len(positions))]
        weights = [
            potentials[positions, path].prod() * transitions[path[:-1], path[1:]].prod()
            for path in paths
        ]
        for path, probability in zip(paths, weights / np.sum(weights)):
            marginals[positions, path] += probability
            for transition in pairwise(path):
                transition_counts[transition] += probability
    for actual, expected in zip(
        forward_backward(potentials, lengths, transitions),
        (marginals, transition_counts),
    ):
        np.testing.assert_allclose(actual, expected)


def test_fit_uses_only_labelled_texts_with_letters_and_favours_self_transitions(model):
    assert model.languages == ("de", "en")
    assert (
        np.diag(model.field.transitions).min()
        > np.diag(np.fliplr(model.field.transitions)).max()
    )


def test_detects_mid_line_language_switch_at_exact_word(spark, model):
    (prediction,) = evaluate_column(
        spark, model.predict("text"), [f"{ENGLISH} 42 {GERMAN}, {ENGLISH}"]
    )
    assert prediction["spans"] == [(0, 7, "en"), (8, 16, "de"), (16, 23, "en")]
    assert (prediction["lang"], prediction["score"]) == (
        "en",
        pytest.approx(14 / 22, abs=0.05),
    )


def test_prediction_does_not_truncate_long_text(spark, model):
    (prediction,) = evaluate_column(
        spark, model.predict("text"), [f"{ENGLISH} " * 3000 + f"{GERMAN} " * 4000]
    )
    assert prediction["lang"] == "de" and prediction["spans"][-1]["end"] == 53_000


def test_only_texts_without_letters_are_undetermined(spark, model):
    texts = ["12 + 3 \u0301", *EDGE_CASE_TEXTS]
    predictions = evaluate_column(spark, model.predict("text"), texts * 2)
    for text, row in zip(texts, predictions):
        if any(map(str.isalpha, text or "")):
            assert row["lang"] in model.languages and 0.5 <= row["score"] <= 1
        else:
            assert (
                [row]
                == [("und", 0.0, [])]
                == evaluate_column(spark, model.predict("text"), [text])
            )
    assert predictions[: len(texts)] == predictions[len(texts) :]


def test_model_fitted_without_labels_predicts_undetermined(spark, labelled):
    model = LanguageModel.fit(labelled.filter(isnull("lang")))
    assert evaluate_column(spark, model.predict("text"), [ENGLISH]) == [
        ("und", 0.0, [])
    ]


def test_fit_is_independent_of_partitioning(labelled, model):
    np.testing.assert_array_equal(
        LanguageModel.fit(labelled.repartition(5)).field.weights, model.field.weights
    )


def test_classifies_held_out_documents_without_label_leakage(spark, corpus):
    documents = corpus.rows("documents")
    held_out = {
        row["doc_id"]: row["lang"]
        for row in documents
        if zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1
    }
    corpus.replace(
        "documents",
        [
            row | {"lang": "leak"} if row["doc_id"] in held_out else row
            for row in documents
        ],
    )
    predictions = collect_by_key(language_id(spark, corpus.folder), "doc_id")
    assert {
        doc_id for doc_id, row in predictions.items() if row["held_out"]
    } == held_out.keys() and len(predictions) == len(documents)
    assert (
        np.mean(
            [
                predictions[doc_id]["lang_pred"] == language
                for doc_id, language in held_out.items()
            ]
        )
        >= 0.97
    )

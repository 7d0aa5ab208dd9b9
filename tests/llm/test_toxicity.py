"""Tests for the clause grammar on hand-scored sentences, and for supervised training. All abusive text is synthetic."""

import random
import zlib
from itertools import product

import pytest
from pyspark.sql.functions import lit

from keepline.llm.queries import toxicity_scores
from keepline.llm.toxic_grammar import AMBIGUOUS, INSULT
from keepline.llm.toxicity import ToxicityModel
from keepline.llm.transducers import Transducer
from keepline.operators.frames import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    Corpus,
    create_documents_df,
    evaluate_column,
    generate_unique_words,
)
from tests.support import collect_by_key, pairwise_auc

LABELS_DDL = "doc_id long, toxic int"

CLAUSE_WEIGHTS = {
    "What a lovely day": [],
    "Idiot": [1],
    "You are a total idiot": [1.5 * 2],
    "What a moron you are": [2],
    "You’re not an idiot": [2 * 0.1],
    "It is not that you aren't stupid": [2],
    "No, you idiot": [2],
    "You are not an idiot, you are a moron": [2 * 0.1 + 2],
    "Not now. Idiot!": [1],
    "The neighbour called him an idiot": [2 * 0.15],
    'The word "moron" is rude': [0.15],
    'He said "hello" like an idiot': [1],
    "I will kill you": [3],
    "Kill yourself": [3],
    "I will never hurt you": [3 * 0.1],
    "She wrote: I will kill you": [3 * 0.15],
    "I will kill the process": [],
    "Smoking may kill you": [],
    "Loser; go away\nloser": [1, 1],
}


def test_composition_sums_over_all_intermediate_strings():
    def noisy_arcs(state, symbol):
        yield symbol, symbol, 0.7 if state == symbol else 0.5
        yield "a", "b", 0.2

    def parity_arcs(state, symbol):
        yield symbol, (state + (symbol == "a")) % 2, 3.0 if symbol == "a" else 1.0

    noisy_fst = Transducer.tabulate("ab", "a", noisy_arcs)
    parity_fst = Transducer.tabulate("ab", 0, parity_arcs, lambda is_odd: is_odd)
    for symbols in product("ab", repeat=4):
        paths = [("", "a", 1.0)]
        for symbol in symbols:
            paths = [
                (text + out, dst, weight * arc_weight)
                for text, src, weight in paths
                for out, dst, arc_weight in noisy_arcs(src, symbol)
            ]
        expected = sum(
            weight * 3 ** text.count("a")
            for text, _, weight in paths
            if text.count("a") % 2
        )
        assert noisy_fst.compose(parity_fst).weigh(symbols) == pytest.approx(expected)


def test_clause_weights_depend_on_context(spark):
    actual = evaluate_column(spark, ToxicityModel().clauses("text"), CLAUSE_WEIGHTS)
    for (text, weights), clauses in zip(CLAUSE_WEIGHTS.items(), actual, strict=True):
        assert [clause["weight"] for clause in clauses] == pytest.approx(weights), text


def test_clause_offsets_are_correct_at_end_of_long_text(spark):
    text = "İ𝐀 is fine. " * 100_000 + "You idiot"
    ((clause,),) = evaluate_column(spark, ToxicityModel().clauses("text"), [text])
    assert text[clause["start"] : clause["end"]] == " You idiot"


def test_edge_case_texts_score_low_and_fit_without_valid_labels_is_noop(spark):
    labels_df = create_literal_df(spark, [(None, 1), (0, None), (99, 1)], LABELS_DDL)
    model = ToxicityModel().fit(create_documents_df(spark, EDGE_CASE_TEXTS), labels_df)
    assert model == ToxicityModel()
    scores = evaluate_column(
        spark,
        model.score(model.clauses("text")),
        [*EDGE_CASE_TEXTS, "You idiot", "You idiot"],
    )
    assert (
        all(0 < score < 0.1 for score in scores[:-2]) and scores[-1] == scores[-2] > 0.9
    )


def test_learns_toxic_stems_but_not_cooccurring_benign_words(spark):
    rng = random.Random(5)
    common_words = generate_unique_words(40, "common")

    def make_text(*extra_words: str) -> str:
        return " ".join([*rng.sample(common_words, 12), *extra_words])

    def make_inflections(stem: str, count: int) -> list[str]:
        return [stem + "".join(rng.choices("abcdefgh", k=3)) for _ in range(count)]

    toxic_texts = [make_text(*make_inflections("zorb", 3)) for _ in range(30)]
    toxic_texts += [
        make_text("teapot", *make_inflections("zorb", 3)) for _ in range(20)
    ]
    toxic_texts += [make_text(*make_inflections("quax", 4)) for _ in range(20)]
    benign_texts = [make_text() for _ in range(300)] + [
        make_text(*make_inflections("quax", 1)) for _ in range(15)
    ]
    labels_df = create_literal_df(
        spark,
        list(enumerate([1] * len(toxic_texts) + [0] * len(benign_texts))) * 2,
        LABELS_DDL,
    )
    colliding_columns = dict.fromkeys(["key", "words", "clauses"], lit("clash"))
    documents_df = create_documents_df(spark, toxic_texts + benign_texts).withColumns(
        colliding_columns | {"toxic": lit(1)}
    )
    model = ToxicityModel().fit(
        documents_df, labels_df.withColumns(colliding_columns | {"text": lit("clash")})
    )
    assert model.learned_insults == {"zorb*": INSULT, "quax*": AMBIGUOUS}
    unseen_texts = [
        "zorbling",
        "quaxy quaxo quaxen",
        "quaxy",
        "never a zorbling",
        "teapot",
    ]
    assert [
        score >= 0.5
        for score in evaluate_column(
            spark, model.score(model.clauses("text")), unseen_texts
        )
    ] == [1, 1, 0, 0, 0]


def test_ranks_held_out_documents_without_label_leakage(spark, data_dir, tmp_path):
    corpus = Corpus(str(data_dir / "sf0.1"), tmp_path / "corpus")
    labels = corpus.rows("labels")
    held_out = {
        row["doc_id"]: row["toxic"]
        for row in labels
        if zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2
    }
    corpus.replace(
        "labels",
        [row | {"toxic": row["toxic"] ^ (row["doc_id"] in held_out)} for row in labels],
    )
    predictions = collect_by_key(toxicity_scores(spark, corpus.folder), "doc_id")
    assert all(
        row["predicted"] == (row["score"] >= 0.3) for row in predictions.values()
    )
    assert all(
        predictions[row["doc_id"]]["held_out"] == (row["doc_id"] in held_out)
        for row in labels
    )
    assert (
        pairwise_auc(
            list(held_out.values()),
            [predictions[doc_id]["score"] for doc_id in held_out],
        )
        > 0.93
    )

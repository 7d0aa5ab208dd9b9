"""End-to-end tests for the corpus pipeline, and tests for queries on empty tables."""

import hashlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from keepline.errors import UsageError
from keepline.llm import queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TABLES,
    build_tiktoken_encoding,
    split_words,
)


def test_each_stage_processes_previous_stage_output(
    spark, corpus, vocabulary, tmp_path, output
):
    english_texts = [
        split_words(row["text"])
        for row in corpus.rows("documents")
        if row["lang"] == "en"
    ]
    words = list(
        dict.fromkeys(word for text in english_texts for word in text if word.isalpha())
    )
    injected_texts = {
        -7: "12 + 34 = 46 " * 40,
        -6: " ".join(words[:10]),
        -5: " ".join(words[:30] * 4),
        -4: " ".join(words[:400]),
        -3: " ".join(words[:400]).upper(),
        -2: " ".join(words[10:400]),
        -1: " ".join(reversed(words)),
        None: " ".join(words[::7]),
    }
    injected_rows = [
        {"doc_id": doc_id, "text": text} for doc_id, text in injected_texts.items()
    ]
    corpus.add_texts(EDGE_CASE_TEXTS)
    corpus.replace(
        "documents", [*corpus.rows("documents"), *injected_rows, injected_rows[3]]
    )
    colliding_columns = dict.fromkeys(
        ["row", "finding", "id", "size", "document", "copies", "ids", "a.b"],
        lit("clash"),
    )
    documents_df = spark.read.parquet(f"{corpus.folder}/documents.parquet").withColumns(
        colliding_columns
    )
    documents_df.write.parquet(str(tmp_path / "documents.parquet"))

    result = corpus_pipeline.run(spark, str(tmp_path), str(output)).collect()
    stage_tables = [
        pq.read_table(output / f"{name}.parquet")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(table.column_names == documents_df.columns for table in stage_tables)
    identified, filtered, deduped, mixed = (
        Counter(table["doc_id"].to_pylist()) for table in stage_tables
    )
    assert (
        injected_texts.keys() - identified.keys() == {-7}
        and len(identified.keys() & range(200)) >= 198
    )
    assert (
        injected_texts.keys() - filtered.keys() == {-7, -6, -5}
        and filtered <= identified
        and filtered[-4] == 2
    )
    assert (
        injected_texts.keys() & deduped.keys() == {-4, -1, None}
        and deduped <= filtered
        and set(deduped.values()) == {1}
    )
    assert mixed.keys() <= deduped.keys() and set(mixed.values()) == {1, 2}

    texts = {row["doc_id"]: row["text"] for row in stage_tables[2].to_pylist()}
    words_before, words_after = (
        sum(len(split_words(texts[doc_id])) for doc_id in counts.elements())
        for counts in (deduped, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.1)
    assert Counter(row["doc_id"] for row in result) == mixed
    encoding = build_tiktoken_encoding(vocabulary)
    for row in result:
        assert row["ids"] == encoding.encode_ordinary(texts[row["doc_id"]])
        assert (
            row["decoded_sha256"]
            == hashlib.sha256(texts[row["doc_id"]].encode()).hexdigest()
        )


def test_interrupted_run_resumes_from_first_incomplete_stage(
    spark, corpus, output, monkeypatch
):
    started_stages = []

    def filter_even_ids(spark, docs, sf_dir):
        started_stages.append("even")
        return docs.filter("doc_id % 2 = 0")

    def fail_once_then_filter(spark, docs, sf_dir):
        started_stages.append("few")
        if started_stages.count("few") == 1:
            raise InterruptedError
        return docs.filter("doc_id < 5")

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("even", filter_even_ids), ("few", fail_once_then_filter)],
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, corpus.folder, str(output))
    assert (
        corpus_pipeline.main(["--sf-dir", corpus.folder, "--output-dir", str(output)])
        == 0
    )
    result_df = corpus_pipeline.run(spark, corpus.folder, str(output))
    assert started_stages == ["even", "few", "few"] and sorted(
        row["doc_id"] for row in result_df.collect()
    ) == [0, 2, 4]

    corpus.add_texts(["one more"])
    with pytest.raises(UsageError, match="another source version"):
        corpus_pipeline.run(spark, corpus.folder, str(output))


@pytest.mark.parametrize(
    "query",
    [
        queries.embedding_neighbours,
        queries.language_id,
        queries.quality_rules,
        queries.toxicity_scores,
        queries.url_verdicts,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_give_empty_results(spark, corpus, query):
    for table in TABLES:
        corpus.replace(table, [])
    assert query(spark, corpus.folder).collect() == []

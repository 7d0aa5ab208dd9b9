"""Tests for byte-level BPE against tiktoken, and for lossless encode/decode round trips."""

import hashlib
import struct
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from keepline.errors import MissingInputError
from keepline.llm import tokenising
from keepline.llm.byte_pairs import Vocabulary
from keepline.llm.queries import bpe_round_trip, load_vocabulary
from keepline.llm.tokenising import decode_ids, encode_texts
from keepline.operators.frames import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_unique_words,
    build_tiktoken_encoding,
)
from tests.support import collect_by_key

SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}


def test_merges_lowest_rank_first_and_leftmost_on_ties():
    vocabulary = Vocabulary(
        SINGLE_BYTES | {b"bc": 256, b"ab": 257, b"aa": 258, b"bcd": 259}
    )
    assert vocabulary.encode_word(b"abcd") == [97, 259]
    assert vocabulary.encode_word(b"aaa") == [258, 97]


def test_encode_word_matches_tiktoken(vocabulary):
    whole_word_encoding = build_tiktoken_encoding(
        Vocabulary(vocabulary.ranks, r"(?s).+")
    )

    @settings(database=None, deadline=None, max_examples=300)
    @given(st.text(min_size=1) | st.text("aeinst -=", min_size=1, max_size=200))
    def assert_matches_tiktoken(word):
        assert vocabulary.encode_word(
            word.encode()
        ) == whole_word_encoding.encode_ordinary(word)

    assert_matches_tiktoken()


def test_round_trip_digests_match_tiktoken_ids_and_original_text(
    spark, corpus, vocabulary
):
    corpus.add_texts(EDGE_CASE_TEXTS)
    encoding = build_tiktoken_encoding(vocabulary)
    rows_by_id = collect_by_key(bpe_round_trip(spark, corpus.folder), "doc_id")
    for document in corpus.rows("documents"):
        ids = encoding.encode_ordinary(text := document["text"] or "")
        payloads = struct.pack(f"<{len(ids)}I", *ids), text.encode()
        digests = (hashlib.sha256(payload).hexdigest() for payload in payloads)
        assert rows_by_id.pop(document["doc_id"])[1:] == (len(ids), *digests)
    assert not rows_by_id


def test_preserves_token_order_across_blocks(spark, vocabulary, monkeypatch):
    monkeypatch.setattr(tokenising, "BLOCK_POSITIONS", 200_000)
    monkeypatch.setattr(tokenising, "RUN_POSITIONS", 1000)
    texts = [" ".join(generate_unique_words(20_000, seed) * 6) for seed in range(3)] + [
        "short",
        "",
    ]
    encoded = (
        encode_texts(create_documents_df(spark, texts).coalesce(1), vocabulary)
        .toArrow()
        .sort_by("doc_id")
    )
    assert encoded["ids"].to_pylist() == list(
        map(build_tiktoken_encoding(vocabulary).encode_ordinary, texts)
    )


def test_each_distinct_word_is_encoded_once(spark):
    call_count = spark.sparkContext.accumulator(0)

    class CountingVocabulary(Vocabulary):
        def encode_word(self, word: bytes) -> list[int]:
            call_count.add(1)
            return list(word)

    documents_df = create_documents_df(spark, [" red green red blue"] * 64).repartition(
        8
    )
    assert (
        len(encode_texts(documents_df, CountingVocabulary(SINGLE_BYTES)).collect())
        == 64
    )
    assert call_count.value == 3


def test_encode_handles_null_keys_duplicates_and_column_collisions(spark):
    rows = [(None, "a"), (None, "b"), (1, "c"), (1, "c"), (1, None)]
    documents_df = create_literal_df(spark, rows, "ids long, text string").withColumns(
        {"block": lit(7), "key": lit(8)}
    )
    encoded = encode_texts(
        documents_df, Vocabulary(SINGLE_BYTES), keep=["ids", "block"], output="tokens"
    ).collect()
    actual = Counter(
        (row["ids"], row["block"], bytes(row["tokens"]).decode()) for row in encoded
    )
    assert actual == Counter((key, 7, text or "") for key, text in rows)


def test_decode_returns_null_for_invalid_ids(spark, vocabulary):
    ids_df = create_literal_df(
        spark,
        zip([[31373, 995], None, [], [0, None], [-1], [50256], [127]]),
        "ids array<int>",
    )
    decoded = [
        row[0]
        for row in ids_df.coalesce(1).select(decode_ids("ids", vocabulary)).collect()
    ]
    assert decoded == [b"hello world", None, b"", None, None, None, b"\xc3"]


def test_rejects_missing_or_incomplete_vocabulary(tmp_path):
    with pytest.raises(MissingInputError, match="TOKENIZER_DIR"):
        load_vocabulary(str(tmp_path))
    with pytest.raises(ValueError, match="single byte"):
        Vocabulary({b"a": 0})


@pytest.mark.parametrize("pattern", [r"\p{L}", r"\p{N}", r"\s"])
def test_unicode_character_classes_match_tiktoken(pattern):
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    vocabulary = Vocabulary(SINGLE_BYTES, pattern)
    matched = bytes(
        build_tiktoken_encoding(vocabulary).encode_ordinary(all_chars)
    ).decode()
    assert not set(next(vocabulary.split(pa.array([all_chars])))) ^ set(matched)


def test_ids_match_tiktoken_for_recent_unicode_letters_and_digits(spark, vocabulary):
    texts = ["the\ua7ce's end", "\U000323b0't 12\U00011de0're", "plain's"]
    encoded = (
        encode_texts(create_documents_df(spark, texts), vocabulary)
        .toArrow()
        .sort_by("doc_id")
    )
    assert encoded["ids"].to_pylist() == list(
        map(build_tiktoken_encoding(vocabulary).encode_ordinary, texts)
    )

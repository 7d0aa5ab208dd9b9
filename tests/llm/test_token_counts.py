"""Tests for separator-based document token counts against a sequential scan of each file."""

from collections.abc import Iterator
from urllib.parse import unquote

import numpy as np
import pytest

from keepline.llm.token_counts import count_document_tokens

EOS_TOKEN_ID = 256


def reference_token_chunks(tokens: list[int]) -> Iterator[tuple]:
    doc_index = start = 0
    for pos, token in enumerate(tokens):
        if token == EOS_TOKEN_ID:
            yield doc_index, start, pos - start, True
            doc_index, start = doc_index + 1, pos + 1
    if start < len(tokens):
        yield doc_index, start, len(tokens) - start, False


@pytest.mark.parametrize(
    ("token_type", "block_tokens"), [("<u2", 1), ("<u2", 7), (">u4", 1000)]
)
def test_counts_document_tokens_across_block_boundaries(
    spark, tmp_path, many_partitions, token_type, block_tokens
):
    tokens_by_file = {
        "random.bin": np.random.default_rng(2)
        .choice([0, 1, 65535, EOS_TOKEN_ID], 400)
        .tolist(),
        "long one 100%.bin": [5] * 300 + [EOS_TOKEN_ID] + [6] * 100,
        "edges.bin": [
            EOS_TOKEN_ID,
            EOS_TOKEN_ID,
            1,
            1,
            1,
            1,
            EOS_TOKEN_ID,
            EOS_TOKEN_ID,
            1,
            1,
            1,
            1,
            1,
            EOS_TOKEN_ID,
        ],
        "unended.bin": [1, 2, 3],
        "copy.bin": [1, 2, 3],
        "empty.bin": [],
    }
    for name, tokens in tokens_by_file.items():
        # The trailing byte is an incomplete token and should be ignored.
        (tmp_path / name).write_bytes(
            np.array(tokens, dtype=token_type).tobytes() + b"\x01"
        )
    (tmp_path / "notes.txt").write_text("not tokens")

    counts_df = count_document_tokens(
        spark, str(tmp_path), EOS_TOKEN_ID, token_type, block_tokens=block_tokens
    )
    assert counts_df.columns == [
        "file",
        "document",
        "token_offset",
        "n_tokens",
        "terminated",
    ]
    actual = [
        (unquote(file.rpartition("/")[2]), *rest) for file, *rest in counts_df.collect()
    ]
    assert sorted(actual) == sorted(
        (name, *row)
        for name, tokens in tokens_by_file.items()
        for row in reference_token_chunks(tokens)
    )


def test_directory_without_tokens_returns_no_documents(spark, tmp_path):
    (tmp_path / "empty.bin").touch()
    assert count_document_tokens(spark, str(tmp_path), EOS_TOKEN_ID).isEmpty()


def test_reads_files_from_hadoop_only_filesystem(spark, tmp_path):
    np.array([5, 6, 7, 8, 0, 0, 9, 0, 4], dtype="<u2").tofile(tmp_path / "part one.bin")
    spark.sparkContext._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.corpus.link./tokens", tmp_path.as_uri()
    )
    counts_df = count_document_tokens(
        spark, "viewfs://corpus/tokens", separator=0, block_tokens=3
    ).drop("file")
    assert sorted(counts_df.collect()) == [
        (0, 0, 4, True),
        (1, 5, 0, True),
        (2, 6, 1, True),
        (3, 8, 1, False),
    ]

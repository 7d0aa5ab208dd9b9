"""Small test corpora and reference implementations used to verify results."""

import random
import re
import shutil
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession

from keepline import crosscheck
from keepline.llm.byte_pairs import Vocabulary
from keepline.operators.frames import create_literal_df

TABLES = ("documents", "labels", "embeddings", "pages")

# Synthetic edge cases for text splitting, lowercasing and encoding.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  Two\u00a0words\u2003here \x1c\x85 and\x00more ",
    "İstanbul ΟΔΟΣ Straße ǅ e\u0301 𝐀𝐁 🙂🙂 日本語のテキスト",
    "it's I'LL 1234 ½ <|endoftext|>\r\n\r\n   end\n",
    "#*$ %&| <>\n#*$ %&| <>\n \n \n#*$ %&| <> ",
    "x" * 30_000,
]


class Corpus:
    def __init__(self, source_dir: str, target_dir: Path):
        target_dir.mkdir(parents=True)
        self.folder = str(target_dir)
        for table in TABLES:
            shutil.copyfile(f"{source_dir}/{table}.parquet", self._path(table))

    def _path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def rows(self, table: str) -> list[dict]:
        return pq.read_table(self._path(table)).to_pylist()

    def replace(self, table: str, rows: Iterable[dict]) -> None:
        pq.write_table(
            pa.Table.from_pylist(list(rows), pq.read_schema(self._path(table))),
            self._path(table),
        )

    def add_texts(self, texts: Iterable[str | None]) -> None:
        """Append one document per text, leaving all columns except ``doc_id`` and ``text`` null."""
        new_rows = (
            {"doc_id": 10**6 + index, "text": text} for index, text in enumerate(texts)
        )
        self.replace("documents", [*self.rows("documents"), *new_rows])

    def stated_result(self, query_name: str) -> pa.Table:
        with duckdb.connect() as connection:
            for table in TABLES:
                connection.read_parquet(self._path(table)).create_view(table)
            return connection.sql(
                crosscheck.load_statement(query_name)
            ).to_arrow_table()


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_literal_df(spark, enumerate(texts), "doc_id long, text string")


def evaluate_column(
    spark: SparkSession, column: Column, texts: Iterable[str | None]
) -> list:
    """Evaluate ``column`` on each of ``texts`` in a single batch and collect the results."""
    return [
        row[0]
        for row in create_documents_df(spark, texts)
        .coalesce(1)
        .select(column)
        .collect()
    ]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_unique_words(count: int, seed: object) -> list[str]:
    """Generate ``count`` random words that are effectively unique, both within and across seeds."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=9)) for _ in range(count)
    ]


def build_tiktoken_encoding(vocabulary: Vocabulary) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "own",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )

"""Queries that apply the corpus operators, with production settings, to the tables in a source directory.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, toxic), ``embeddings`` (vec_id,
embedding), ``pages`` (page_id, url) and ``files`` (repository, path, text).
"""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, size, when

from keepline.errors import MissingInputError
from keepline.llm.byte_pairs import Vocabulary
from keepline.llm.columns import in_fold, split_words
from keepline.llm.jaccard import cluster_by_jaccard
from keepline.llm.language import LanguageModel
from keepline.llm.licences import scan_licences
from keepline.llm.mixing import assign_cyclic_weights, mix_sources, lexical_diversity
from keepline.llm.neighbours import nearest_neighbours
from keepline.llm.repetition import repetition_report
from keepline.llm.tokenising import encode_and_decode
from keepline.llm.toxicity import ToxicityModel
from keepline.llm.url_filter import (
    ALLOW,
    BLOCK,
    RULES_DDL,
    BLOCKED_PATTERNS,
    apply_url_rules,
)
from keepline.operators.frames import create_literal_df
from keepline.sources.tables import read_table

NUM_NEIGHBOURS = 20
QUERY_STRIDE = 20

RANK_FILE = "byte_bpe_50k.tiktoken"

SOURCE_WEIGHT_CYCLE = (3, 1, 2)
MIX_BUDGET_SHARE = 1.5
MIX_MAX_EPOCHS = 2

TOXICITY_THRESHOLD = 0.3

# Site-specific rules, which take precedence over the general patterns.
SITE_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)
_PATTERN_PRIORITY, _SITE_PRIORITY = 0, 1


def file_licences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the licence that each file declares or inherits from the nearest directory with a licence file."""
    return scan_licences(
        read_table(spark, source_dir, "files", ["repository", "path", "text"])
    )


def embedding_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours, by inner product, of each embedding whose id is divisible by 20."""
    embeddings = read_table(spark, source_dir, "embeddings", ["vec_id", "embedding"])
    return nearest_neighbours(
        embeddings, embeddings.filter(col("vec_id") % QUERY_STRIDE == 0), NUM_NEIGHBOURS
    )


def bpe_round_trip(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and the SHA-256 of its token ids and decoded bytes."""
    return tokenise(_read_documents(spark, source_dir), tokenizer_dir).drop("ids")


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return how many words each document adds to a mix of 150% of the corpus, capped at two epochs per source."""
    mix = mix_by_word_count(_read_documents(spark, source_dir, "source"))
    return mix.select(
        "document.doc_id",
        "size",
        "source_size",
        "target",
        expr("size * copies as taken"),
        "copies",
    )


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, with a quarter of the labels held out from training."""
    documents = _read_documents(spark, source_dir)
    held_out = in_fold("doc_id", 4, 2)
    labels = read_table(spark, source_dir, "labels", ["doc_id", "toxic"])
    model = ToxicityModel().fit(documents, labels.filter(~held_out))
    score = model.score("clauses")
    return documents.select("doc_id", model.clauses("text").alias("clauses")).select(
        "doc_id",
        held_out.alias("held_out"),
        score.alias("score"),
        (score >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        size("clauses").alias("n_clauses"),
    )


def quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's length and repetition metrics, and whether it passes the quality rules."""
    reports = _read_documents(spark, source_dir).select(
        "doc_id", repetition_report("text").alias("report")
    )
    return reports.select("doc_id", "report.*").drop("repeated_spans")


def jaccard_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count, at Jaccard threshold 0.8 on 5-word shingles."""
    return cluster_by_jaccard(_read_documents(spark, source_dir))


def language_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's main language, with a third of the documents held out from training."""
    documents = _read_documents(spark, source_dir, "lang")
    held_out = in_fold("doc_id", 3, 1)
    model = LanguageModel.fit(documents.filter(~held_out))
    return documents.select("doc_id", model.predict("text").alias("found")).select(
        "doc_id",
        held_out.alias("held_out"),
        col("found.lang").alias("lang_pred"),
        "found.score",
        size("found.spans").alias("n_spans"),
    )


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allow or block each page by the longest matching site ``rule``, falling back to a blocklist ``pattern``."""
    site_rules = [(*rule, _SITE_PRIORITY) for rule in SITE_RULES]
    pattern_rules = [
        (*pattern, BLOCK, _PATTERN_PRIORITY) for pattern in BLOCKED_PATTERNS
    ]
    pages = read_table(spark, source_dir, "pages", ["page_id", "url"])
    return apply_url_rules(
        pages, create_literal_df(spark, site_rules + pattern_rules, RULES_DDL)
    ).select(
        "page_id",
        "host",
        "path",
        when(col("priority") == _SITE_PRIORITY, col("rule")).alias("rule"),
        "verdict",
        when(col("priority") == _PATTERN_PRIORITY, col("rule")).alias("pattern"),
    )


def load_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the production vocabulary from ``tokenizer_dir``, defaulting to the TOKENIZER_DIR environment variable."""
    vocab_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not vocab_dir or not Path(vocab_dir, RANK_FILE).is_file():
        raise MissingInputError(
            f"Give the folder that holds {RANK_FILE}, or name it in TOKENIZER_DIR"
        )
    return Vocabulary.load(Path(vocab_dir, RANK_FILE))


def tokenise(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens`` and token ``ids``, with digests of the ids and the decoded bytes."""
    encoded = encode_and_decode(documents, load_vocabulary(tokenizer_dir))
    n_tokens = size("tokens.ids").cast("long").alias("n_tokens")
    return encoded.select(
        "doc_id", n_tokens, "tokens.ids_sha256", "tokens.decoded_sha256", "tokens.ids"
    )


def mix_by_word_count(documents: DataFrame) -> DataFrame:
    """Run ``mix_sources`` with production weights and budget, word count as size and lexical diversity as quality."""
    return mix_sources(
        documents,
        assign_cyclic_weights(documents, SOURCE_WEIGHT_CYCLE),
        size=size(split_words("text")),
        quality=lexical_diversity(split_words("text")),
        identity=["doc_id", "text"],
        budget_share=MIX_BUDGET_SHARE,
        max_epochs=MIX_MAX_EPOCHS,
    )


def _read_documents(
    spark: SparkSession, source_dir: str, *extra_columns: str
) -> DataFrame:
    columns = ["doc_id", "text", *extra_columns]
    return read_table(spark, source_dir, "documents", columns).select(columns)

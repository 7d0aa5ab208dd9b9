"""Word-level language identification, with support for code-switching within a line."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    length,
    lit,
    pmod,
    spark_partition_id,
    struct,
    substring,
    xxhash64,
)

from keepline.llm.batches import (
    TokenizedTexts,
    to_list_array,
    counts_to_offsets,
    apply_text_udf,
    positions_within_runs,
    run_start_mask,
    to_struct_array,
)
from keepline.llm.columns import sanitize_text
from keepline.llm.crf import WordSequences, WordCrf
from keepline.operators.joins import join_lookup
from keepline.settings import SEED
from keepline.sources.workspace import checkpoint

UNDETERMINED = "und"
PREDICTION_TYPE = "struct<lang: string, score: double, spans: array<struct<start: bigint, end: bigint, lang: string>>>"

LEXICON_WORDS = 500
MIN_LEXICON_COUNT = 3

# Labels are only available per document. Training sequences concatenate runs of words from different documents to
# produce synthetic code-switched text with word-level labels.
MEAN_RUN_WORDS = 20
RUNS_PER_CHAIN = 3
RUNS_PER_STEP = 96
MIN_STEPS = 120

# Task memory scales with words times languages, so the text slice size shrinks as the number of languages grows.
SLICE_BYTES_TIMES_LANGUAGES = 2**22


@dataclass(frozen=True)
class LanguageModel:
    """A conditional random field with one label per language. A model with no languages always predicts ``und``."""

    languages: tuple[str, ...]
    field: WordCrf | None

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        text_col: str = "text",
        language_col: str = "lang",
        max_rows: int = 2000,
        excerpt_chars: int = 1000,
    ) -> Self:
        """Train on rows with a non-null ``language_col`` and at least one letter in the text.

        The training set is bounded: at most ``max_rows`` documents, roughly balanced across languages, each contribute
        one excerpt of ``excerpt_chars`` characters from anywhere in the text. Documents and excerpts are sampled by
        text hash, so duplicates count once and the result is independent of row order and partitioning.
        """
        sample = _sample_excerpts(
            documents, text_col, language_col, max_rows, excerpt_chars
        ).toArrow()
        if not sample.num_rows:
            return cls((), None)
        languages, text_labels = np.unique(
            sample["language"].to_numpy(), return_inverse=True
        )
        sequences, text_ids, _ = _tokenize_lines(sample["excerpt"].combine_chunks())
        labels = text_labels[text_ids]
        lexicons = [
            _lexicon(sequences.vocabulary, sequences.codes[labels == label])
            for label in range(len(languages))
        ]
        return cls(
            tuple(languages),
            WordCrf.fit(
                lexicons, _iter_code_switched_batches(sequences, text_ids, labels)
            ),
        )

    def predict(self, text_col: Column | str) -> Column:
        """Return a struct column with the text's dominant ``lang``, its ``score`` and the per-language ``spans``.

        Each line is one sequence, and forward-backward computes language probabilities for each word that contains a
        letter. ``lang`` has the highest mean probability, with ties broken in code point order, and ``score`` is that
        mean. A span is a run of words with the same most likely language, as a zero-based, end-exclusive word range.

        Null texts and texts without letters get ``und`` with score 0, as do all texts if the model had no training
        data. Rows are labelled independently and without a shuffle, regardless of length. Duplicate rows get the same
        prediction, other columns are ignored, and empty input gives an empty result.
        """
        if self.field is None:
            return struct(lit(UNDETERMINED), lit(0.0), array()).cast(PREDICTION_TYPE)
        predict_fn = partial(
            _predict_languages, languages=self.languages, field=self.field
        )
        return apply_text_udf(
            predict_fn,
            PREDICTION_TYPE,
            text_col,
            SLICE_BYTES_TIMES_LANGUAGES // len(self.languages),
        )


def _predict_languages(
    texts: pa.Array, languages: tuple[str, ...], field: WordCrf
) -> pa.StructArray:
    sequences, text_ids, positions = _tokenize_lines(texts)
    marginals = field.marginals(sequences)
    n_words = np.bincount(text_ids, minlength=len(texts))
    scores = np.stack(
        [np.bincount(text_ids, column, len(texts)) for column in marginals.T]
    ) / np.maximum(n_words, 1)
    label_names = pa.array([*languages, UNDETERMINED])

    labels = marginals.argmax(axis=1)
    is_span_start = run_start_mask(text_ids, labels)
    span_ends = positions[np.roll(is_span_start, -1)] + 1
    spans = to_struct_array(
        start=positions[is_span_start],
        end=span_ends,
        lang=label_names.take(labels[is_span_start]),
    )
    return to_struct_array(
        lang=label_names.take(
            np.where(n_words > 0, scores.argmax(axis=0), len(languages))
        ),
        score=scores.max(axis=0).round(9),
        spans=to_list_array(
            spans, np.bincount(text_ids[is_span_start], minlength=len(texts))
        ),
    )


def _tokenize_lines(texts: pa.Array) -> tuple[WordSequences, np.ndarray, np.ndarray]:
    """Return one sequence of lowercase words per line, plus each word's text index and position within that text.

    Words without a letter are dropped but still count towards positions.
    """
    lines = pc.split_pattern(texts, "\n")
    words = TokenizedTexts.of(lines.flatten())
    text_ids = pc.list_parent_indices(lines).to_numpy()[words.owners]
    positions = positions_within_runs(np.bincount(text_ids))

    normalized = pc.replace_substring_regex(
        pc.utf8_lower(words.vocabulary), r"[^\pL\pM]+", ""
    ).dictionary_encode()
    codes = normalized.indices.to_numpy()[words.codes]
    has_letter = np.asarray(pc.match_substring_regex(normalized.dictionary, r"\pL"))[
        codes
    ]
    sequences = WordSequences(
        normalized.dictionary, codes[has_letter], np.bincount(words.owners[has_letter])
    )
    return sequences, text_ids[has_letter], positions[has_letter]


def _sample_excerpts(
    documents: DataFrame,
    text_col: str,
    language_col: str,
    max_rows: int,
    excerpt_chars: int,
) -> DataFrame:
    labelled = documents.select(
        sanitize_text(text_col).alias("text"), col(language_col).alias("language")
    ).dropna()
    language_counts = checkpoint(labelled.groupBy("language").count())

    # A uniform hash scaled by the language's row count approximates the row's rank within that language.
    approx_rank = pmod(xxhash64("text"), lit(2**52)) / 2**52 * col("count")
    start = (
        pmod(F.hash("text"), greatest(length("text") - excerpt_chars, lit(0)) + 1) + 1
    )
    return (
        join_lookup(
            labelled, language_counts, ["language"], spread_by=spark_partition_id()
        )
        .withColumn("turn", approx_rank)
        .filter(col("turn") <= max_rows)
        .select(
            "turn", "language", substring("text", start, excerpt_chars).alias("excerpt")
        )
        .filter(col("excerpt").rlike(r"\p{L}"))
        .distinct()
        .orderBy("turn", "language", "excerpt")
        .limit(max_rows)
    )


def _lexicon(vocabulary: pa.Array, codes: np.ndarray) -> pa.Array:
    counts = np.bincount(codes)
    top_codes = np.argsort(-counts, kind="stable")[:LEXICON_WORDS]
    return vocabulary.take(top_codes[counts[top_codes] >= MIN_LEXICON_COUNT])


def _iter_code_switched_batches(
    words: WordSequences, text_ids: np.ndarray, labels: np.ndarray
) -> Iterator[tuple[WordSequences, np.ndarray]]:
    """Yield batches of synthetic code-switched sequences and their labels, always completing each epoch."""
    rng, steps = np.random.default_rng(SEED), 0
    while steps < MIN_STEPS and len(labels):
        starts = np.flatnonzero(
            run_start_mask(text_ids) | (rng.random(len(labels)) < 1 / MEAN_RUN_WORDS)
        )
        lengths = np.diff(starts, append=len(labels))
        for runs in map(np.array, batched(rng.permutation(len(starts)), RUNS_PER_STEP)):
            word_indices = np.repeat(
                starts[runs], lengths[runs]
            ) + positions_within_runs(lengths[runs])
            vocab_indices, codes = np.unique(
                words.codes[word_indices], return_inverse=True
            )
            sequence_lengths = np.diff(
                counts_to_offsets(lengths[runs])[:-1:RUNS_PER_CHAIN],
                append=len(word_indices),
            )
            yield WordSequences(
                words.vocabulary.take(vocab_indices), codes, sequence_lengths
            ), labels[word_indices]
            steps += 1

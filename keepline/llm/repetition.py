"""Quality rules that flag repetitive text, using a suffix array over each text's words."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from keepline.llm.batches import (
    TokenizedTexts,
    to_list_array,
    counts_to_offsets,
    apply_text_udf,
    run_start_mask,
    to_struct_array,
)
from keepline.llm.columns import WORD_PATTERN
from keepline.llm.suffix_array import find_maximal_repeats

# Markup and decoration characters that are rare in prose.
SYMBOLS = b"#*$%&|<>"

REPORT_TYPE = """struct<
    n_words: bigint, word_chars: bigint, n_symbols: bigint, n_dup_lines: bigint, n_repeat_words: bigint,
    base_failed: boolean, kept: boolean, covered_fraction: double, longest_repeat: bigint,
    repeated_spans: array<struct<start: bigint, end: bigint>>
>"""


@dataclass(frozen=True)
class RepetitionLimits:
    """Thresholds for the repetition quality rules.

    The base rules require at least ``min_words`` words, with at most ``max_window_percent`` of them in repeated n-grams
    of ``window_words`` words. A text that passes is kept if its maximal repeats of ``min_repeat_words`` or more cover
    at most ``max_covered_fraction`` of its word characters, and none is longer than ``max_repeat_words``.
    """

    min_words: int = 50
    window_words: int = 3
    max_window_percent: int = 50
    min_repeat_words: int = 5
    max_covered_fraction: float = 0.4
    max_repeat_words: int = 100


def repetition_report(
    text: Column | str, limits: RepetitionLimits = RepetitionLimits()
) -> Column:
    """Return a struct of metrics for the whole text, with ``kept`` indicating whether it passes ``limits``.

    - ``n_words``, ``word_chars``, ``n_symbols``: counts of words, their code points, and ``SYMBOLS`` characters.
    - ``n_dup_lines``: lines that contain a word and duplicate an earlier line.
    - ``n_repeat_words``: words in an n-gram that occurs at least twice, including the first occurrence.
    - ``base_failed``: whether there are too few words, or too many of them are in repeated n-grams.
    - ``repeated_spans``: the union of the maximal repeats, as zero-based, end-exclusive word ranges.
    - ``covered_fraction``: the fraction of ``word_chars`` covered by those spans.
    - ``longest_repeat``: the length of the longest repeat, in words.

    A null or blank text has all metrics 0 and fails the base rules. Limits are inclusive. Rows are evaluated
    independently, so duplicate rows get the same result, other columns are ignored, and empty input gives empty output.
    There is no shuffle; a task holds one slice of a batch in memory, or one whole text if that is larger. Worst-case
    time is O(n log^2 n) for n words.
    """
    return apply_text_udf(partial(_compute_report, limits=limits), REPORT_TYPE, text)


def _compute_report(texts: pa.Array, limits: RepetitionLimits) -> pa.StructArray:
    words = TokenizedTexts.of(texts)
    text_offsets = counts_to_offsets(words.counts)
    char_offsets = counts_to_offsets(
        pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
    )
    word_chars = np.diff(char_offsets[text_offsets])

    def sum_by_text(
        positions: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(words.owners[positions], weights, len(texts)).astype(
            np.int64
        )

    # Give each text a disjoint range of word codes, so one suffix array covers all texts without matching across them.
    starts, lengths = find_maximal_repeats(
        words.owners * len(words.vocabulary) + words.codes
    )
    longest_repeat = np.zeros(len(texts), dtype=np.int64)
    np.maximum.at(longest_repeat, words.owners[starts], lengths)

    span_starts, span_ends = _merge_repeat_spans(
        starts, lengths, words.owners, limits.window_words
    )
    repeat_words = sum_by_text(span_starts, span_ends - span_starts)
    base_failed = (words.counts < limits.min_words) | (
        100 * repeat_words > limits.max_window_percent * words.counts
    )

    span_starts, span_ends = _merge_repeat_spans(
        starts, lengths, words.owners, limits.min_repeat_words
    )
    coverage = sum_by_text(
        span_starts, char_offsets[span_ends] - char_offsets[span_starts]
    ) / np.maximum(word_chars, 1)
    text_starts = text_offsets[words.owners[span_starts]]
    return to_struct_array(
        n_words=words.counts,
        word_chars=word_chars,
        n_symbols=_count_symbols(texts),
        n_dup_lines=_count_duplicate_lines(texts),
        n_repeat_words=repeat_words,
        base_failed=base_failed,
        kept=~base_failed
        & (coverage <= limits.max_covered_fraction)
        & (longest_repeat <= limits.max_repeat_words),
        covered_fraction=coverage,
        longest_repeat=longest_repeat,
        repeated_spans=to_list_array(
            to_struct_array(
                start=span_starts - text_starts, end=span_ends - text_starts
            ),
            sum_by_text(span_starts),
        ),
    )


def _merge_repeat_spans(
    starts: np.ndarray, lengths: np.ndarray, text_indices: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge repeats of at least ``min_length`` words into disjoint spans.

    Relies on the fact that maximal repeats sorted by start are also sorted by end.
    """
    starts, ends = (
        starts[lengths >= min_length],
        (starts + lengths)[lengths >= min_length],
    )
    is_span_start = run_start_mask(text_indices[starts])
    is_span_start[1:] |= starts[1:] > ends[:-1]
    return starts[is_span_start], ends[np.roll(is_span_start, -1)]


def _count_symbols(texts: pa.Array) -> np.ndarray:
    text_bytes = pc.binary_join(to_list_array(texts, np.array([len(texts)])), "")[
        0
    ].as_buffer()
    is_symbol = np.isin(np.arange(256), list(SYMBOLS))
    symbol_positions = np.flatnonzero(
        is_symbol[np.frombuffer(text_bytes, dtype=np.uint8)]
    )
    return np.diff(
        np.searchsorted(
            symbol_positions, counts_to_offsets(pc.binary_length(texts).to_numpy())
        )
    )


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    has_word = pc.match_substring_regex(lines, WORD_PATTERN)
    text_indices = pc.list_parent_indices(lines_by_text).filter(has_word).to_numpy()
    keys = np.sort(
        text_indices * len(lines)
        + lines.filter(has_word).dictionary_encode().indices.to_numpy()
    )
    return np.bincount(text_indices[~run_start_mask(keys)], minlength=len(texts))

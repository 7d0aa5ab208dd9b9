"""Tests for suffix arrays and repetition rules against brute force, SQL and hand-computed cases."""

import os
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, unhex

from keepline.llm.queries import quality_rules
from keepline.llm.repetition import RepetitionLimits, repetition_report
from keepline.llm.suffix_array import find_maximal_repeats, build_suffix_array
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    evaluate_column,
    generate_unique_words,
    split_words,
)
from tests.support import assert_same_table, get_query_plan


def find_repeated_window_positions(words: list[str], width: int) -> set[int]:
    windows = [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]
    counts = Counter(windows)
    return {
        start + offset
        for start, window in enumerate(windows)
        if counts[window] > 1
        for offset in range(width)
    }


@settings(database=None, deadline=None)
@given(st.lists(st.integers(0, 2), max_size=70))
def test_suffix_and_lcp_arrays_match_brute_force(symbols):
    suffix_array, lcp = build_suffix_array(np.array(symbols, dtype=np.int64))
    assert suffix_array.tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )
    assert lcp.tolist() == [
        len(os.path.commonprefix([symbols[a:], symbols[b:]]))
        for a, b in pairwise(suffix_array)
    ]


def test_maximal_repeats_exclude_nested_repeats():
    starts, lengths = find_maximal_repeats(np.frombuffer(b"banana", dtype=np.uint8))
    assert list(zip(starts, lengths)) == [(1, 3), (3, 3)]


def test_spans_and_fractions_match_brute_force(spark):
    rng = random.Random(3)
    texts = [
        " ".join(rng.choices(["a", "bé", "ccc"], k=rng.randrange(90)))
        for _ in range(150)
    ]
    for text, report in zip(
        texts, evaluate_column(spark, repetition_report("text"), texts), strict=True
    ):
        words = split_words(text)
        covered = find_repeated_window_positions(words, 5)
        assert [
            pos for start, end in report["repeated_spans"] for pos in range(start, end)
        ] == sorted(covered)
        assert report["covered_fraction"] * report["word_chars"] == pytest.approx(
            sum(len(words[i]) for i in covered)
        )
        assert report["n_repeat_words"] == len(find_repeated_window_positions(words, 3))
        assert report["longest_repeat"] == sum(
            bool(find_repeated_window_positions(words, width)) for width in range(1, 30)
        )


def test_limits_are_inclusive(spark):
    def make_text_with_repeat(repeat_length: int, total_words: int) -> str:
        repeated_words = generate_unique_words(repeat_length, "twice")
        return " ".join(
            [
                *repeated_words,
                *generate_unique_words(total_words - 2 * repeat_length, "once"),
                *repeated_words,
            ]
        )

    cases = {
        (0, 49): (True, False),
        (0, 50): (False, True),
        (20, 100): (False, True),
        (21, 100): (False, False),
        (25, 100): (False, False),
        (26, 100): (True, False),
        (100, 5000): (False, True),
        (101, 5000): (False, False),
    }
    reports = evaluate_column(
        spark,
        repetition_report("text"),
        [make_text_with_repeat(*case) for case in cases],
    )
    assert [(report["base_failed"], report["kept"]) for report in reports] == list(
        cases.values()
    )
    assert evaluate_column(
        spark, repetition_report("text", RepetitionLimits(min_words=2)), ["two words"]
    )[0]["kept"]


def test_texts_in_a_batch_are_evaluated_independently(spark):
    first, second, *blank_reports = evaluate_column(
        spark,
        repetition_report("text"),
        [" ".join(generate_unique_words(60, 1))] * 2 + [None, " "],
    )
    assert first == second and first["kept"] and first["longest_repeat"] == 0
    assert blank_reports == [(0, 0, 0, 0, 0, True, False, 0.0, 0, [])] * 2


def test_report_does_not_truncate_long_text(spark):
    (report,) = evaluate_column(
        spark, repetition_report("text"), ["la " * 400_000 + "#end"]
    )
    assert (report["n_words"], report["longest_repeat"], report["n_symbols"]) == (
        400_001,
        399_999,
        1,
    )


def test_invalid_utf8_byte_counts_as_one_character(spark):
    invalid_utf8_df = spark.range(1).select(
        unhex(lit("61FF2062")).cast("string").alias("text")
    )
    assert invalid_utf8_df.select(repetition_report("text")).first()[0][:2] == (2, 3)


def test_base_metrics_match_sql_without_shuffle(spark, corpus):
    corpus.add_texts(EDGE_CASE_TEXTS)
    result_df = quality_rules(spark, corpus.folder)
    expected = corpus.stated_result("base_quality_measures")
    assert_same_table(result_df.select(expected.column_names), expected)
    assert (
        "Exchange" not in get_query_plan(result_df)
        and get_query_plan(result_df).count(") ArrowEvalPython") == 1
    )

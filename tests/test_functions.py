"""Unit tests for column expressions. The malformed input values are synthetic."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from keepline.functions import parsing
from keepline.functions.bands import Bands, count_bands
from keepline.functions.ratios import rounded_difference, rounded_percent
from keepline.functions.sql_text import WHITESPACE_CHARS, sql_double_array, sql_string
from keepline.functions.text import SPACE, trim_to_null
from keepline.operators.frames import create_literal_df


def apply_column_function(spark, function, values, data_type="string") -> list:
    df = create_literal_df(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(function(col("value"))).collect()]


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (
            parsing.parse_flag,
            {
                "YES": True,
                "n": False,
                "0": False,
                "1.0": None,
                "maybe": None,
                None: None,
            },
        ),
        (
            parsing.parse_flag_leniently,
            {"True": True, "y": False, "maybe": False, None: False},
        ),
        (
            parsing.parse_flag_or_number,
            {"y": True, "1.0": True, "-0e3": False, "2": None, None: None},
        ),
        (
            parsing.parse_double,
            {"1.2E+2": 120.0, "-.5": -0.5, "1,204.5": None, "NaN": None, "1e999": None},
        ),
        (
            parsing.parse_integer,
            {
                "+7": 7,
                "12.0": 12,
                "1.2E+1": 12,
                "1.5": None,
                "3000000000": None,
                "": None,
            },
        ),
        (
            parsing.parse_date,
            {
                "2024-02-29 23:59:59": date(2024, 2, 29),
                "2023-02-29": None,
                "2024-02-29 24:00:00": None,
                "2024-2-9": None,
                "0000-01-01": None,
            },
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_parses_strings(spark, function, expected):
    assert (
        dict(zip(expected, apply_column_function(spark, function, expected)))
        == expected
    )


def test_trim_to_null_trims_both_ends_and_converts_blanks_to_null(spark):
    expected = {
        None: None,
        "": None,
        WHITESPACE_CHARS: None,
        "\xa0a b": "a b",
        "a\x85": "a",
        "~é~": "~é~",
        "é\x00": "é\x00",
    }
    assert apply_column_function(
        spark, lambda _: trim_to_null("value"), expected
    ) == list(expected.values())


def test_whitespace_regex_matches_trimmed_characters(spark):
    characters = [chr(code) for code in range(1, 0x3100)]
    matches = apply_column_function(
        spark, lambda column: column.rlike(SPACE), characters
    )
    assert (
        "".join(
            character for character, is_space in zip(characters, matches) if is_space
        )
        == WHITESPACE_CHARS
    )


def test_rounded_percent_rounds_half_up(spark):
    cases = {
        (1, 32): 3.13,
        (201, 20000): 1.01,
        (23, 160): 14.38,
        (2, 3): 66.67,
        (1, 0): None,
        (10**16, 10**17): 10.0,
    }
    df = create_literal_df(spark, cases, "part long, whole long")
    assert [
        row[0] for row in df.select(rounded_percent("part", "whole")).collect()
    ] == list(cases.values())


def test_rounded_difference_rounds_half_away_from_zero(spark):
    df = create_literal_df(
        spark, [(2.125, 2.1), (2.1, 2.125), (2.1, None)], "a double, b double"
    )
    assert [row[0] for row in df.select(rounded_difference("a", "b")).collect()] == [
        0.03,
        -0.03,
        None,
    ]


def test_boundary_value_falls_in_upper_band(spark):
    bands = Bands("value", (5, 15), ("low", "middle", "high"))
    assert apply_column_function(
        spark, lambda _: bands.number(), [-99.0, 4.99, 5.0, 15.0, None], "double"
    ) == [1, 1, 2, 3, 4]


def test_negative_and_null_counts_fall_outside_bands(spark):
    bands = count_bands("value", "none", "one", "more")
    assert apply_column_function(
        spark, lambda _: bands.number(), [0, 1, 2, 9, -1, None], "int"
    ) == [1, 2, 3, 3, 4, 4]
    assert apply_column_function(
        spark, lambda _: bands.unbounded_number(), [-1, None], "int"
    ) == [1, None]


def test_bands_require_strictly_increasing_edges():
    with pytest.raises(ValueError, match="rising edges"):
        Bands("value", (5, 5), ("a", "b", "c"))


def test_sql_literals_round_trip(spark):
    text = 'it\'s \\ "${x}" \n ₹'
    numbers = [0.1, -5e-324, 1.7976931348623157e308]
    assert tuple(
        spark.range(1).selectExpr(sql_string(text), sql_double_array(numbers)).first()
    ) == (text, numbers)

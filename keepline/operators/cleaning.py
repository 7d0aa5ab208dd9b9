"""Conservative data cleaning that never drops rows, merges rows or imputes values."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when
from pyspark.sql.types import BooleanType, StringType

from keepline.functions.parsing import parse_date
from keepline.functions.sql_text import (
    WHITESPACE_CHARS,
    quote_name,
    sql_trim_to_null,
    sql_trim,
)
from keepline.functions.text import trim_to_null
from keepline.operators.frames import columns_of
from keepline.sources.workspace import stage_table

# Minimum percentage of non-blank values that must parse for a string column to be converted to dates.
MIN_DATE_PERCENT = 95


@dataclass(frozen=True)
class Cleaning:
    """A cleaned table and the number of cells changed by each cleaning action."""

    table: DataFrame
    changes: dict[str, int]


def trim_column_names(df: DataFrame) -> DataFrame:
    return df.toDF(*(name.strip(WHITESPACE_CHARS) for name in df.columns))


def normalize_text_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Trim ``columns`` (all string columns by default) and replace blank strings with null."""
    names = columns or columns_of(df, StringType)
    return df.withColumns(
        {name: expr(sql_trim_to_null(quote_name(name))) for name in names}
    )


def with_numeric_flags(df: DataFrame) -> DataFrame:
    """Cast all boolean columns to 1/0, the representation used by load files and many databases."""
    return df.withColumns(
        {name: expr(f"int({quote_name(name)})") for name in columns_of(df, BooleanType)}
    )


def text_date_columns(df: DataFrame) -> list[str]:
    return [name for name in columns_of(df, StringType) if name.endswith("_date")]


def is_convertible(valid_count: Column, non_null_count: Column) -> Column:
    """Check whether enough of a column's non-null values are valid dates to convert it."""
    return (non_null_count > 0) & (
        valid_count * 100 >= non_null_count * MIN_DATE_PERCENT
    )


def clean_table(
    df: DataFrame, write: Callable[[DataFrame], DataFrame] = stage_table
) -> Cleaning:
    """Trim column names and strings, replace blanks with null, and parse ``*_date`` string columns that hold dates.

    Change counts are observed while ``write`` stores the cleaned table. Only the candidate date columns are
    scanned beforehand.
    """
    df = trim_column_names(df)
    string_cols = [quote_name(name) for name in columns_of(df, StringType)]
    count_exprs = {
        "trim_values": [
            f"count_if({sql_trim(column)} != {column})" for column in string_cols
        ],
        "blank_to_null": [
            f"count_if({sql_trim(column)} = '')" for column in string_cols
        ],
    }
    observation = Observation()
    parsed_counts = _find_convertible_date_columns(df)
    metrics = (
        expr(" + ".join(["0L", *terms])).alias(action)
        for action, terms in count_exprs.items()
    )
    conversions = {name: parse_date(col(quote_name(name))) for name in parsed_counts}
    cleaned_df = write(
        normalize_text_columns(df.observe(observation, *metrics)).withColumns(
            conversions
        )
    )
    return Cleaning(
        cleaned_df,
        observation.get
        | {f"parse_{name}": count for name, count in parsed_counts.items()},
    )


def _find_convertible_date_columns(df: DataFrame) -> dict[str, int]:
    """Return the valid date count of each ``*_date`` string column that meets ``MIN_DATE_PERCENT``."""
    if not (names := text_date_columns(df)):
        return {}
    count_exprs = [
        (F.count(parse_date(trim_to_null(name))), F.count(trim_to_null(name)))
        for name in names
    ]
    counts = df.agg(
        *(
            when(is_convertible(valid, non_null), valid)
            for valid, non_null in count_exprs
        )
    ).first()
    return {name: count for name, count in zip(names, counts) if count is not None}

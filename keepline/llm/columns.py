"""Column expressions and input checks shared by the corpus operators."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    crc32,
    isnotnull,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    struct,
    translate,
)

from keepline.operators.joins import find_duplicate_keys, filter_by_keys
from keepline.sources.workspace import checkpoint

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with the Unicode replacement character."""
    return make_valid_utf8(coalesce(text, lit("")))


def split_words(text: Column | str) -> Column:
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def lower_ascii(text: Column | str) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def in_fold(key: Column | str, num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the key as a string, modulo ``num_folds``, equals ``fold``. False for null keys."""
    return (crc32(concat_ws("", key).cast("binary")) % num_folds == fold) & isnotnull(
        key
    )


def deduplicate_by_id(df: DataFrame, value_col: str) -> DataFrame:
    """Deduplicate a DataFrame of non-null ``id`` and ``value_col`` columns, keeping the maximum value per id.

    Duplicates are detected from the id column alone, to avoid shuffling the values of unique rows.
    """
    duplicate_ids = checkpoint(find_duplicate_keys(df, ["id"]))
    if duplicate_ids.isEmpty():
        return df
    deduplicated_df = (
        filter_by_keys(df, duplicate_ids)
        .groupBy("id")
        .agg(F.max(value_col).alias(value_col))
    )
    return filter_by_keys(df, duplicate_ids, listed=False).unionByName(deduplicated_df)


def filter_by_computed_column(
    df: DataFrame, expr: Column, predicate: Callable[[Column], Column]
) -> DataFrame:
    """Keep rows where ``expr``, evaluated once, satisfies ``predicate``. Preserves input columns regardless of name."""
    computed_df = df.select(struct("*").alias("row"), expr.alias("finding"))
    return computed_df.filter(predicate(col("finding"))).select("row.*")

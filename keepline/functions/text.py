"""Unicode-aware trimming and regex helpers for text rules."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    expr,
    get,
    lit,
    map_from_arrays,
    regexp_extract_all,
    try_element_at,
)

from keepline.functions.sql_text import WHITESPACE_CHARS, quote_name, sql_trim_to_null

SPACE = r"\p{IsWhite_Space}"
IGNORE_CASE = "(?iu)"

# Java lookbehind only steps by full code points if the pattern contains a supplementary (non-BMP) character,
# so the character class includes one even though \p{L} already covers it.
_WORD_CHARACTER = "[\\p{L}\\p{N}_\U00010400]"
WORD_START = f"(?<!{_WORD_CHARACTER})"
WORD_END = f"(?!{_WORD_CHARACTER})"


def any_of_pattern(*patterns: str) -> str:
    """Build a regex matching any of ``patterns``, each of which must start with a literal letter or digit.

    A lookahead on the first character avoids trying every alternative at most positions.
    """
    return f"(?=[{''.join(sorted({pattern[0] for pattern in patterns}))}])(?:{'|'.join(patterns)})"


def keyword_pattern(word: str) -> str:
    """Build a regex matching ``word`` when it is not preceded by a letter, digit or underscore.

    Lookbehind is slow, so it runs only after the word has matched.
    """
    return f"{word}(?<!{_WORD_CHARACTER}{word})"


def any_word_pattern(*patterns: str) -> str:
    """Build a regex matching any of ``patterns`` as a whole word. The match includes the preceding character."""
    return rf"(?:\W|\A){WORD_START}{any_of_pattern(*patterns)}{WORD_END}"


def trimmed(text: Column) -> Column:
    return btrim(text, lit(WHITESPACE_CHARS))


def trim_to_null(column: str) -> Column:
    """Trim surrounding whitespace from ``column`` and return null if the result is empty."""
    return expr(sql_trim_to_null(quote_name(column)))


def matches(text: Column, pattern: str) -> Column:
    """Return whether ``pattern`` occurs anywhere in ``text``, ignoring case."""
    return text.rlike(IGNORE_CASE + pattern)


def equals_any_ignore_case(text: Column, *words: str) -> Column:
    """Return whether ``text`` equals one of ``words``, ignoring case and surrounding whitespace."""
    return text.rlike(rf"(?i)\A{SPACE}*+{any_of_pattern(*words)}{SPACE}*+\z")


def extract_first_group(text: Column, pattern: str) -> Column:
    """Extract group 1 of the first match. Returns null for no match, to distinguish it from an empty capture."""
    return get(regexp_extract_all(text, lit(pattern), 1), 0)


def names_containing(names: Iterable[str], substrings: Sequence[str]) -> list[str]:
    """Return the column ``names`` that contain any of ``substrings`` when lowercased."""
    return [
        name
        for name in names
        if any(substring in name.lower() for substring in substrings)
    ]


def lookup(key: Column | str, mapping: Mapping[str, str]) -> Column:
    """Look up ``key`` in a small ``mapping``, returning null if it is missing."""
    return try_element_at(
        map_from_arrays(lit(list(mapping)), lit(list(mapping.values()))), key
    )

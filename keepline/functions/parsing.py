"""Parse booleans, numbers and dates from trimmed strings. Invalid input returns null instead of raising."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnotnull, isnull, lit, rint, when
from pyspark.sql.types import DataType

TRUE_VALUES = ("true", "yes", "y", "1")
FALSE_VALUES = ("false", "no", "n", "0")
LENIENT_TRUE_VALUES = ("true", "yes", "1")

# Boolean values expected in an export (case-sensitive).
EXPECTED_FLAG_VALUES = (
    "True",
    "False",
    "TRUE",
    "FALSE",
    "Yes",
    "No",
    "YES",
    "NO",
    "Y",
    "N",
    "1",
    "0",
)

UNSIGNED_DECIMAL = r"(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_NUMBER = rf"[+-]?{UNSIGNED_DECIMAL}(?:[eE][+-]?[0-9]++)?"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"(?: (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])"


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")


def _full_match_any(text: Column, words: tuple[str, ...]) -> Column:
    return _full_match(text, f"(?i){'|'.join(words)}")


def parse_flag(text: Column) -> Column:
    """Parse a boolean strictly, accepting only ``TRUE_VALUES`` and ``FALSE_VALUES`` (case-insensitive)."""
    return when(_full_match_any(text, FALSE_VALUES), False).when(
        _full_match_any(text, TRUE_VALUES), True
    )


def parse_flag_leniently(text: Column) -> Column:
    """Return true for ``LENIENT_TRUE_VALUES`` (case-insensitive) and false for anything else, including null."""
    return coalesce(_full_match_any(text, LENIENT_TRUE_VALUES), lit(False))


def parse_flag_or_number(text: Column) -> Column:
    """Parse a nullable boolean from a known flag value or any numeric representation of 0 or 1."""
    number = parse_double(text)
    return coalesce(parse_flag(text), when(number.isin(0.0, 1.0), number == 1))


def parse_double(text: Column) -> Column:
    """Parse a finite ASCII decimal with an optional sign, decimal point and exponent."""
    number = when(_full_match(text, _NUMBER), text.try_cast("double"))
    return when(F.abs(number) < math.inf, number)


def parse_integer(text: Column, integer_type: DataType | str = "int") -> Column:
    """Parse a whole number (``12``, ``12.0``, ``1.2E+1``) that fits in ``integer_type``."""
    number = text.try_cast("double")
    is_whole = _full_match(text, _NUMBER) & (number == rint(number))
    return when(_full_match(text, "[+-]?[0-9]++"), text.try_cast(integer_type)).when(
        is_whole, number.try_cast(integer_type)
    )


def parse_date(text: Column) -> Column:
    """Parse a valid date in yyyy-MM-dd format, optionally followed by a space and HH:mm:ss."""
    return when(_full_match(text, f"{_DATE}{_TIME}?"), text.try_cast("date"))


def parse_timestamp(text: Column) -> Column:
    """Parse a timestamp from the formats accepted by ``parse_date``."""
    return when(_full_match(text, f"{_DATE}{_TIME}?"), text.try_cast("timestamp_ntz"))


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``."""
    match data_type.simpleString():
        case "string":
            return text
        case "boolean":
            return parse_flag(text)
        case "int" | "bigint":
            return parse_integer(text, data_type)
        case "double":
            return parse_double(text)
        case "date":
            return parse_date(text)
        case "timestamp_ntz":
            return parse_timestamp(text)
        case other:
            raise ValueError(f"Text cannot be read as {other}")


def is_unparseable(text: Column, parsed: Column) -> Column:
    """Return whether parsing failed: ``text`` is non-null but ``parsed`` is null."""
    return isnotnull(text) & isnull(parsed)

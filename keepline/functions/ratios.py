"""Ratios and percentages that handle zero or null denominators."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    greatest,
    least,
    lit,
    try_divide,
    try_subtract,
)


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def rounded_percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio of two counts as a percentage rounded half up to 2 decimals, or null if ``denominator`` is 0.

    Uses decimal division because floating-point error can round an exact half in the wrong direction.
    """
    numerator, denominator = (
        col(count) if isinstance(count, str) else count
        for count in (numerator, denominator)
    )
    ratio = try_divide(
        numerator.cast("decimal(18,0)"), denominator.cast("decimal(18,0)")
    )
    return (F.round(ratio, 4) * 100).cast("double")


def rounded_difference(left: Column | str, right: Column | str) -> Column:
    """Return ``left - right``, rounded half away from zero to 2 decimals.

    The inner rounding removes floating-point error, which would otherwise affect how exact halves are rounded.
    """
    return F.round(F.round(try_subtract(left, right), 10), 2)


def clamp(value: Column, low: Column, high: Column) -> Column:
    return least(greatest(value, low), high)


def ceil_divide(dividend: Column, divisor: Column) -> Column:
    """Divide non-negative counts using exact integer arithmetic, rounding up."""
    return floor_divide(dividend + divisor - 1, divisor)


def floor_divide(dividend: Column, divisor: Column) -> Column:
    """Divide non-negative counts using exact integer arithmetic, rounding down."""
    return call_function("div", dividend, divisor)

"""Exact descriptive statistics, including quartiles, for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from keepline.operators.ordering import with_running_totals

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
STATISTICS = ("mean_value", "std_value", "min_value", *QUARTILES, "max_value")


def describe(df: DataFrame, value_col: str, group_cols: Sequence[str]) -> DataFrame:
    """Return ``row_count``, ``value_count`` (non-null), ``negative_count``, ``zero_count`` and the ``STATISTICS``
    of ``value_col`` per group, using the sample standard deviation and linearly interpolated quartiles.

    Spark's exact ``percentile`` holds a group's distinct values in one task's memory. To avoid that, this builds
    a histogram and derives the quartiles from its cumulative counts.
    """
    histogram_df = df.groupBy(
        *group_cols, col(value_col).cast("double").alias("value")
    ).agg(count("*").alias("rows"))
    value, frequency = col("value"), col("rows")
    weighted_df = histogram_df.withColumns(
        {
            "filled": when(value.isNull(), 0).otherwise(frequency),
            "mass": zeroifnull(value * frequency),
        }
    )
    cumulative_df = with_running_totals(
        weighted_df, group_cols, ["value"], ["filled", "mass"]
    )

    non_null_count = col("filled")
    cumulative_count = col("filled_through")
    total_count = col("filled_total")
    mean = try_divide("mass_total", total_count)

    def value_at(index: Column) -> Column:
        return F.max(
            when(
                (cumulative_count - non_null_count <= index)
                & (index < cumulative_count),
                value,
            )
        )

    def quantile(fraction: float) -> Column:
        position = (total_count - 1) * fraction
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        return lower + (upper - lower) * F.max(position - floor(position))

    # Special-case constant groups, since floating-point error can make sum / count differ from the constant.
    is_constant = F.min(value) == F.max(value)
    sum_of_squares = when(is_constant, 0.0).otherwise(
        F.sum(non_null_count * (value - mean) * (value - mean))
    )
    return cumulative_df.groupBy(*group_cols).agg(
        F.sum(frequency).alias("row_count"),
        F.sum(non_null_count).alias("value_count"),
        F.sum(when(value < 0, frequency).otherwise(0)).alias("negative_count"),
        F.sum(when(value == 0, frequency).otherwise(0)).alias("zero_count"),
        when(is_constant, F.min(value)).otherwise(F.max(mean)).alias("mean_value"),
        sqrt(try_divide(sum_of_squares, F.sum(non_null_count) - 1)).alias("std_value"),
        F.min(value).alias("min_value"),
        *(quantile(fraction).alias(name) for name, fraction in QUARTILES.items()),
        F.max(value).alias("max_value"),
    )

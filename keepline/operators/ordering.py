"""Ranks and running totals over groups of any size.

A window function processes a whole group in one task. These operators instead range-partition by the sort order,
compute within each partition, and add an offset from the preceding partitions. Range boundaries are sampled, so
the partitions are checkpointed to keep them consistent across reads and task retries.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    desc_nulls_last,
    expr,
    first,
    isnull,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
    when,
)

from keepline.sources.workspace import checkpoint

type Order = Sequence[Column | str]

# monotonically_increasing_id() stores the row index in this many low bits and the partition ID in the upper bits.
_ROW_BITS = 33

MAX_BROADCAST_VALUES = 1_000_000


def _sort_into_ranges(
    df: DataFrame, order_by: Order, *agg_exprs: Column
) -> tuple[DataFrame, list[Row]]:
    """Return the sorted rows with a ``_range`` ID and 1-based global ``_position``, plus per-range aggregates."""
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumn("_place", monotonically_increasing_id())
    )
    partitioned_df = sorted_df.withColumn(
        "_range", shiftright("_place", _ROW_BITS).cast("int")
    )
    range_stats = (
        partitioned_df.groupBy("_range")
        .agg(count("*").alias("rows"), *agg_exprs)
        .collect()
    )

    sizes = {stats["_range"]: stats["rows"] for stats in range_stats}
    offsets = [
        0,
        *accumulate(
            sizes.get(range_id, 0) for range_id in range(max(sizes, default=0))
        ),
    ]
    offset = expr(f"array({', '.join(f'{start}L' for start in offsets)})[_range]")
    position = offset + col("_place").bitwiseAND(2**_ROW_BITS - 1) + 1
    return partitioned_df.withColumn("_position", position).drop("_place"), range_stats


def _partition_by_range_id(df: DataFrame, num_ranges: int) -> DataFrame:
    """Repartition by range ID before a window. Default hash partitioning would assign several ranges to some tasks."""
    return df.repartitionById(max(num_ranges, 1), "_range")


def number_rows(df: DataFrame, order_by: Order, output_col: str) -> DataFrame:
    """Add ``output_col`` with the 1-based row number according to ``order_by``.

    End ``order_by`` with a unique key, because rows with equal sort keys cannot be split across range partitions.
    """
    sorted_df, _ = _sort_into_ranges(df, order_by)
    return sorted_df.drop("_range").withColumnRenamed("_position", output_col)


def number_rows_single_partition(
    df: DataFrame, order_by: Order, output_col: str
) -> DataFrame:
    """Like ``number_rows``, but in a single partition. Use only for tables that do not grow with the data volume."""
    return df.withColumn(output_col, row_number().over(Window.orderBy(*order_by)))


def top_rows(df: DataFrame, order_by: Order, n: int, output_col: str) -> DataFrame:
    """Return the first ``n`` rows according to ``order_by``, numbered from 1. Each task emits at most ``n`` rows."""
    return number_rows_single_partition(
        df.orderBy(*order_by).limit(n), order_by, output_col
    )


def rank_descending(
    df: DataFrame, value_col: str, tiebreak_col: str, output_col: str
) -> DataFrame:
    """Add a struct ``output_col`` ranking rows by the numeric ``value_col`` descending; null values get a null rank.

    ``position`` is the 1-based row number, with ties broken by the unique ``tiebreak_col``. ``first`` and ``last``
    are the minimum and maximum positions of the row's value, and ``size`` is the non-null value count. Heavily
    tied values are split across as many range partitions as needed.
    """
    sorted_df, range_stats = _sort_into_ranges(
        df,
        [desc_nulls_last(value_col), tiebreak_col],
        count(value_col).alias("filled"),
        F.max(value_col).alias("top"),
    )
    # Only a value that starts a range can span multiple ranges, so the broadcast has at most one row per range.
    boundary_spans_df = (
        sorted_df.filter(
            col(value_col).isin({stats["top"] for stats in range_stats} - {None})
        )
        .groupBy(value_col)
        .agg(F.min("_position").alias("_first"), F.max("_position").alias("_last"))
    )
    tie_window = Window.partitionBy("_range", value_col)
    rank = struct(
        col("_position").alias("position"),
        coalesce("_first", F.min("_position").over(tie_window)).alias("first"),
        coalesce("_last", F.max("_position").over(tie_window)).alias("last"),
        lit(sum(stats["filled"] for stats in range_stats)).cast("long").alias("size"),
    )
    ranked_df = _partition_by_range_id(sorted_df, len(range_stats)).join(
        broadcast(boundary_spans_df), value_col, "left"
    )
    return ranked_df.select(
        *df.columns, when(col(value_col).isNotNull(), rank).alias(output_col)
    )


def compute_tie_spans(df: DataFrame, value_col: str) -> DataFrame:
    """Return the ``first`` and ``last`` position of each distinct non-null value in descending order.

    ``size`` is the total number of rows with a non-null value.
    """
    histogram_df = df.groupBy(value_col).agg(count("*").alias("_rows")).dropna()
    cumulative_df = with_running_totals(histogram_df, [], [desc(value_col)], ["_rows"])
    span_exprs = (
        "_rows_through - _rows + 1 as first",
        "_rows_through as last",
        "_rows_total as size",
    )
    return checkpoint(cumulative_df.select(value_col, *map(expr, span_exprs)))


def rank_ties_descending(
    df: DataFrame,
    spans_df: DataFrame,
    key: str,
    output_col: str,
    max_broadcast_values: int = MAX_BROADCAST_VALUES,
) -> DataFrame:
    """Like ``rank_descending`` without ``position``, using the ``compute_tie_spans`` output for a heavily tied column.

    Avoids shuffling ``df`` if there are few enough distinct values to broadcast.
    """
    value_col, *span_cols = spans_df.columns
    if spans_df.count() > max_broadcast_values:
        return rank_descending(df, value_col, key, output_col).withColumn(
            output_col, col(output_col).dropFields("position")
        )
    lookup_df = broadcast(
        spans_df.select(value_col, struct(*span_cols).alias(output_col))
    )
    return df.join(lookup_df, value_col, "left").select(*df.columns, output_col)


def with_running_totals(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, sum_cols: Sequence[str]
) -> DataFrame:
    """Add ``<name>_through`` and ``<name>_total`` for each column in ``sum_cols``, which must be non-null.

    ``<name>_through`` is the group's running total including the current row; ``<name>_total`` is the group total.
    Pre-aggregate ``df`` so that ``order_by`` is unique within each group.
    """
    partitioned_df = checkpoint(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    partition_cols = [*group_cols, "_range"]

    # Prepend an offset row to each (group, range), holding the sum of the preceding ranges and the group totals.
    group_window = Window.partitionBy(*group_cols)
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        partitioned_df.groupBy(partition_cols)
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
        .select(
            *partition_cols,
            *(F.sum(name).over(preceding_window).alias(name) for name in sum_cols),
            *(
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in sum_cols
            ),
            lit(True).alias("_opening"),
        )
    )
    combined_df = partitioned_df.unionByName(offsets_df, allowMissingColumns=True)
    running_window = (
        Window.partitionBy(partition_cols)
        .orderBy(desc("_opening"), *order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        _partition_by_range_id(
            combined_df, (partitioned_df.agg(F.max("_range")).first()[0] or 0) + 1
        )
        .select(
            *df.columns,
            *(
                F.sum(name).over(running_window).alias(f"{name}_through")
                for name in sum_cols
            ),
            *(
                first(f"{name}_total").over(running_window).alias(f"{name}_total")
                for name in sum_cols
            ),
            "_opening",
        )
        .filter(isnull("_opening"))
        .drop("_opening")
    )

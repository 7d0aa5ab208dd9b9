"""Column and table profiles for tables of any schema."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    map_from_arrays,
    row_number,
    when,
    zeroifnull,
)
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    FloatType,
    IntegralType,
    StructField,
    TimestampType,
)

from keepline.functions.ratios import clamp, rounded_percent
from keepline.functions.sql_text import quote_name, sql_cast_string
from keepline.operators.frames import create_literal_df, melt, union_labelled
from keepline.operators.joins import filter_by_keys
from keepline.sources.workspace import checkpoint

# 2^14 registers per HyperLogLog sketch give a standard error of about 0.8%.
SKETCH_PRECISION = 14

_VALUE_COLUMN_TYPES = {"whole": "long", "real": "double", "text": "string"}


def build_column_catalog(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per column with ``table_name``, ``column_name``, 1-based ``column_no`` and ``data_type``."""
    spark = next(iter(tables.values())).sparkSession
    columns = [
        (table, name, column_no, data_type)
        for table, frame in tables.items()
        for column_no, (name, data_type) in enumerate(frame.dtypes, start=1)
    ]
    return create_literal_df(
        spark,
        columns,
        "table_name string, column_name string, column_no int, data_type string",
    )


def _get_value_column(field: StructField) -> tuple[str, str]:
    """Return the value column that can store ``field`` losslessly and the SQL expression that populates it."""
    name = quote_name(field.name)
    match field.dataType:
        case IntegralType() | BooleanType():
            return "whole", name
        case DateType():
            return "whole", f"unix_date({name})"
        case TimestampType():
            return "whole", f"unix_micros({name})"
        case DoubleType() | FloatType():
            return "real", name
        case _:
            return "text", name


def _unpivot_cells(frame: DataFrame) -> DataFrame:
    """Unpivot to one row per cell, with ``column_no`` and typed value columns to avoid casting numbers to strings."""
    stack_args = []
    for column_no, field in enumerate(frame.schema, start=1):
        target_col, expr = _get_value_column(field)
        stack_args.append(str(column_no))
        stack_args += [
            f"cast({expr if name == target_col else 'null'} as {dtype})"
            for name, dtype in _VALUE_COLUMN_TYPES.items()
        ]
    return frame.selectExpr(
        f"stack({len(frame.columns)}, {', '.join(stack_args)}) as (column_no, {', '.join(_VALUE_COLUMN_TYPES)})"
    )


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null and exact distinct counts for every column, with one scan per table.

    Values are partially aggregated before the shuffle, so a frequent value costs only one row per task.
    """
    group_cols = ["table_name", "column_no"]
    cells_df = union_labelled(
        {name: _unpivot_cells(frame) for name, frame in tables.items()}, "table_name"
    )
    is_missing = col("whole").isNull() & col("real").isNull() & col("text").isNull()
    counts_df = (
        cells_df.groupBy(*group_cols, *_VALUE_COLUMN_TYPES)
        .count()
        .groupBy(*group_cols)
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(is_missing, col("count"))).alias("missing_count"),
            count_if(~is_missing).alias("unique_non_null"),
        )
    )
    return (
        build_column_catalog(tables)
        .join(counts_df, group_cols, "left")
        .select(
            "table_name",
            "column_name",
            "data_type",
            "row_count",
            "missing_count",
            rounded_percent("missing_count", "row_count").alias("missing_pct"),
            "unique_non_null",
        )
        .fillna(0)
    )


def missingness(frame: DataFrame) -> DataFrame:
    """Compute ``row_count``, ``missing_count`` and ``missing_pct`` per ``column_name`` in a single aggregation."""
    counts_sql = ", ".join(f"count({quote_name(name)})" for name in frame.columns)
    totals_df = frame.selectExpr(
        "count(*) as row_count", f"array({counts_sql}) as filled"
    )
    per_column = explode(map_from_arrays(lit(frame.columns), "filled")).alias(
        "column_name", "filled"
    )
    missing_count = col("row_count") - col("filled")
    return totals_df.select("row_count", per_column).select(
        "column_name",
        "row_count",
        missing_count.alias("missing_count"),
        zeroifnull(rounded_percent(missing_count, "row_count")).alias("missing_pct"),
    )


def estimate_cardinality(frame: DataFrame) -> DataFrame:
    """Return the exact ``non_null_count`` and the HyperLogLog estimate ``approx_unique`` per ``column_name``.

    Each task shuffles only one fixed-size sketch per column.
    """
    names = [quote_name(name) for name in frame.columns]
    hashed_df = frame.selectExpr(
        *(f"nvl2({name}, xxhash64({name}), null) as {name}" for name in names)
    )
    agg_exprs = [
        f"struct(count({name}) as filled, hll_sketch_estimate(hll_sketch_agg({name}, {SKETCH_PRECISION})) as estimate)"
        for name in names
    ]
    totals_df = hashed_df.selectExpr(f"array({', '.join(agg_exprs)}) as measures")
    per_column = explode(map_from_arrays(lit(frame.columns), "measures")).alias(
        "column_name", "measure"
    )
    non_null_count = col("measure.filled")
    return totals_df.select(per_column).select(
        "column_name",
        non_null_count.alias("non_null_count"),
        clamp(col("measure.estimate"), lit(1), non_null_count).alias("approx_unique"),
    )


def row_fingerprint(frame: DataFrame) -> Column:
    """Return a hash of all columns. Duplicate rows share a hash, but distinct rows may also collide."""
    return F.expr(f"xxhash64({', '.join(map(quote_name, frame.columns))})")


def count_duplicate_rows(frame: DataFrame) -> int:
    """Return the row count minus the distinct row count, treating nulls as equal."""
    fingerprints_df = frame.groupBy(row_fingerprint(frame).alias("_fingerprint")).agg(
        count("*").alias("_copies")
    )
    return _count_confirmed_duplicates(frame, fingerprints_df)


def _count_confirmed_duplicates(frame: DataFrame, fingerprints_df: DataFrame) -> int:
    """Count exact duplicates. Only rows with a repeated fingerprint are shuffled and compared on all columns."""
    duplicate_hashes_df = checkpoint(
        fingerprints_df.filter(col("_copies") > 1).select("_fingerprint")
    )
    candidates_df = filter_by_keys(
        frame.withColumn("_fingerprint", row_fingerprint(frame)), duplicate_hashes_df
    )
    counts_df = candidates_df.groupBy(*map(quote_name, frame.columns)).agg(
        count("*").alias("_copies")
    )
    return counts_df.agg(F.sum(col("_copies") - 1)).first()[0] or 0


def table_profile(frame: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return a one-row summary with counts of rows, duplicate rows, keys and missing cells.

    Rows are partially aggregated by key and fingerprint before the shuffle, so even a heavily duplicated row is
    cheap to process.
    """
    columns = [quote_name(name) for name in frame.columns]
    has_key = F.expr(" and ".join(f"{quote_name(name)} is not null" for name in key))
    null_count = F.expr(" + ".join(f"int({name} is null)" for name in columns))
    grouped = frame.groupBy(*key, row_fingerprint(frame).alias("_fingerprint"))
    fingerprints_df = checkpoint(
        grouped.agg(count("*").alias("_copies"), F.sum(null_count).alias("_nulls"))
    )
    key_counts_df = fingerprints_df.groupBy(*key).agg(
        F.sum("_copies").alias("_rows"), F.sum("_nulls").alias("_nulls")
    )
    row_count = F.sum("_rows")
    missing_count = F.sum("_nulls")
    return key_counts_df.agg(
        row_count.alias("row_count"),
        lit(len(columns)).alias("column_count"),
        lit(_count_confirmed_duplicates(frame, fingerprints_df))
        .cast("long")
        .alias("duplicate_rows"),
        count_if(has_key).alias("distinct_keys"),
        F.sum(when(~has_key, col("_rows"))).alias("missing_keys"),
        F.sum(when(has_key, col("_rows") - 1)).alias("duplicate_keys"),
        missing_count.alias("missing_cells"),
        rounded_percent(missing_count, row_count * len(columns)).alias("missing_pct"),
    ).fillna(0)


def value_counts(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``row_count`` and ``share_pct`` per ``column_name`` and string ``category_value``, including nulls."""
    cast_exprs = {name: sql_cast_string(name) for name in columns}
    total_rows = frame.select(count("*")).scalar()
    return (
        melt(frame, cast_exprs, "column_name", "category_value")
        .groupBy("column_name", "category_value")
        .agg(count("*").alias("row_count"))
        .withColumn("share_pct", rounded_percent("row_count", total_rows))
    )


def most_frequent_values(frame: DataFrame, columns: Sequence[str], n: int) -> DataFrame:
    """Return the ``value_counts`` of each column's ``n`` most frequent values, with a ``value_rank``.

    Spark also applies the rank limit before the window's shuffle, so each task emits at most ``n`` values per
    column.
    """
    rank_window = Window.partitionBy("column_name").orderBy(
        desc("row_count"), asc_nulls_last("category_value")
    )
    ranked_df = value_counts(frame, columns).withColumn(
        "value_rank", row_number().over(rank_window)
    )
    return ranked_df.filter(col("value_rank") <= n)

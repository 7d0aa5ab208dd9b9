"""Helpers for creating, unioning, reshaping and size-checking DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, octet_length, struct, to_json
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

from keepline.errors import ensure
from keepline.functions.sql_text import quote_name
from keepline.sources.workspace import checkpoint

BROADCAST_LIMIT_BYTES = 32 * 2**20


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame from literal rows, using Arrow to keep Python workers out of the plan."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.fieldNames(), row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def union_labelled(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union ``dfs``, prepending a ``label_col`` column with the name of each row's source DataFrame."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def columns_of(df: DataFrame, *types: type[DataType]) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, types)]


def melt(
    df: DataFrame,
    exprs: Mapping[str, str],
    name_col: str,
    value_col: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot to one row per input row and entry of ``exprs``, retaining the ``keep`` columns.

    ``name_col`` holds the entry's key and ``value_col`` the result of its SQL expression. All expressions must
    have the same primitive type, because unpivoting loses nulls inside structs.
    """
    # Pack the ID columns into a struct so their names cannot collide with the expression keys.
    id_exprs = [f"struct({', '.join(keep)}) as _kept"] if keep else []
    wide_df = df.selectExpr(
        *id_exprs, *(f"{sql} as {quote_name(key)}" for key, sql in exprs.items())
    )
    long_df = wide_df.unpivot(["_kept"] if keep else [], None, name_col, value_col)
    return long_df.select("_kept.*", name_col, value_col) if keep else long_df


def measure_size_bytes(df: DataFrame) -> int:
    """Return the total size in bytes of all rows serialized as JSON."""
    return df.select(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0


def broadcast_if_small(
    df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Checkpoint a lookup table and add a broadcast hint if its measured size is within ``limit_bytes``.

    Larger tables get no hint and fall back to a shuffle join. Use ``joins.join_lookup`` if the key may be skewed.
    """
    lookup_df = checkpoint(df)
    return (
        broadcast(lookup_df)
        if measure_size_bytes(lookup_df) <= limit_bytes
        else lookup_df
    )


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a DataFrame expected to be small; if it exceeds ``max_rows``, raise without fetching all of it."""
    rows = df.limit(max_rows + 1).collect()
    ensure(len(rows) <= max_rows, f"More than {max_rows:,} {description}")
    return rows

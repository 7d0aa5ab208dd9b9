"""Skew-tolerant joins against lookup tables of any size."""

import math
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    equal_null,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from keepline.errors import ensure
from keepline.operators.frames import (
    BROADCAST_LIMIT_BYTES,
    create_literal_df,
    measure_size_bytes,
)
from keepline.sources.workspace import checkpoint

# Join keys are counted per hash bucket, and buckets above the target split size are salted. If lookup rows are evenly
# distributed across buckets, replication grows the lookup table by at most the ratio of these two constants.
SPLITS_PER_PARTITION = 4
BUCKETS_PER_PARTITION = 64


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: Column | str,
    how: str = "inner",
    null_safe: bool = False,
    condition: Column | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` on ``keys`` and an optional ``condition``, salting skewed keys.

    The result has the columns of ``df`` followed by the non-key columns of ``lookup_df``. ``how`` is ``inner``,
    ``left``, ``semi`` or ``anti``, and null keys match only if ``null_safe`` is set.

    The keys of ``df`` are counted first to detect skew. Rows with a hot key are distributed across tasks by a hash of
    ``spread_by``, and the matching lookup rows are replicated to each. The salt is deterministic across task retries.
    """
    _validate_join_args(df, lookup_df, keys, how)
    return _join_on_keys(
        *_add_salt(df, lookup_df, keys, spread_by),
        [*keys, "_salt"],
        how,
        null_safe,
        condition,
    ).drop("_salt")


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: Column | str,
    how: str = "inner",
    null_safe: bool = False,
    condition: Column | None = None,
) -> DataFrame:
    """Broadcast join ``lookup_df`` if its measured size is within the limit; otherwise use ``salted_join``.

    ``lookup_df`` is read twice, so it should be a checkpoint or a stored table.
    """
    if measure_size_bytes(lookup_df) > BROADCAST_LIMIT_BYTES:
        return salted_join(df, lookup_df, keys, spread_by, how, null_safe, condition)
    _validate_join_args(df, lookup_df, keys, how)
    return _join_on_keys(df, broadcast(lookup_df), keys, how, null_safe, condition)


def filter_by_keys(df: DataFrame, keys: DataFrame, listed: bool = True) -> DataFrame:
    """Semi join ``df`` on all columns of ``keys``, or anti join if ``listed`` is false. Null keys never match.

    The salt comes from the input partition ID, so unlike a value-based salt it also distributes identical rows.
    This is retry-safe because a retried task rereads the same partition. As in ``join_lookup``, ``keys`` is read twice.
    """
    return join_lookup(
        df, keys, keys.columns, spark_partition_id(), "semi" if listed else "anti"
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the values of ``keys`` that occur in more than one row. Only the key columns are shuffled."""
    return (
        df.groupBy(*keys)
        .agg(count("*").alias("_rows"))
        .filter("_rows > 1")
        .select(*keys)
    )


def deduplicate_rows(df: DataFrame, key: str) -> DataFrame:
    """Drop duplicates like ``df.distinct()``, optimized for wide rows whose ``key`` rarely repeats.

    Rows with a unique key skip the shuffle, provided the duplicate keys are small enough to broadcast.
    """
    duplicate_keys_df = checkpoint(find_duplicate_keys(df, [key]))
    if measure_size_bytes(duplicate_keys_df) > BROADCAST_LIMIT_BYTES:
        return df.distinct()
    unique_df, candidates_df = (
        _join_on_keys(df, broadcast(duplicate_keys_df), [key], how, True, None)
        for how in ("anti", "semi")
    )
    return unique_df.unionByName(candidates_df.distinct())


def _validate_join_args(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> None:
    """Require a supported join type and matching key types.

    Other join types would emit replicated lookup rows, and equal keys of different types hash differently.
    """
    ensure(
        how in ("inner", "left", "semi", "anti"), f"A lookup cannot be joined as {how}"
    )
    ensure(
        df.select(*keys).dtypes == lookup_df.select(*keys).dtypes,
        "The keys of the two sides differ in their types",
    )


def _join_on_keys(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    null_safe: bool,
    condition: Column | None,
) -> DataFrame:
    aliases = {key: f"_lookup_{key}" for key in keys}
    equal = equal_null if null_safe else operator.eq
    key_conditions = [equal(col(key), col(alias)) for key, alias in aliases.items()]
    join_condition = reduce(
        operator.and_, key_conditions, lit(True) if condition is None else condition
    )
    return df.join(lookup_df.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def _add_salt(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], spread_by: Column | str
) -> tuple[DataFrame, DataFrame]:
    """Add ``_salt`` to both join sides. The data collected and broadcast is bounded by the shuffle partition count."""
    spark = df.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bucket = pmod(xxhash64(*keys), lit(BUCKETS_PER_PARTITION * num_partitions))
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    split_size = max(
        sum(bucket_sizes.values()) / (SPLITS_PER_PARTITION * num_partitions), 1
    )
    hot_buckets = [
        (bucket_id, math.ceil(size / split_size))
        for bucket_id, size in bucket_sizes.items()
        if size > split_size
    ]
    num_splits = coalesce("_pieces", lit(1))

    def with_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        splits_df = broadcast(
            create_literal_df(spark, hot_buckets, "_slot long, _pieces long")
        )
        return (
            side_df.join(splits_df, bucket == col("_slot"), "left")
            .withColumn("_salt", salt)
            .drop(*splits_df.columns)
        )

    all_salts = explode(sequence(lit(0), num_splits - 1))
    return with_salt(df, pmod(xxhash64(spread_by), num_splits)), with_salt(
        lookup_df, all_salts
    )

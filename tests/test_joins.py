"""Tests that broadcast and salted lookup joins match a plain join and that hot keys are spread across tasks."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, expr, least, lit, spark_partition_id

from keepline.errors import KeeplineError
from keepline.operators import joins
from keepline.operators.frames import create_literal_df
from keepline.operators.joins import join_lookup, find_duplicate_keys, filter_by_keys
from tests.support import get_query_plan

ROWS = [(i % 150, (None, "hot", "hot", f"k{i % 40}")[i % 4]) for i in range(400)]
LOOKUP = [
    ("hot", 10),
    ("hot", 100),
    ("hot", 100),
    (None, 50),
    ("k3", 20),
    ("k7", None),
    ("unused", 0),
]


@pytest.mark.parametrize("limit_bytes", [-1, 2**20], ids=["salted", "broadcast"])
@pytest.mark.parametrize(
    ("how", "null_safe"),
    [("inner", False), ("left", True), ("semi", True), ("anti", False)],
)
def test_matches_plain_join_with_nulls_duplicates_and_conditions(
    spark, many_partitions, monkeypatch, limit_bytes, how, null_safe
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", limit_bytes)
    df = create_literal_df(spark, ROWS, "id long, key string")
    lookup_df = create_literal_df(spark, LOOKUP, "key string, low int")
    range_condition = expr("id > low")
    key_condition = (
        df["key"].eqNullSafe(lookup_df["key"])
        if null_safe
        else df["key"] == lookup_df["key"]
    )
    expected_df = df.join(lookup_df, key_condition & range_condition, how).drop(
        lookup_df["key"]
    )
    joined_df = join_lookup(
        df, lookup_df, ["key"], "id", how, null_safe, range_condition
    )
    assert joined_df.columns == expected_df.columns and Counter(
        joined_df.collect()
    ) == Counter(expected_df.collect())
    assert ("_salt" in get_query_plan(joined_df)) == (limit_bytes < 0)


def test_skewed_key_is_spread_across_partitions(spark, large_lookups):
    df = spark.range(16_000).withColumn("key", least("id", lit(4000)))
    joined_df = join_lookup(df, spark.range(5000).toDF("key"), ["key"], "id")
    partition_sizes = Counter(
        partition_id
        for partition_id, _ in joined_df.select(spark_partition_id(), "id").collect()
    )
    assert (
        partition_sizes.total() == 16_000
        and len(partition_sizes) == 8
        and max(partition_sizes.values()) < 4000
    )


def test_duplicate_rows_are_spread_across_partitions(spark, large_lookups):
    df = spark.range(0, 16_000, numPartitions=40).selectExpr(
        "if(id % 4 = 0, nullif(id, 8), -1) as key"
    )
    duplicate_keys_df = find_duplicate_keys(df, ["key"])
    partition_sizes = Counter(
        partition_id
        for partition_id, _ in filter_by_keys(df, duplicate_keys_df)
        .select(spark_partition_id(), "key")
        .collect()
    )
    assert partition_sizes.total() == 12_000 and max(partition_sizes.values()) < 6000
    unique_key_counts = Counter(
        key for (key,) in filter_by_keys(df, duplicate_keys_df, listed=False).collect()
    )
    assert unique_key_counts == Counter([0, 4, None, *range(12, 16_000, 4)])


def test_handles_empty_input_or_lookup(spark, large_lookups):
    df = spark.range(5).withColumn("key", col("id"))
    assert join_lookup(df.limit(0), df.select("key"), ["key"], "id").count() == 0
    assert (
        join_lookup(df, df.select("key").limit(0), ["key"], "id", "left").count() == 5
    )


def test_rejects_joins_incompatible_with_salting(spark):
    with pytest.raises(KeeplineError, match="full"):
        join_lookup(spark.range(5), spark.range(5), ["id"], "id", "full")
    with pytest.raises(KeeplineError, match="types"):
        join_lookup(
            spark.range(5), spark.range(5).selectExpr("int(id) as id"), ["id"], "id"
        )

"""Deterministic splits and samples that depend only on keys and seed, never on row order or file layout."""

import operator
from bisect import bisect_left
from collections import Counter
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, shiftright, when, xxhash64

from keepline.errors import ensure
from keepline.operators.ordering import number_rows

TRAIN = "Train"
VALIDATION = "Validation"
TEST = "Test"
SPLIT_PERCENT = {TRAIN: 60, VALIDATION: 20, TEST: 20}

# Number of leading hash bits used to bucket keys for counting.
BUCKET_BITS = 10


def in_dataset(*names: str) -> Column:
    return col("dataset").isin(*names)


def _random_sort_key(key: str, seed: int, salt: str) -> Column:
    """Hash ``key`` into a pseudorandom sort key. Different salts give independent orderings."""
    return xxhash64(lit(salt), lit(seed), key)


def sample_keys(df: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    """Sample ``size`` rows without replacement from ``df``, which must have one row per ``key``."""
    return df.orderBy(_random_sort_key(key, seed, "sample"), key).limit(size)


def stratified_split(df: DataFrame, key: str, label: str, seed: int) -> DataFrame:
    """Add a ``dataset`` column that splits the keys of each class in the exact ``SPLIT_PERCENT`` proportions.

    Keys are counted per hash bucket, and only buckets containing a split boundary are sorted to find each
    split's first key. The wide rows are then assigned by comparing against those few boundary keys.
    """
    key_hash = _random_sort_key(key, seed, "split")
    bucket = shiftright("lot", 64 - BUCKET_BITS)
    keys_df = df.select(label, key_hash.alias("lot"), key).distinct()
    bucket_counts = keys_df.groupBy(label, bucket).count().collect()
    class_sizes = Counter()
    for label_value, _, count in bucket_counts:
        class_sizes[label_value] += count
    ensure(None not in class_sizes, f"{class_sizes.get(None)} rows have no {label}")

    boundaries = []
    class_offset = 0
    for label_value, size in sorted(class_sizes.items()):
        for dataset, start_percent in zip(
            SPLIT_PERCENT, accumulate(SPLIT_PERCENT.values(), initial=0)
        ):
            split_offset = (size * start_percent + 50) // 100
            if split_offset < size:
                boundaries.append(
                    (label_value, dataset, class_offset + split_offset + 1)
                )
        class_offset += size

    bucket_counts.sort()
    bucket_ends = list(accumulate(count for _, _, count in bucket_counts))
    boundary_buckets = {
        bisect_left(bucket_ends, position) for _, _, position in boundaries
    }
    skipped_counts = list(
        accumulate(
            0 if i in boundary_buckets else count
            for i, (_, _, count) in enumerate(bucket_counts)
        )
    )
    boundary_ranks = [
        position - skipped_counts[bisect_left(bucket_ends, position)]
        for _, _, position in boundaries
    ]
    bucket_filters = (
        (col(label) == bucket_counts[i][0]) & (bucket == bucket_counts[i][1])
        for i in sorted(boundary_buckets)
    )
    ranked_df = number_rows(
        keys_df.filter(reduce(operator.or_, bucket_filters, lit(False))),
        [label, "lot", key],
        "position",
    )

    boundary_rows = {
        row["position"]: row
        for row in ranked_df.filter(col("position").isin(boundary_ranks)).collect()
    }
    assignment = lit(TRAIN)
    for (label_value, dataset, _), rank in zip(boundaries, boundary_ranks):
        boundary = boundary_rows[rank]
        at_or_after_boundary = (key_hash > boundary["lot"]) | (
            (key_hash == boundary["lot"]) & (col(key) >= boundary[key])
        )
        assignment = when(
            (col(label) == label_value) & at_or_after_boundary, dataset
        ).otherwise(assignment)
    return df.withColumn("dataset", assignment)

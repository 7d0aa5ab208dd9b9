"""Tests for batched vectorization and tree scoring. All subscribers and their edge-case strings are synthetic."""

import threading
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import DataFrame, SparkSession

from keepline.concurrency import map_concurrently
from keepline.models.targets import Features
from keepline.operators.frames import create_literal_df

FEATURES = Features(("spend",), ("brand", "roams"))
COLUMNS = "subscriber_id string, dataset string, label int, spend double, brand string, roams boolean"


def examples(spark: SparkSession) -> DataFrame:
    brands = ["Öl", " Öl ", "b", "　", None, "c\x1f", "b"]
    flags = [True, False, None, False]
    rows = [
        (
            f"s{n}",
            "Train",
            int(n % 7 == 2 or n % 11 > 8),
            n % 11 - 6.0 if n % 13 else None,
            brands[n % 7],
            flags[n % 4],
        )
        for n in range(280)
    ]
    return create_literal_df(
        spark, [*rows, ("new", "Test", 0, 0.0, "never seen", None)], COLUMNS
    )


def test_ten_fits_can_run_concurrently(spark):
    barrier = threading.Barrier(10, timeout=30)
    assert sorted(
        map_concurrently(spark, lambda _: barrier.wait(), range(10), at_once=10)
    ) == list(range(10))

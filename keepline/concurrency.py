"""Submit independent Spark actions concurrently so that small jobs do not leave executors idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_ACTIONS = 8


def run_concurrently(
    spark: SparkSession,
    *actions: Callable[[], Any],
    at_once: int = MAX_CONCURRENT_ACTIONS,
) -> list[Any]:
    """Run ``actions`` concurrently, under the caller's job group, and return their results in order."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def map_concurrently[T, R](
    spark: SparkSession,
    action: Callable[[T], R],
    items: Iterable[T],
    at_once: int = MAX_CONCURRENT_ACTIONS,
) -> list[R]:
    """Run ``action`` on all ``items`` concurrently and return the results in order."""
    return run_concurrently(
        spark, *(partial(action, item) for item in items), at_once=at_once
    )

"""Seeded sampling that matches MLlib's boosted trees, so a seed yields the same samples as in ``GBTClassifier``.

PySpark has no wrappers for finding split thresholds or sampling features, so those call the JVM directly.
"""

import json
import math
from collections.abc import Callable, Iterator
from itertools import batched, repeat
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from keepline.functions.sql_text import sql_double
from keepline.settings import SEED


def compute_split_thresholds(train_df: DataFrame) -> list[np.ndarray]:
    """Return ascending split thresholds for each slot of ``features``: up to 31 quantiles weighted by ``weight``."""
    spark = train_df.sparkSession
    estimator = (
        spark._jvm.org.apache.spark.ml.classification.GBTClassifier().setWeightCol(
            "weight"
        )
    )
    instances = _get_scala_object(spark, "ml.util.DatasetUtils").extractInstances(
        estimator, train_df._jdf, spark._jvm.scala.Option.empty()
    )
    strategy = _get_scala_object(
        spark, "mllib.tree.configuration.Strategy"
    ).defaultStrategy("Regression")
    metadata = _get_scala_object(
        spark, "ml.tree.impl.DecisionTreeMetadata"
    ).buildMetadata(instances, strategy)
    splits = _get_scala_object(spark, "ml.tree.impl.RandomForest").findSplits(
        instances, metadata, SEED
    )
    return [
        np.array([split.threshold() for split in slot_splits]) for slot_splits in splits
    ]


def build_row_sampling_masks(
    num_trees: int, fraction: float, trees_per_column: int
) -> dict[str, str]:
    """Map column names to SQL for bitmasks with one bit per tree, set if the row is sampled for that tree.

    The result is empty when every tree uses all rows.
    """
    tree_indices = range(num_trees if fraction < 1 else 0)
    bit_exprs = (
        f"if(rand({SEED + i + 1}) < {sql_double(fraction)}, {1 << i % trees_per_column}, 0)"
        for i in tree_indices
    )
    return {
        f"drawn_{i}": " | ".join(chunk)
        for i, chunk in enumerate(batched(bit_exprs, trees_per_column))
    }


def build_feature_sampler(
    spark: SparkSession, num_slots: int, fraction: float
) -> Callable[[int], Iterator[np.ndarray]]:
    """Return a function that takes a tree index and yields the candidate split slots for each successive node."""
    sample_size = math.ceil(fraction * num_slots)
    if sample_size == num_slots:
        return lambda _: repeat(np.arange(num_slots))
    jvm = spark._jvm
    sample = _get_scala_object(
        spark, "util.random.SamplingUtils"
    ).reservoirSampleAndCount
    java_random = jvm.java.util.Random
    to_string = jvm.java.util.Arrays.toString
    int_tag = jvm.scala.reflect.ClassTag.Int()
    all_slots = jvm.PythonUtils.toSeq(list(range(num_slots)))

    def sample_features(tree_index: int) -> Iterator[np.ndarray]:
        rng = java_random(SEED + tree_index)
        while True:
            yield np.array(
                json.loads(
                    to_string(
                        sample(
                            all_slots.iterator(), sample_size, rng.nextLong(), int_tag
                        )._1()
                    )
                )
            )

    return sample_features


def _get_scala_object(spark: SparkSession, name: str) -> Any:
    return getattr(getattr(spark._jvm, f"org.apache.spark.{name}$"), "MODULE$")

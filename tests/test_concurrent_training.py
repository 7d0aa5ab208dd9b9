"""Tests for concurrent model training. All rows are synthetic."""

import numpy as np
from pyspark.sql.functions import lit

from keepline.concurrency import map_concurrently
from keepline.models import blocks
from keepline.models.boosting import TreeSettings, grow_trees
from tests.test_tree_growth import make_labelled_vectors


def test_concurrent_fits_are_identical_across_partitionings_and_unpersist_rdds(
    spark, monkeypatch
):
    monkeypatch.setattr(blocks, "STEPS_PER_CHECKPOINT", 1)
    train_df = make_labelled_vectors(spark, 900, 7).withColumn("weight", lit(1.0))
    initial_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())

    def fit_tree_values(df) -> np.ndarray:
        return np.concatenate(
            [
                tree.values
                for tree in grow_trees(df, (1.0, 1.0), TreeSettings(14, 2, 0.1))
            ]
        )

    np.testing.assert_array_equal(
        *map_concurrently(spark, fit_tree_values, [train_df, train_df.repartition(2)])
    )
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= initial_rdd_ids

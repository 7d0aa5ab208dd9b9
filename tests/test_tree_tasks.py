"""Test the number of Spark tasks per tree level. All data is synthetic."""

import numpy as np
from pyspark.sql.functions import lit

from keepline.models import boosting
from tests.test_tree_growth import make_labelled_vectors


def test_task_count_scales_with_row_count_without_changing_trees(spark, monkeypatch):
    train = make_labelled_vectors(spark, 900, 7).withColumn("weight", lit(1.0))
    original_summed = boosting._summed
    task_counts = []

    def record_task_count(blocks, *args):
        task_counts.append(blocks.getNumPartitions())
        return original_summed(blocks, *args)

    def fit_tree_values() -> np.ndarray:
        task_counts.clear()
        trees = boosting.grow_trees(
            train, (1.0, 1.0), boosting.TreeSettings(6, 2, 0.1, row_share=0.8)
        )
        return np.concatenate([tree.values for tree in trees])

    monkeypatch.setattr(boosting, "_summed", record_task_count)
    expected = fit_tree_values()
    assert set(task_counts) == {1}
    monkeypatch.setattr(boosting, "ROWS_WORTH_A_TASK", 300)
    np.testing.assert_array_equal(fit_tree_values(), expected)
    assert set(task_counts) == {min(3, spark.sparkContext.defaultParallelism)}

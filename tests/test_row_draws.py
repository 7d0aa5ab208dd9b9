"""Tests for the data sent to executors during per-tree row subsampling. All rows are synthetic."""

from contextlib import closing
from itertools import islice

from pyspark.sql.functions import lit

from keepline.models import blocks, boosting
from keepline.settings import SEED
from tests.test_tree_growth import make_labelled_vectors


def test_subsamples_per_tree_with_block_width_independent_of_tree_count(
    spark, monkeypatch
):
    train_df = make_labelled_vectors(spark, 900, 7).withColumn("weight", lit(1.0))
    original_summed = boosting._summed
    block_widths = set()
    initial_cached_ids = set(spark.sparkContext._jsc.getPersistentRDDs())

    def record_block_widths(rdd, *args):
        block_widths.update(rdd.map(lambda block: len(block[0])).collect())
        return original_summed(rdd, *args)

    def get_root_row_counts(num_trees: int) -> list[int]:
        with closing(
            boosting.grow_trees(
                train_df, (1.0, 1.0), boosting.TreeSettings(num_trees, 1, 0.1, 0.8)
            )
        ) as trees:
            return [tree.train_rows[0] for tree in islice(trees, 35)]

    monkeypatch.setattr(boosting, "_summed", record_block_widths)
    monkeypatch.setattr(blocks, "STEPS_PER_CHECKPOINT", 1)
    sample_flags_df = train_df.selectExpr(
        *(f"int(rand({SEED + tree + 1}) < 0.8D) as tree_{tree}" for tree in range(35))
    )
    sample_sizes = list(sample_flags_df.groupBy().sum().first())
    assert (get_root_row_counts(2), get_root_row_counts(400)) == (
        sample_sizes[:2],
        sample_sizes,
    )
    assert len(block_widths) == 1
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= initial_cached_ids

"""Early stopping of boosted trees on the exact validation ROC-AUC.

Trees are evaluated in batches, and no more are requested once the stopping criterion is met. Each tree's margins are
shuffled as sorted, range-partitioned arrays, so no single task has to hold all of them.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable, Iterator, Sequence
from contextlib import closing
from functools import partial
from itertools import batched, islice, tee

import numpy as np
from pyspark import RDD, cloudpickle
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame

from keepline.models.blocks import Block, CachedBlocks, by_slot, find_leaf_indices
from keepline.models.boosted_trees import Tree, load_first_trees, read_trees
from keepline.sources.workspace import Scratch

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_BLOCK_TREES = 25
MARGINS_PER_TASK = 2_000_000
SAMPLED_ROWS_PER_RANGE = 100

# Distinct margins in ascending order, and the row count for each.
type Run = tuple[np.ndarray, np.ndarray]


def select_trees_with_early_stopping(
    trees: Iterable[Tree], validation: DataFrame, patience: int
) -> list[Tree]:
    """Return the trees up to the best iteration, stopping after ``patience`` trees without a ROC-AUC improvement."""
    eval_trees, buffered_trees = tee(trees)
    with closing(
        iter_staged_auc(eval_trees, validation, min(patience, MAX_BLOCK_TREES))
    ) as scores:
        return list(islice(buffered_trees, find_best_tree_count(scores, patience)))


def apply_early_stopping(
    model: GBTClassificationModel, validation: DataFrame, patience: int
) -> GBTClassificationModel:
    """Return a copy of a fitted model truncated to the trees chosen by ``select_trees_with_early_stopping``."""
    spark = validation.sparkSession
    with Scratch(spark, "all-trees") as scratch:
        model.write().session(spark).save(model_dir := scratch.path())
        selected_trees = select_trees_with_early_stopping(
            read_trees(spark, model, model_dir), validation, patience
        )
        return load_first_trees(spark, model_dir, len(selected_trees))


def find_best_tree_count(scores: Iterable[float | None], patience: int) -> int:
    """Return the best tree count, consuming ``scores`` only until ``patience`` consecutive trees fail to improve."""
    best_num_trees, best_score = 1, 0.0
    for num_trees, score in enumerate(scores, start=1):
        if score is not None and score > best_score:
            best_num_trees, best_score = num_trees, score
        if num_trees - best_num_trees >= patience:
            break
    return best_num_trees


def iter_staged_auc(
    trees: Iterable[Tree], validation: DataFrame, block_trees: int
) -> Iterator[float | None]:
    """Yield the ROC-AUC after each tree, or None unless both classes are present.

    Trees are evaluated lazily in batches of ``block_trees``.
    """
    with CachedBlocks(validation.select("label", "features"), by_slot) as blocks:
        num_rows = blocks.rdd.map(lambda block: len(block[2])).sum()
        for tree_batch in batched(trees, block_trees):
            tables = [
                (tree.slots, tree.thresholds, tree.children, tree.values)
                for tree in tree_batch
            ]
            yield from (
                _compute_aucs(blocks.rdd, num_rows, tables)
                if num_rows
                else [None] * len(tables)
            )
            blocks.advance(partial(_update_block_margins, tables))


def _compute_aucs(
    blocks: RDD, num_rows: int, tables: Sequence[tuple]
) -> Iterator[float | None]:
    """Yield the exact ROC-AUC after each additional tree. Sampling only determines the range partition bounds."""
    num_ranges = math.ceil(num_rows / MARGINS_PER_TASK)
    stride = math.ceil(num_rows / (num_ranges * SAMPLED_ROWS_PER_RANGE))
    sample = np.concatenate(
        blocks.map(partial(_sample_margins, tables, stride)).collect(), axis=1
    )
    bounds = np.sort(sample)[
        :, np.arange(1, num_ranges) * sample.shape[1] // num_ranges
    ]

    num_partitions = math.ceil(num_rows * len(tables) / MARGINS_PER_TASK)
    counts_rdd = (
        blocks.flatMap(partial(_iter_margin_runs, tables, bounds))
        .groupByKey(num_partitions, int)
        .mapValues(_count_concordant_pairs)
    )
    counts = counts_rdd.collectAsMap()
    counts_rdd.cleanShuffleDependencies()
    for keys in batched(sorted(counts), num_ranges):
        total_negatives = total_positives = total_concordant_x2 = 0
        for num_negatives, num_positives, concordant_x2 in map(counts.get, keys):
            total_concordant_x2 += concordant_x2 + 2 * num_positives * total_negatives
            total_negatives = total_negatives + num_negatives
            total_positives = total_positives + num_positives
        yield (
            total_concordant_x2 / (2 * total_positives * total_negatives)
            if total_positives and total_negatives
            else None
        )


def _predict_tree(table: tuple, features: np.ndarray) -> np.ndarray:
    feature_indices, thresholds, children, values = table
    return values.take(
        find_leaf_indices(
            children.tolist(),
            lambda node: features[feature_indices[node]] > thresholds[node],
        )
    )


def _update_block_margins(tables: Sequence[tuple], block: Block) -> Block:
    features, num_negatives, margins = block
    return (
        features,
        num_negatives,
        sum((_predict_tree(table, features) for table in tables), margins),
    )


def _iter_staged_margins(
    tables: Sequence[tuple], features: np.ndarray, margins: np.ndarray
) -> Iterator[np.ndarray]:
    for table in tables:
        margins = margins + _predict_tree(table, features)
        yield margins


def _sample_margins(tables: Sequence[tuple], stride: int, block: Block) -> np.ndarray:
    features, _, margins = block
    return np.array(
        list(_iter_staged_margins(tables, features[:, ::stride], margins[::stride]))
    )


def _iter_margin_runs(
    tables: Sequence[tuple], bounds: np.ndarray, block: Block
) -> Iterator[tuple[int, tuple[Run, Run]]]:
    """Yield the margin runs of the block's negative and positive rows, keyed sequentially by tree and then range."""
    features, num_negatives, base_margins = block
    for tree_idx, (margins, tree_bounds) in enumerate(
        zip(_iter_staged_margins(tables, features, base_margins), bounds)
    ):
        runs = zip(
            _partition_margins(margins[:num_negatives], tree_bounds),
            _partition_margins(margins[num_negatives:], tree_bounds),
        )
        yield from enumerate(runs, start=tree_idx * (len(tree_bounds) + 1))


def _partition_margins(margins: np.ndarray, bounds: np.ndarray) -> Iterator[Run]:
    unique_margins, counts = np.unique(margins, return_counts=True)
    offsets = unique_margins.searchsorted(bounds)
    return zip(
        np.split(unique_margins, offsets),
        np.split(counts.astype(np.min_scalar_type(counts.max(initial=0))), offsets),
    )


def _count_concordant_pairs(runs: Iterable[tuple[Run, Run]]) -> tuple[int, int, int]:
    """Return a range's negative count, positive count and twice its concordant pair count.

    A pair is concordant if the positive row has the higher margin. A tie counts as half a pair.
    """
    negative_runs, positive_runs = zip(*runs)
    positive_margins, positive_counts = map(np.concatenate, zip(*positive_runs))
    order = positive_margins.argsort(kind="stable")
    sorted_margins = positive_margins[order]
    suffix_sums = np.append(
        positive_counts[order[::-1]].cumsum(dtype=np.int64)[::-1], 0
    )
    num_negatives = concordant_x2 = 0
    for margins, counts in negative_runs:
        pairs_x2 = (
            suffix_sums[sorted_margins.searchsorted(margins)]
            + suffix_sums[sorted_margins.searchsorted(margins, "right")]
        )
        num_negatives = num_negatives + int(counts.sum())
        concordant_x2 = concordant_x2 + int(pairs_x2 @ counts)
    return num_negatives, int(suffix_sums[0]), concordant_x2

"""Gradient-boosted trees for log loss, grown one at a time from histograms aggregated over all training rows.

The model matches MLlib's ``GBTClassifier``: a regression tree fitted to the labels, followed by trees fitted to the
residuals with shrinkage. Each tree level is one Spark job over cached, binned rows. Only the smaller child of each
split is aggregated; its sibling is derived by histogram subtraction. Sums are exact, so the trees do not depend on
partitioning, and ties in gain go to the first split.
"""

import math
import operator
from collections.abc import Callable, Generator, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
from pyspark import RDD
from pyspark.sql import DataFrame

from keepline.models import histograms
from keepline.models.blocks import CachedBlocks
from keepline.models.boosted_trees import Tree
from keepline.models.histograms import DRAWS_PER_WORD, BinnedTree, Path, Test
from keepline.models.seeded_draws import (
    build_row_sampling_masks,
    build_feature_sampler,
    compute_split_thresholds,
)

# Caching updated margins copies the blocks, so tasks apply up to this many recent trees on the fly.
MAX_PENDING_TREES = 4
# Launching a task costs about as much as aggregating this many rows, and takes a core from concurrent fits.
ROWS_WORTH_A_TASK = 200_000
MAX_ROWS_PER_TASK = 4_000_000
# Above this many tasks, use treeReduce to merge histograms on the executors first.
MAX_DIRECT_TASKS = 64

# Gains and variances below these tolerances are treated as rounding error.
_MIN_GAIN = 1e-18
_MIN_VARIANCE = 1e-7


@dataclass(frozen=True)
class TreeSettings:
    """Boosting hyperparameters. Leaf values are not regularized; instead, ``min_leaf_share`` prevents small leaves by
    requiring a minimum fraction of the total training weight.
    """

    trees: int
    depth: int
    learning_rate: float
    row_share: float = 1.0
    feature_share: float = 1.0
    min_leaf_rows: int = 1
    min_leaf_share: float = 0.0


def grow_trees(
    train: DataFrame, class_weights: tuple[float, float], settings: TreeSettings
) -> Iterator[Tree]:
    """Lazily train and yield each tree. Close the iterator to release its cache early.

    ``train`` must have ``label``, ``features`` and a ``weight`` that matches ``class_weights``, given as (positive,
    negative). Row sampling depends on row position, so ``train`` should be checkpointed.
    """
    spark = train.sparkSession
    thresholds = compute_split_thresholds(train)
    num_positives, num_negatives = train.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    ).first()
    total_weight = math.sumprod((num_positives, num_negatives), class_weights)
    grower = _TreeGrower(thresholds, class_weights, total_weight, settings)
    sample_features = build_feature_sampler(
        spark, len(thresholds), settings.feature_share
    )
    # Residuals are bounded by 4, so any sum of multiples of this step is exact in a double's 53-bit significand.
    quantization_step = 2.0 ** (math.ceil(math.log2(4 * total_weight)) - 52)

    sampling_masks = build_row_sampling_masks(
        settings.trees, settings.row_share, DRAWS_PER_WORD
    )
    df = train.selectExpr(
        "label",
        "features",
        *(f"{expr} as {name}" for name, expr in sampling_masks.items()),
    )
    parallelism = min(
        math.ceil((num_positives + num_negatives) / ROWS_WORTH_A_TASK),
        spark.sparkContext.defaultParallelism,
    )
    num_partitions = max(
        parallelism, math.ceil((num_positives + num_negatives) / MAX_ROWS_PER_TASK)
    )

    def fit_trees(
        blocks: CachedBlocks, tree_ids: Sequence[int]
    ) -> Generator[Tree, None, list[BinnedTree]]:
        binned_trees, num_applied = [], 0
        for tree_id in tree_ids:
            if len(binned_trees) - num_applied == MAX_PENDING_TREES:
                blocks.advance(
                    partial(histograms.with_trees, binned_trees[num_applied:], 0)
                )
                num_applied = len(binned_trees)
            pending = binned_trees[num_applied:] if tree_id else None
            histogram_fn = partial(
                histograms.node_totals,
                grower.layout,
                pending,
                class_weights,
                quantization_step,
            )
            root = (
                ((histograms.build_sampling_test(tree_id), True),)
                if sampling_masks
                else ()
            )
            shrinkage = settings.learning_rate if tree_id else 1.0
            tree, binned_tree = grower.grow(
                partial(_summed, blocks.rdd, histogram_fn),
                root,
                sample_features(tree_id),
                shrinkage,
            )
            binned_trees.append(binned_tree)
            yield tree
        return binned_trees

    with CachedBlocks(
        df,
        partial(histograms.binned, grower.layout, thresholds, list(sampling_masks)),
        num_partitions,
    ) as full_blocks:
        if not sampling_masks:
            yield from fit_trees(full_blocks, range(settings.trees))
            return
        # Sending blocks to the workers costs more than aggregating them, so omit the sampling masks of later trees.
        for tree_ids in batched(range(settings.trees), DRAWS_PER_WORD):
            with full_blocks.fork(
                partial(histograms.with_next_draws, grower.layout)
            ) as projected_blocks:
                binned_trees = yield from fit_trees(projected_blocks, tree_ids)
            full_blocks.advance(partial(histograms.with_trees, binned_trees, 1))


def _summed(
    blocks: RDD, count: Callable[..., np.ndarray], paths: Sequence[Path]
) -> np.ndarray:
    partials = blocks.map(partial(count, paths))
    return (
        partials.reduce
        if blocks.getNumPartitions() <= MAX_DIRECT_TASKS
        else partials.treeReduce
    )(operator.add)


@dataclass
class _TreeNode:
    """A node in the tree being grown.

    ``totals`` holds its negative count, positive count and weighted residual sum; ``histogram`` holds the same per bin.
    """

    path: Path
    totals: np.ndarray
    histogram: np.ndarray | None = None
    slot: int = -1
    threshold: float = 0.0
    gain: float = -1.0
    test: Test | None = None
    children: tuple[int, int] = (-1, -1)


class _TreeGrower:
    """Selects a tree's splits from aggregated histograms, whose size is independent of the row count."""

    def __init__(
        self,
        thresholds: list[np.ndarray],
        class_weights: tuple[float, float],
        weight: float,
        settings: TreeSettings,
    ):
        self.layout = histograms.build_layout(thresholds)
        self._thresholds = thresholds
        self._class_weights = class_weights
        self._min_weight = settings.min_leaf_share * weight
        self._settings = settings

        # Map each feature to its bit field in the packed words, and each histogram entry to its feature and bin.
        self._fields, entries = {}, []
        for word_idx, fields in enumerate(self.layout):
            shift = 0
            for feature, width in fields:
                self._fields[feature] = word_idx, (2**width - 1) << shift, shift
                entries += [(feature, bin_idx) for bin_idx in range(2**width)]
                shift += width
        self._slots, self._bins = np.array(entries).T

    def grow(
        self,
        count: Callable[[list[Path]], np.ndarray],
        root: Path,
        feature_subsets: Iterator[np.ndarray],
        shrinkage: float,
    ) -> tuple[Tree, BinnedTree]:
        (histogram,) = count([root])
        nodes = [
            _TreeNode(
                root, histogram[:, :-1][:, self._slots == 0].sum(axis=1), histogram
            )
        ]
        frontier = nodes.copy()
        for remaining_depth in reversed(range(self._settings.depth)):
            splits = []
            for node, feature_indices in zip(frontier, feature_subsets):
                if children := self._split(node, feature_indices):
                    node.children = len(nodes), len(nodes) + 1
                    nodes += children
                    splits.append((node, children))
            if not remaining_depth or not splits:
                break
            siblings_by_size = [
                sorted(children, key=lambda child: child.totals[:2].sum())
                for _, children in splits
            ]
            child_histograms = count([smaller.path for smaller, _ in siblings_by_size])
            for (parent, _), (smaller, larger), histogram in zip(
                splits, siblings_by_size, child_histograms
            ):
                smaller.histogram, larger.histogram = (
                    histogram,
                    parent.histogram - histogram,
                )
            # Nodes sample their features in reverse creation order, and pure nodes do not consume a sample.
            frontier = [
                child
                for _, children in splits
                for child in children
                if not self._is_pure(child)
            ][::-1]

        node_records = [
            (node.slot, node.threshold, node.children, node.gain, node.totals)
            for node in nodes
        ]
        feature_indices, thresholds, children, gains, totals = map(
            np.array, zip(*node_records)
        )
        values = shrinkage * self._mean(totals.T)
        row_counts = totals[:, :2].sum(axis=1).astype(np.int64)
        tree = Tree(
            feature_indices,
            thresholds,
            children,
            values,
            self._weight(totals.T),
            row_counts,
            gains,
        )
        return tree, (children.tolist(), [node.test for node in nodes], values)

    def _split(self, node: _TreeNode, feature_indices: np.ndarray) -> list[_TreeNode]:
        """Split ``node`` on one of ``feature_indices`` to maximize variance reduction; return its children, if any."""
        bin_totals = np.zeros((3, len(self._thresholds), self._bins.max() + 1))
        bin_totals[:, self._slots, self._bins] = node.histogram[:, :-1]
        left = bin_totals.take(feature_indices, axis=1).cumsum(axis=2)
        right = node.totals[:, None, None] - left
        left_weight = self._weight(left)
        right_weight = self._weight(right)
        has_min_rows = (
            np.minimum(left[0] + left[1], right[0] + right[1])
            >= self._settings.min_leaf_rows
        )
        is_valid = has_min_rows & (
            np.minimum(left_weight, right_weight) >= self._min_weight
        )
        gains = (
            is_valid
            * (left_weight * right_weight)
            * (self._mean(left) - self._mean(right)) ** 2
        )

        best_idx, best_bin = divmod(int(gains.argmax()), gains.shape[1])
        scale = self._weight(node.totals) ** 2
        if gains[best_idx, best_bin] <= _MIN_GAIN * scale:
            return []
        node.slot, node.gain = (
            int(feature_indices[best_idx]),
            gains[best_idx, best_bin] / scale,
        )
        word_idx, mask, shift = self._fields[node.slot]
        node.threshold, node.test = self._thresholds[node.slot][best_bin], (
            word_idx,
            mask,
            best_bin << shift,
        )
        sides = {False: left, True: right}
        return [
            _TreeNode(
                (*node.path, (node.test, side)), sums[:, best_idx, best_bin].copy()
            )
            for side, sums in sides.items()
        ]

    def _is_pure(self, node: _TreeNode) -> bool:
        """Return whether feature subsampling is enabled and all of the node's residuals are equal.

        Purity only matters with subsampling, since no split of a pure node has any gain.
        """
        variance = (
            node.histogram[2, -1] / self._weight(node.totals)
            - self._mean(node.totals) ** 2
        )
        return self._settings.feature_share < 1 and variance < _MIN_VARIANCE

    def _weight(self, totals: np.ndarray) -> np.ndarray:
        positive_weight, negative_weight = self._class_weights
        return negative_weight * totals[0] + positive_weight * totals[1]

    def _mean(self, totals: np.ndarray) -> np.ndarray:
        """Return the weighted mean residual, or 0 if there are no rows."""
        return totals[2] / np.maximum(self._weight(totals), min(self._class_weights))

"""Executor-side boosting code: bin rows and aggregate class counts and residuals by tree node, feature and bin.

The bin indices of several features are bit-packed into one word, so a single pass over the rows covers all of them.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from keepline.models.blocks import (
    Block,
    by_slot,
    find_leaf_indices,
    warm_up_allocator,
    freeze_gc,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Small enough for the histogram over all values of a word to fit in the CPU cache.
WORD_BITS = 12
DRAWS_PER_WORD = 16

# The (feature index, bit width) fields of each word, starting from the least significant bits.
type Layout = list[list[tuple[int, int]]]
# A (word index, mask, threshold) predicate, which holds if the row's masked word exceeds the threshold.
type Test = tuple[int, int, int]
# The predicates on the path to a node, each with its required outcome.
type Path = tuple[tuple[Test, bool], ...]
# The children, split predicate and value of each node.
type BinnedTree = tuple[list, list[Test | None], np.ndarray]


def build_layout(thresholds: Sequence[np.ndarray]) -> Layout:
    """Assign features to words by bit width, using first-fit decreasing bin packing."""
    widths = [len(bin_edges).bit_length() for bin_edges in thresholds]
    words = []
    free_bits = []
    for feature in sorted(range(len(widths)), key=lambda feature: -widths[feature]):
        word_idx = next(
            (
                word_idx
                for word_idx, bits in enumerate(free_bits)
                if bits >= widths[feature]
            ),
            len(words),
        )
        if word_idx == len(words):
            words.append([])
            free_bits.append(WORD_BITS)
        words[word_idx].append((feature, widths[feature]))
        free_bits[word_idx] -= widths[feature]
    return words


def binned(
    layout: Layout,
    thresholds: Sequence[np.ndarray],
    draws: Sequence[str],
    batch: pa.RecordBatch,
) -> np.ndarray:
    """Return each row's packed bin indices, followed by the sampling mask columns ``draws`` in reverse order."""
    values = by_slot(batch)
    words = np.zeros((len(layout) + len(draws), len(batch)), np.uint16)
    for word, fields in zip(words, layout):
        for feature, width in reversed(fields):
            word <<= width
            for threshold in thresholds[feature]:
                word += values[feature] > threshold
    for word, mask_col in zip(words[::-1], draws):
        word[:] = batch[mask_col].to_numpy()
    return words


def build_sampling_test(tree_id: int) -> Test:
    """Build the predicate for rows sampled for ``tree_id``. The block's last word must hold that tree's mask."""
    return -1, 1 << tree_id % DRAWS_PER_WORD, 0


def with_next_draws(layout: Layout, block: Block) -> Block:
    """Return the block with only its packed bins and its last sampling mask word."""
    words, num_negatives, margins = block
    return words[[*range(len(layout)), -1]], num_negatives, margins


def with_trees(trees: Sequence[BinnedTree], used_words: int, block: Block) -> Block:
    """Return the block with the predictions of ``trees`` added to its margins and its last ``used_words`` dropped."""
    words, num_negatives, margins = block
    return (
        words[: len(words) - used_words],
        num_negatives,
        _update_margins(trees, words, margins),
    )


def node_totals(
    layout: Layout,
    pending: Sequence[BinnedTree] | None,
    class_weights: tuple[float, float],
    grid: float,
    paths: Sequence[Path],
    block: Block,
) -> np.ndarray:
    """Compute the negative count, positive count and weighted residual sum per ``layout`` bin for each of ``paths``.

    An extra final bin holds the weighted sum of squared residuals. ``pending`` lists the trees not yet applied to the
    block's margins, and is None for the first tree. Weighted residuals are quantized to multiples of ``grid``.
    """
    freeze_gc()
    warm_up_allocator()
    words, num_negatives, margins = block
    mask_cache = {(): np.ones(len(margins), bool)}
    rows_by_node = [
        np.flatnonzero(_get_path_mask(path, words, mask_cache)) for path in paths
    ]
    row_indices = np.concatenate(rows_by_node)
    words, is_positive = (
        words[: len(layout)].take(row_indices, axis=1),
        row_indices >= num_negatives,
    )

    residuals = np.where(is_positive, 1.0, -1.0)
    weights = np.where(is_positive, *class_weights)
    if pending is not None:
        residuals *= 4 / (
            1
            + np.exp(
                2
                * residuals
                * _update_margins(pending, words, margins.take(row_indices))
            )
        )
    weighted_residuals = np.rint(residuals * weights / grid) * grid

    totals = np.zeros(
        (len(paths), 3, sum(2**width for fields in layout for _, width in fields) + 1)
    )
    spans, end = [], 0
    for node, node_rows in enumerate(rows_by_node):
        start, end = end, end + len(node_rows)
        spans.append((start, start + node_rows.searchsorted(num_negatives), end))
        totals[node, 2, -1] = (
            weighted_residuals[start:end] * residuals[start:end]
        ).sum()

    offset = totals.shape[2] - 1
    for word, fields in zip(words[::-1], layout[::-1]):
        joint_bins = word.astype(np.intp)
        num_bins = 2 ** sum(width for _, width in fields)
        joint_histogram = np.empty((len(paths), 3, num_bins))
        for node, (start, positives_start, end) in enumerate(spans):
            joint_histogram[node, 0] = np.bincount(
                joint_bins[start:positives_start], minlength=num_bins
            )
            joint_histogram[node, 1] = np.bincount(
                joint_bins[positives_start:end], minlength=num_bins
            )
            joint_histogram[node, 2] = np.bincount(
                joint_bins[start:end], weighted_residuals[start:end], num_bins
            )
        for _, width in reversed(fields):
            joint_histogram = joint_histogram.reshape(len(paths), 3, 2**width, -1)
            totals[..., offset - 2**width : offset] = joint_histogram.sum(axis=3)
            joint_histogram = joint_histogram.sum(axis=2)
            offset = offset - 2**width
    return totals


def _evaluate_test(predicate: Test, words: np.ndarray) -> np.ndarray:
    word_idx, mask, threshold = predicate
    return (words[word_idx] & mask) > threshold


def _get_path_mask(
    path: Path, words: np.ndarray, mask_cache: dict[Path, np.ndarray]
) -> np.ndarray:
    if path not in mask_cache:
        predicate, is_right = path[-1]
        matches = _evaluate_test(predicate, words)
        mask_cache[path] = _get_path_mask(path[:-1], words, mask_cache) & (
            matches if is_right else ~matches
        )
    return mask_cache[path]


def _update_margins(
    trees: Sequence[BinnedTree], words: np.ndarray, margins: np.ndarray
) -> np.ndarray:
    def predict_tree(
        children: list, predicates: list[Test | None], values: np.ndarray
    ) -> np.ndarray:
        return values.take(
            find_leaf_indices(
                children, lambda node: _evaluate_test(predicates[node], words)
            )
        )

    return sum((predict_tree(*tree) for tree in trees), margins)

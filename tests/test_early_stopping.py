"""Tests for the early stopping metric with margins partitioned across many tasks. All rows and trees are synthetic."""

import numpy as np
import pandas as pd
import pytest

from keepline.models import early_stopping
from keepline.models.boosted_trees import Tree
from tests.support import pairwise_auc
from tests.test_tree_growth import make_labelled_vectors


def make_stump(feature_idx: int, threshold: float) -> Tree:
    children = [[1, 2], [-1, -1], [-1, -1]]
    return Tree(
        *map(
            np.array,
            ([feature_idx, -1, -1], [threshold, 0, 0], children, [0.0, -1.0, 1.0]),
        ),
        *np.ones((3, 3))
    )


def test_auc_is_exact_across_range_partitions_with_tied_margins(spark, monkeypatch):
    monkeypatch.setattr(early_stopping, "MARGINS_PER_TASK", 100)
    df = make_labelled_vectors(spark, 400, 5)
    splits = [(0, 0.0), (1, 0.5), (3, 0.5)]
    labels, vectors = map(
        np.array, zip(*((label, vector.toArray()) for label, vector in df.collect()))
    )
    margins = np.cumsum(
        [vectors[:, feature_idx] > threshold for feature_idx, threshold in splits],
        axis=0,
    )
    actual = early_stopping.iter_staged_auc(
        (make_stump(*split) for split in splits), df, block_trees=2
    )
    expected = [
        pairwise_auc(pd.Series(labels), pd.Series(stage_margins))
        for stage_margins in margins
    ]
    assert list(actual) == pytest.approx(expected, abs=1e-12)
    assert list(
        early_stopping.iter_staged_auc([make_stump(0, 0.0)], df.where("label > 1"), 2)
    ) == [None]

"""Tests for the scoring, explanation and alert jobs with a model trained by this project."""

import numpy as np
import pytest
from keepline.models.shapley import shapley_by_leaf, shapley_of_leaf
from keepline.streaming import stream_risk_alerts


def test_leaf_shapley_values_match_symmetric_tree_with_one_nonzero_leaf():
    weights = np.array([1, 2, 3, 4, 5, 6, 7, 8])
    fractions = [
        weights[::2].sum() / weights.sum(),
        weights[::4].sum() / weights[::2].sum(),
        1 / weights[::4].sum(),
    ]
    expected = shapley_by_leaf(["a", "b", "c"], [2.5, 0, 0, 0, 0, 0, 0, 0], weights)
    np.testing.assert_allclose(shapley_of_leaf(2.5, fractions), list(expected.values()))

"""Exact Shapley values for tree models, precomputed once per model as small lookup tables.

A feature excluded from a coalition follows both branches of its splits, in proportion to each branch's training
weight. Explaining a subscriber then only requires table lookups.
"""

from collections.abc import Sequence
from itertools import combinations
from math import comb

import numpy as np


def shapley_by_leaf(
    split_features: Sequence[str],
    leaf_values: Sequence[float],
    leaf_weights: Sequence[float],
) -> dict[str, np.ndarray]:
    """Compute the Shapley value of each feature at each leaf of a symmetric tree.

    A symmetric tree applies the same splits to every row, so the leaf fully determines a subscriber's values.
    """
    features = sorted(set(split_features))
    values = np.array(leaf_values, dtype=float)
    weights = np.array(leaf_weights, dtype=float)
    coalition_values = {
        frozenset(subset): _expected_value(
            [feature in subset for feature in split_features], values, weights
        )
        for size in range(len(features) + 1)
        for subset in combinations(features, size)
    }
    return {
        feature: sum(
            (coalition_values[subset | {feature}] - value)
            / (len(features) * comb(len(features) - 1, len(subset)))
            for subset, value in coalition_values.items()
            if feature not in subset
        )
        for feature in features
    }


def _expected_value(
    in_coalition: Sequence[bool], values: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute the expected tree output per leaf, conditioning only on the splits flagged by ``in_coalition``.

    Each split has its own axis. The other splits are averaged out along theirs, weighted by branch training weight.
    """
    depth = len(in_coalition)
    shape = (2,) * depth
    expected = values.reshape(shape, order="F")
    child_weights = weights.reshape(shape, order="F")
    for level in reversed(range(depth)):
        parent_weights = child_weights.sum(axis=level, keepdims=True)
        if not in_coalition[level]:
            left, right = np.split(expected, 2, axis=level)
            expected = left + (right - left) * (
                np.split(child_weights, 2, axis=level)[1] / parent_weights
            )
        child_weights = parent_weights
    return np.broadcast_to(expected, shape).ravel(order="F")


def shapley_of_leaf(leaf_value: float, weight_fractions: Sequence[float]) -> np.ndarray:
    """Compute one leaf's contribution to the Shapley values of the features on its path, for any tree shape.

    ``weight_fractions[i]`` is the fraction of training weight that follows the path at feature i's splits. Row i of
    the result is for that feature, and column c is the bitmask of features whose path conditions a subscriber fails.
    The values are integrals along the diagonal of the game's multilinear extension (Owen, 1972), which
    Gauss-Legendre quadrature evaluates exactly.
    """
    num_features = len(weight_fractions)
    fractions = np.array(weight_fractions)[:, None]
    deltas = (
        1
        - (np.arange(2**num_features) >> np.arange(num_features)[:, None] & 1)
        - fractions
    )
    points, weights = np.polynomial.legendre.leggauss(num_features)
    path_probs = fractions + deltas * (points[:, None, None] + 1) / 2
    return (
        leaf_value
        * deltas
        * np.tensordot(
            weights / 2, path_probs.prod(axis=1, keepdims=True) / path_probs, axes=1
        )
    )

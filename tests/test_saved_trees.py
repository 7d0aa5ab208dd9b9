"""Tests that symmetric tree scores and Shapley values match their mathematical definitions."""

from itertools import permutations

import numpy as np
import pytest

from keepline.errors import DataCheckError, MissingInputError
from keepline.models.saved_trees import SavedTrees
from keepline.models.shapley import shapley_by_leaf
from keepline.plans import retention
from tests.support import as_pandas, get_query_plan


def compute_expected_leaf_value(
    coalition: set, features: list, values: np.ndarray, weights: np.ndarray, leaf: int
) -> float:
    """Traverse the tree to compute the expected leaf value, conditioned on the features in the coalition."""

    def traverse(level: int, leaves: list[int]) -> float:
        if level == len(features):
            return values[leaves[0]]
        branches = [
            [leaf_index for leaf_index in leaves if leaf_index >> level & 1 == bit]
            for bit in (0, 1)
        ]
        if features[level] in coalition:
            return traverse(level + 1, branches[leaf >> level & 1])
        return (
            sum(
                weights[branch].sum() * traverse(level + 1, branch)
                for branch in branches
            )
            / weights[leaves].sum()
        )

    return traverse(0, list(range(len(values))))


@pytest.mark.parametrize("features", ["a", "aa", "ab", "abca", "dabacd"])
def test_shapley_values_equal_mean_marginal_contribution_over_permutations(features):
    rng = np.random.default_rng(len(features))
    values = rng.normal(size=2 ** len(features))
    weights = rng.integers(1, 500, 2 ** len(features))
    shap_values = shapley_by_leaf(list(features), values, weights)

    for leaf in rng.choice(len(values), min(len(values), 6), replace=False):
        for feature in set(features):
            coalitions = [
                set(order[: order.index(feature)])
                for order in permutations(set(features))
            ]
            tree_args = (list(features), values, weights, leaf)
            contributions = [
                compute_expected_leaf_value(coalition | {feature}, *tree_args)
                - compute_expected_leaf_value(coalition, *tree_args)
                for coalition in coalitions
            ]
            assert shap_values[feature][leaf] == pytest.approx(
                np.mean(contributions), abs=1e-12
            )


def test_split_with_no_effect_has_zero_shapley_value():
    assert not shapley_by_leaf(["idle", "busy"], [0.1, 0.1, 0.7, 0.7], [1, 2, 2, 4])[
        "idle"
    ].any()


def test_attributions_sum_to_margin_minus_base_value(spark, source):
    base_value = sum(
        np.average(tree["leaf_values"], weights=tree["leaf_weights"])
        for tree in source.rows("model_trees")
    )
    shap_by_subscriber = as_pandas(
        retention.subscriber_attributions(spark, source.folder)
    ).groupby("subscriber_id")["shap_value"]
    scores = as_pandas(retention.score_subscribers(spark, source.folder)).sort_values(
        "subscriber_id"
    )
    np.testing.assert_allclose(
        shap_by_subscriber.sum(), scores["margin"] - base_value, atol=1e-10
    )


def test_score_filter_does_not_duplicate_model_in_query_plan(spark, tiny):
    scores_df = retention.score_subscribers(spark, tiny)
    assert len(get_query_plan(scores_df.where("churn_risk_score > 0.9"))) < 1.1 * len(
        get_query_plan(scores_df)
    )


def test_error_lists_missing_features(spark, source):
    source.drop_column("subscribers", "num_services")
    with pytest.raises(MissingInputError, match="num_services"):
        retention.score_subscribers(spark, source.folder)


def test_rejects_empty_or_malformed_model(spark, source):
    tree = source.rows("model_trees")[0]
    source.replace("model_trees", [tree | {"leaf_values": tree["leaf_values"][1:]}])
    with pytest.raises(DataCheckError, match="malformed"):
        SavedTrees.load(spark, source.folder)
    source.replace("model_trees", [])
    with pytest.raises(MissingInputError, match="empty"):
        SavedTrees.load(spark, source.folder)

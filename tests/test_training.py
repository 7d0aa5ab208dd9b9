"""Validate trained models against an independent optimiser, their definitions and held-out subscribers."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from keepline.functions.sql_text import WHITESPACE_CHARS
from keepline.models.early_stopping import iter_staged_auc, find_best_tree_count
from keepline.models.targets import CHURN, OFFER_RESPONSE, Target
from keepline.plans import modelling
from keepline.sources.tables import read_table
from tests.support import as_pandas, pairwise_auc, read_json, read_report


def get_subscribers_by_id(folder: str) -> pd.DataFrame:
    subscribers = pd.read_parquet(
        f"{folder}/subscribers.parquet", dtype_backend="numpy_nullable"
    )
    return subscribers.drop_duplicates("subscriber_id").set_index("subscriber_id")


def build_design_matrix(
    subscribers: pd.DataFrame, target: Target, is_train: np.ndarray, most_frequent: bool
) -> pd.DataFrame:
    """Build intercept, standardised numeric and one-hot columns, using statistics from the training rows only."""
    terms = {"(intercept)": pd.Series(1.0, subscribers.index)}
    for name, column in subscribers.drop(
        columns=list(target.excluded), errors="ignore"
    ).items():
        if column.dtype.kind in "if":
            imputed = column.astype(float).fillna(column[is_train].median())
            terms[name] = (imputed - imputed[is_train].mean()) / (
                imputed[is_train].std(ddof=0) or 1
            )
            continue
        text = column.astype("string").str.strip(WHITESPACE_CHARS).replace("", pd.NA)
        text = text.str.lower() if column.dtype.kind == "b" else text
        imputed = text.fillna(
            text[is_train].mode().min() if most_frequent else "Missing"
        )
        terms |= {
            f"{name}={value}": (imputed == value).astype(float)
            for value in imputed[is_train].unique()
        }
    return pd.DataFrame(terms)


def fit_logistic_newton(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Minimise weighted log loss plus half the squared L2 norm (intercept excluded) using Newton's method."""
    penalty = np.diag([0.0] + [1.0] * (features.shape[1] - 1))
    coefficients = np.zeros(features.shape[1])
    for _ in range(30):
        scores = 1 / (1 + np.exp(-features @ coefficients))
        hessian = features.T * (weights * scores * (1 - scores)) @ features + penalty
        coefficients -= np.linalg.solve(
            hessian, features.T @ (weights * (scores - labels)) + penalty @ coefficients
        )
    return coefficients


@pytest.mark.parametrize(
    ("job", "target"), [(modelling.train_offer_logistic, OFFER_RESPONSE)]
)
def test_logistic_probabilities_match_newton_solver(spark, small, output, job, target):
    predictions = as_pandas(job(spark, small, output)).set_index("subscriber_id")
    is_train = (predictions["dataset"] == "Train").to_numpy()
    labels = predictions[target.actual].to_numpy()
    balanced = target is CHURN
    features = build_design_matrix(
        get_subscribers_by_id(small).loc[predictions.index], target, is_train, balanced
    ).to_numpy()
    weights = (
        is_train.sum() / (2 * np.bincount(labels[is_train])[labels[is_train]])
        if balanced
        else np.ones(is_train.sum())
    )
    expected = 1 / (
        1
        + np.exp(
            -features
            @ fit_logistic_newton(features[is_train], labels[is_train], weights)
        )
    )

    assert np.abs(predictions[target.probability] - expected).mean() < 0.002
    assert (
        predictions[target.predicted] == (predictions[target.probability] >= 0.5)
    ).all()
    validation = pd.read_parquet(output / "validation_predictions.parquet")
    metrics = read_report(output / "metrics").set_index("dataset")
    assert sorted(metrics.index) == ["Train", "Validation"]
    auc = pairwise_auc(validation[target.actual], validation[target.probability])
    assert metrics.loc["Validation", "roc_auc"] == pytest.approx(auc)


def test_offer_coefficients_minimise_regularised_loss(spark, small):
    fitted = as_pandas(modelling.offer_logistic_coefficients(spark, small)).set_index(
        "term"
    )
    population = get_subscribers_by_id(small).query(
        "offer_exposed_90d and offer_redeemed_90d.notna()"
    )
    design = build_design_matrix(
        population, OFFER_RESPONSE, np.ones(len(population), bool), most_frequent=False
    )
    features = design.to_numpy()
    labels = population["offer_redeemed_90d"].to_numpy(float)

    def compute_loss(coefficients: np.ndarray) -> float:
        margins = features @ coefficients
        return (
            np.sum(np.logaddexp(0, margins) - labels * margins)
            + np.sum(coefficients[1:] ** 2) / 2
        )

    assert sorted(fitted.index) == sorted(design.columns)
    min_loss = compute_loss(fit_logistic_newton(features, labels, np.ones(len(labels))))
    assert compute_loss(
        fitted.loc[design.columns, "coefficient"].to_numpy()
    ) <= min_loss * (1 + 1e-6)
    assert (
        fitted.dropna()
        .sort_values("magnitude_rank")["coefficient"]
        .abs()
        .is_monotonic_decreasing
    )


@pytest.mark.parametrize(
    ("qualities", "best"),
    [
        ([0.5, 0.6, 0.7], 3),
        ([0.5, 0.7, 0.7, 0.6], 2),
        ([0.7, 0.6, 0.8], 3),
        ([0.7, 0.6, 0.6, 0.9], 1),
        ([None, None], 1),
    ],
)
def test_early_stopping_respects_patience(qualities, best):
    assert find_best_tree_count(qualities, patience=2) == best


def test_early_stopping_does_not_consume_remaining_scores():
    scores = iter([0.5, 0.7, 0.6, 0.6, 0.9])
    assert (find_best_tree_count(scores, patience=2), list(scores)) == (2, [0.9])

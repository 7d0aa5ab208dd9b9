"""Prepare model datasets, train churn and offer-response models, and evaluate their predictions."""

from keepline.plans.modelling.datasets import (
    encode_model_features,
    feature_missingness,
    prepare_churn_splits,
    prepare_offer_splits,
    sample_test_subscribers,
)
from keepline.plans.modelling.offer_models import (
    compare_offer_models,
    offer_logistic_coefficients,
    train_offer_boosting,
    train_offer_logistic,
)

__all__ = [
    "compare_offer_models",
    "encode_model_features",
    "feature_missingness",
    "offer_logistic_coefficients",
    "prepare_churn_splits",
    "prepare_offer_splits",
    "sample_test_subscribers",
    "train_offer_boosting",
    "train_offer_logistic",
]

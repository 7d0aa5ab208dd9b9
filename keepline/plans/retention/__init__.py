"""Retention jobs: customer value, prioritisation, score explanations and offer matching.

Scoring jobs load the saved model from the source directory, or the model that a training job wrote to ``model_dir``.
"""

from keepline.plans.retention.actions import plan_retention_actions
from keepline.plans.retention.customer_value import (
    approx_value_quartiles,
    prepare_customer_value,
    value_band_summary,
    value_proxy_statistics,
)
from keepline.plans.retention.explanations import (
    explain_high_risk_subscribers,
    global_attribution,
    narrate_risk_explanations,
    subscriber_attributions,
)
from keepline.plans.retention.offers import (
    assess_offer_feasibility,
    match_retention_offers,
    offer_churn_association,
    offers_by_uplift,
)
from keepline.plans.retention.scores import score_subscribers, upsert_score_store

__all__ = [
    "approx_value_quartiles",
    "assess_offer_feasibility",
    "explain_high_risk_subscribers",
    "global_attribution",
    "match_retention_offers",
    "narrate_risk_explanations",
    "offer_churn_association",
    "offers_by_uplift",
    "plan_retention_actions",
    "prepare_customer_value",
    "score_subscribers",
    "subscriber_attributions",
    "upsert_score_store",
    "value_band_summary",
    "value_proxy_statistics",
]

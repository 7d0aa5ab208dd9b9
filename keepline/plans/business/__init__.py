"""Churn reports for retention managers, by subscriber segment, region and churn driver."""

from keepline.plans.business.analysis import business_chart_data, run_business_analysis
from keepline.plans.business.care import (
    complaint_churn,
    service_request_churn,
    subscriber_ticket_features,
    ticket_category_churn,
)
from keepline.plans.business.circles import (
    circle_infrastructure,
    circle_target_gap,
    latest_circle_kpi,
    monthly_churn_trend,
    region_scorecard,
    top_churn_circles,
)
from keepline.plans.business.customers import (
    churn_correlations,
    churn_reason_shares,
    customer_pattern_churn,
    network_quality_churn,
    overall_churn,
    tenure_churn,
)

__all__ = [
    "business_chart_data",
    "churn_correlations",
    "churn_reason_shares",
    "circle_infrastructure",
    "circle_target_gap",
    "complaint_churn",
    "customer_pattern_churn",
    "latest_circle_kpi",
    "monthly_churn_trend",
    "network_quality_churn",
    "overall_churn",
    "region_scorecard",
    "run_business_analysis",
    "service_request_churn",
    "subscriber_ticket_features",
    "tenure_churn",
    "ticket_category_churn",
    "top_churn_circles",
]

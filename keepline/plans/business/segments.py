"""Band definitions used to segment subscribers in the business reports."""

from keepline.functions.bands import Bands, count_bands

TENURE = Bands(
    "tenure_months",
    (4, 7, 13, 25, 37, 61),
    (
        "0-3 months",
        "4-6 months",
        "7-12 months",
        "13-24 months",
        "25-36 months",
        "37-60 months",
        "61+ months",
    ),
    minimum=0,
)

SIGNAL = Bands("avg_sinr_db", (5, 15), ("<5 dB", "5-14.9 dB", "15+ dB"))
CONGESTION = Bands("site_congestion_score", (30, 70), ("<30", "30-69.9", "70+"))
DROPPED_CALLS = Bands("drop_call_rate_pct", (0.5, 1), ("<0.5%", "0.5-0.99%", "1.0%+"))

ARPU = Bands("arpu_last_month_inr", (150, 250), ("<₹150", "₹150-₹249.99", "₹250+"))
RECHARGE_GAP = Bands(
    "avg_recharge_gap_days",
    (30, 60, 90),
    ("<30 days", "30-59 days", "60-89 days", "90+ days"),
)
DAYS_SINCE_RECHARGE = Bands(
    "days_since_last_recharge",
    (8, 31, 61),
    ("0-7 days", "8-30 days", "31-60 days", "61+ days"),
    minimum=0,
)
PAYMENT_FAILURES = count_bands(
    "payment_failures_6m", "0 failures", "1 failure", "2+ failures"
)

COMPLAINTS = count_bands(
    "complaints_6m", "0 complaints", "1 complaint", "2+ complaints"
)
UNRESOLVED_COMPLAINTS = count_bands(
    "unresolved_complaints", "0 unresolved", "1 unresolved", "2+ unresolved"
)

TICKETS = count_bands("service_request_count", "0 requests", "1 request", "2+ requests")
SLA_BREACHES = Bands("sla_breach_count", (1,), ("No SLA breach", "1+ SLA breach"))
OPEN_TICKETS = Bands("open_request_count", (1,), ("No open request", "1+ open request"))
REOPENED_TICKETS = Bands(
    "reopened_count", (1,), ("No reopened request", "1+ reopened request")
)

"""Consistency and range validation rules for subscriber rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit
from pyspark.sql.types import NumericType

from keepline.functions.sql_text import quote_name
from keepline.operators.frames import columns_of
from keepline.operators.rules import Rule, Severity
from keepline.settings import HORIZON_30D, HORIZON_90D, SNAPSHOT_DATE

DAYS_PER_MONTH = 30.4375
TENURE_TOLERANCE_MONTHS = 1.5

# (min, max, severity) for each bounded column. All other numeric columns must be non-negative.
ALLOWED_RANGES = {
    "avg_sinr_db": (-30, 50, Severity.MEDIUM),
    "drop_call_rate_pct": (0, 100, Severity.HIGH),
    "site_congestion_score": (0, 100, Severity.HIGH),
    "outgoing_to_competitor_pct": (0, 100, Severity.HIGH),
}


def churns_after_30_days() -> Column:
    """Return a predicate for rows flagged as 30-day churners whose churn date is after the 30-day horizon."""
    return col("churn_flag_30d") & (col("churn_date") > lit(HORIZON_30D))


def _flag_set_without_precondition(flag: str, precondition: str) -> Column:
    return col(flag) & ~col(precondition).eqNullSafe(True)


def consistency_rules() -> list[Rule]:
    """Return rules that check flags, dates and counts against each other and the prediction horizon."""
    snapshot_date = lit(SNAPSHOT_DATE)
    churned = col("churn_flag_90d")
    churn_date = col("churn_date")
    churn_reason = col("churn_reason")
    tenure_error = F.abs(
        datediff(snapshot_date, "join_date") / DAYS_PER_MONTH - col("tenure_months")
    )
    checks_by_severity = {
        Severity.CRITICAL: {
            "churn30_not_90": (
                _flag_set_without_precondition("churn_flag_30d", "churn_flag_90d"),
                "rows churn within 30 days but not within 90",
            ),
            "churn30_late_date": (
                churns_after_30_days(),
                f"30-day churners leave after {HORIZON_30D}",
            ),
            "join_after_snapshot": (
                col("join_date") > snapshot_date,
                "rows join after the snapshot",
            ),
            "unresolved_exceeds_total": (
                col("unresolved_complaints") > col("complaints_6m"),
                "rows have more unresolved complaints than complaints",
            ),
            "redeemed_not_exposed": (
                _flag_set_without_precondition(
                    "offer_redeemed_90d", "offer_exposed_90d"
                ),
                "rows redeem an offer that they were not shown",
            ),
        },
        Severity.HIGH: {
            "churner_without_date": (
                churned & churn_date.isNull(),
                "churners have no churn date",
            ),
            "stayer_with_date": (
                ~churned & churn_date.isNotNull(),
                "non-churners have a churn date",
            ),
            "churn_by_snapshot": (
                churn_date <= snapshot_date,
                "churn dates are not after the snapshot",
            ),
            "churn_beyond_horizon": (
                churn_date > lit(HORIZON_90D),
                f"churn dates lie after {HORIZON_90D}",
            ),
            "join_missing": (col("join_date").isNull(), "rows have no join date"),
            "active_5g_without_device": (
                _flag_set_without_precondition("is_5g_active", "is_5g_device"),
                "rows use 5G without a 5G device",
            ),
        },
        Severity.MEDIUM: {
            "churner_without_reason": (
                churned & churn_reason.isNull(),
                "churners have no churn reason",
            ),
            "stayer_with_reason": (
                ~churned & churn_reason.isNotNull(),
                "non-churners have a churn reason",
            ),
            "tenure_mismatch": (
                tenure_error > TENURE_TOLERANCE_MONTHS,
                f"tenures differ from the join date by over {TENURE_TOLERANCE_MONTHS} months",
            ),
        },
    }
    return [
        Rule.on_rows(name, severity, is_violation, description)
        for severity, checks in checks_by_severity.items()
        for name, (is_violation, description) in checks.items()
    ]


def range_rules(subscribers_df: DataFrame) -> list[Rule]:
    """Return one range rule for each numeric column."""
    return [_range_rule(name) for name in columns_of(subscribers_df, NumericType)]


def _range_rule(column_name: str) -> Rule:
    check_name = f"range_{column_name}"
    value = col(quote_name(column_name))
    if column_name not in ALLOWED_RANGES:
        return Rule.on_rows(
            check_name,
            Severity.HIGH,
            value < 0,
            f"values of {column_name} are negative",
        )
    min_value, max_value, severity = ALLOWED_RANGES[column_name]
    description = f"values of {column_name} lie outside {min_value} to {max_value}"
    return Rule.on_rows(
        check_name, severity, ~value.between(min_value, max_value), description
    )

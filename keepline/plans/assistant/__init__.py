"""The analytics assistant: privacy screening, guarded queries, verified answers and the audit log."""

from keepline.plans.assistant.answers import (
    answer_circle_questions,
    answer_explanation_questions,
)
from keepline.plans.assistant.audit_log import audit_outcome_summary, write_audit_log
from keepline.plans.assistant.safe_schema import publish_safe_schema
from keepline.plans.assistant.screening import (
    extract_sql,
    guard_sql,
    limit_sql_rows,
    route_questions,
    screen_questions,
    screen_result_columns,
)

__all__ = [
    "answer_circle_questions",
    "answer_explanation_questions",
    "audit_outcome_summary",
    "extract_sql",
    "guard_sql",
    "limit_sql_rows",
    "publish_safe_schema",
    "route_questions",
    "screen_questions",
    "screen_result_columns",
    "write_audit_log",
]

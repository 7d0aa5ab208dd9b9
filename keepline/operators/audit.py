"""Build audit records for assistant requests. All transformations are row-level, so they work in batch and streaming."""

from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    floor,
    least,
    lit,
    sha2,
    substring,
    unix_seconds,
    when,
    zeroifnull,
)

from keepline.functions import routing
from keepline.functions.privacy import PASSED, REFUSAL_MESSAGES, check_question_privacy
from keepline.functions.text import lookup, trim_to_null
from keepline.operators.statements import (
    STATEMENT_REJECTION_REASONS,
    extract_statement,
    with_guard_verdict,
)
from keepline.settings import ROW_LIMIT

REDACTED = "[REDACTED: privacy blocked]"
HASH_DIGITS = 16
STATUS_COLUMNS = (
    "privacy_status",
    "validation_status",
    "execution_status",
    "result_status",
)
PERSONAL_EXPLANATION_REFUSAL = "Explanations do not include personal information."

RECORD_DDL = """
    request_id bigint, timestamp_utc timestamp, question_hash string, question string, privacy_status string,
    sql_generated string, validation_status string, execution_status string, runtime_seconds double, row_count int,
    result_status string, llm_name string, reason string
"""

_SECONDS_PER_DAY = 86_400


class RequestOutcome(StrEnum):
    QUESTION_REFUSED = "question_refused"
    EXPLAINED = "explained"
    NO_REPLY = "no_reply"
    STATEMENT_REFUSED = "statement_refused"
    RUN_FAILED = "run_failed"
    ANSWERED = "answered"


# Status values for each request outcome, in STATUS_COLUMNS order.
_STATUSES_BY_OUTCOME = {
    RequestOutcome.QUESTION_REFUSED: ("BLOCKED", "NOT_RUN", "NOT_RUN", "BLOCKED"),
    RequestOutcome.EXPLAINED: ("PASSED", "NOT_APPLICABLE", "NOT_RUN", "SUCCESS"),
    RequestOutcome.NO_REPLY: ("PASSED", "UNKNOWN", "FAILED", "ERROR"),
    RequestOutcome.STATEMENT_REFUSED: ("PASSED", "BLOCKED", "NOT_RUN", "BLOCKED"),
    RequestOutcome.RUN_FAILED: ("PASSED", "UNKNOWN", "FAILED", "ERROR"),
    RequestOutcome.ANSWERED: ("PASSED", "PASSED", "PASSED", "SUCCESS"),
}


def record_date() -> Column:
    """Return the UTC date of an audit record, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds("timestamp_utc") / _SECONDS_PER_DAY).cast("int")
    )


def with_route(requests_df: DataFrame) -> DataFrame:
    """Add the privacy ``verdict`` and the ``route`` for each ``question``."""
    question = col("question")
    screened_df = requests_df.withColumn("verdict", check_question_privacy(question))
    return screened_df.withColumn(
        "route", routing.route_question(question, col("verdict"))
    )


def build_audit_records(requests_df: DataFrame) -> DataFrame:
    """Build one audit record per request, deriving its outcome from the logged LLM response and trial run."""
    route, outcome = col("route"), col("ending")
    statement = when(route == routing.DATA, extract_statement(col("llm_response")))
    checked_df = with_guard_verdict(
        with_route(requests_df).withColumn("statement", statement),
        col("statement"),
        "guard",
    )
    outcomes_df = checked_df.withColumn(
        "ending",
        when(route == routing.BLOCKED, RequestOutcome.QUESTION_REFUSED)
        .when(route != routing.DATA, RequestOutcome.EXPLAINED)
        .when(trim_to_null("llm_response").isNull(), RequestOutcome.NO_REPLY)
        .when(col("guard") != PASSED, RequestOutcome.STATEMENT_REFUSED)
        .when(col("db_error").isNotNull(), RequestOutcome.RUN_FAILED)
        .otherwise(RequestOutcome.ANSWERED),
    )
    reason = (
        when(
            outcome == RequestOutcome.QUESTION_REFUSED,
            lookup("verdict", REFUSAL_MESSAGES),
        )
        .when(route == routing.EXPLANATION_REFUSED, PERSONAL_EXPLANATION_REFUSAL)
        .when(outcome == RequestOutcome.NO_REPLY, "The language model gave no reply.")
        .when(
            outcome == RequestOutcome.STATEMENT_REFUSED,
            lookup("guard", STATEMENT_REJECTION_REASONS),
        )
        .when(outcome == RequestOutcome.RUN_FAILED, col("db_error"))
    )
    return build_records_from_outcomes(outcomes_df.withColumn("reason", reason))


def build_records_from_outcomes(outcomes_df: DataFrame) -> DataFrame:
    """Build audit records from requests with ``ending`` and ``reason`` columns.

    Refused questions are redacted; only their hash is retained.
    """
    outcome = col("ending")
    is_answered = outcome == RequestOutcome.ANSWERED

    def build_status_column(name: str) -> Column:
        index = STATUS_COLUMNS.index(name)
        return lookup(
            outcome,
            {key: statuses[index] for key, statuses in _STATUSES_BY_OUTCOME.items()},
        ).alias(name)

    return outcomes_df.select(
        "request_id",
        col("requested_at").alias("timestamp_utc"),
        substring(sha2(coalesce("question", lit("")), 256), 1, HASH_DIGITS).alias(
            "question_hash"
        ),
        when(outcome == RequestOutcome.QUESTION_REFUSED, REDACTED)
        .otherwise(col("question"))
        .alias("question"),
        build_status_column("privacy_status"),
        when(is_answered, col("statement")).otherwise("").alias("sql_generated"),
        build_status_column("validation_status"),
        build_status_column("execution_status"),
        "runtime_seconds",
        when(is_answered, least(zeroifnull("db_rows"), lit(ROW_LIMIT)))
        .otherwise(0)
        .alias("row_count"),
        build_status_column("result_status"),
        "llm_name",
        "reason",
    )

"""Execute analyst queries with a privacy filter, SQL guard and row limit, and record them in an audit log."""

import secrets
import time
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from enum import StrEnum
from functools import cached_property

from pyspark.errors import PySparkException
from pyspark.sql import Row, SparkSession
from pyspark.sql.functions import col, lit, when

from keepline.concurrency import map_concurrently
from keepline.errors import KeeplineError, ensure
from keepline.functions import routing
from keepline.functions.privacy import PASSED, REFUSAL_MESSAGES
from keepline.functions.text import trimmed
from keepline.operators.audit import (
    PERSONAL_EXPLANATION_REFUSAL,
    RequestOutcome,
    build_records_from_outcomes,
    with_route,
)
from keepline.operators.frames import create_literal_df
from keepline.operators.statements import (
    STATEMENT_REJECTION_REASONS,
    with_guard_verdict,
    with_row_limit,
)
from keepline.plans.assistant.answers import (
    EXPLANATION_REFUSAL,
    get_validated_factors,
    extract_circle_metrics,
    format_explanation,
)
from keepline.plans.assistant.audit_log import AuditLog
from keepline.plans.assistant.safe_schema import find_sensitive_columns
from keepline.plans.assistant.sandbox import RefusedStatementError, Sandbox
from keepline.settings import ROW_LIMIT
from keepline.sources.outputs import Outputs

PREVIEW_ROWS = 5

# A (question, SQL statement) pair.
type Request = tuple[str | None, str | None]

_COMPLETED_REQUESTS_DDL = """
    request_id bigint, requested_at timestamp, question string, statement string, ending string, reason string,
    db_rows int, runtime_seconds double, llm_name string
"""


class Status(StrEnum):
    SUCCESS = "SUCCESS"
    PRIVACY_BLOCKED = "PRIVACY_BLOCKED"
    SQL_BLOCKED = "SQL_BLOCKED"
    ERROR = "ERROR"


_STATUS_BY_OUTCOME = {
    RequestOutcome.QUESTION_REFUSED: Status.PRIVACY_BLOCKED,
    RequestOutcome.EXPLAINED: Status.SUCCESS,
    RequestOutcome.NO_REPLY: Status.SQL_BLOCKED,
    RequestOutcome.STATEMENT_REFUSED: Status.SQL_BLOCKED,
    RequestOutcome.RUN_FAILED: Status.ERROR,
    RequestOutcome.ANSWERED: Status.SUCCESS,
}


@dataclass(frozen=True)
class QueryResult:
    """The rows returned by a successful request, or the ``reason`` it was rejected or failed.

    ``answer`` is the text response, ``lines`` holds the (circle, metric value) pairs of a ranking or range answer, and
    ``request_id`` identifies the request in the audit log.
    """

    ending: RequestOutcome
    reason: str | None = None
    columns: tuple[str, ...] = ()
    rows: tuple[tuple, ...] = ()
    withheld_columns: tuple[str, ...] = ()
    lines: tuple[tuple[str, float], ...] = ()
    answer: str | None = None
    request_id: int | None = None

    @property
    def status(self) -> Status:
        return _STATUS_BY_OUTCOME[self.ending]

    def preview(self) -> str:
        """Format the row count and first rows as text, or the status and reason if the request was unsuccessful."""
        if self.status is not Status.SUCCESS:
            return f"{self.status}: {self.reason}"
        lines = (
            " | ".join(map(str, row))
            for row in (self.columns, *self.rows[:PREVIEW_ROWS])
        )
        return "\n".join(
            [
                f"Rows returned: {len(self.rows)}",
                *(lines if self.rows else ["There are no such rows."]),
            ]
        )


class QueryService:
    """Runs ad hoc questions and SQL against the approved tables, returning at most ``max_rows`` rows.

    Every request, even if rejected or failed, appends one redacted record to the audit log in ``output_dir``
    before its result is returned. A statement may treat flags as booleans (``WHERE churn_flag_30d``) or as 1 and 0
    (``AVG(churn_flag_30d)``). Each table is snapshotted on first use; create a new service to pick up newer data.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        output_dir: str | None = None,
        model_dir: str | None = None,
        max_rows: int = ROW_LIMIT,
    ):
        self.audit_log = AuditLog(Outputs.of(spark, output_dir, "audit"))
        self._spark = spark
        self._source_dir = source_dir
        self._model_dir = model_dir
        self._sandbox = Sandbox(spark, source_dir)
        self._max_rows = max_rows

    def run(
        self, question: str | None, statement: str | None, explain: bool = True
    ) -> QueryResult:
        return self.run_all([(question, statement)], explain)[0]

    def run_all(
        self, requests: Sequence[Request], explain: bool = True
    ) -> list[QueryResult]:
        """Validate the requests and execute the valid ones concurrently.

        With ``explain``, a question about the churn model returns the model's top factors and its SQL is not executed.
        """
        routed_df = with_route(
            create_literal_df(
                self._spark, requests, "question string, statement string"
            )
        )
        question = col("question")
        statement = col("statement")
        # An appended LIMIT could conflict with an OFFSET, so use the rewritten SQL only when the limit was clamped.
        executable_sql = when(col("action") == "clamped", col("limited_sql")).otherwise(
            statement
        )
        screened_df = with_row_limit(
            with_guard_verdict(routed_df, statement, "guard"), statement, self._max_rows
        ).select(
            "question",
            "verdict",
            "guard",
            (col("route") if explain else lit(routing.DATA)).alias("route"),
            trimmed(executable_sql).alias("statement"),
            routing.classify_answer_type(question).alias("answer_kind"),
            routing.parse_top_n(question).alias("top_n"),
        )
        responses = map_concurrently(self._spark, self._serve, screened_df.collect())
        completed_df = create_literal_df(
            self._spark, [record for _, record in responses], _COMPLETED_REQUESTS_DDL
        )
        self.audit_log.append(build_records_from_outcomes(completed_df).coalesce(1))
        return [result for result, _ in responses]

    def _serve(self, request: Row) -> tuple[QueryResult, tuple]:
        requested_at = datetime.now(UTC)
        start_time = time.perf_counter()
        try:
            result = self._answer(request)
        except RefusedStatementError as exc:
            result = QueryResult(RequestOutcome.STATEMENT_REFUSED, str(exc))
        except (PySparkException, KeeplineError) as exc:
            result = QueryResult(
                RequestOutcome.RUN_FAILED, str(exc).strip().splitlines()[0]
            )
        # Negative IDs avoid collisions with recorded requests, which may share the audit log.
        result = replace(
            result,
            answer=result.answer or result.preview(),
            request_id=-1 - secrets.randbits(63),
        )
        outcome = (
            result.ending.value,
            result.reason,
            len(result.rows),
            time.perf_counter() - start_time,
        )
        return result, (
            result.request_id,
            requested_at,
            request["question"],
            request["statement"],
            *outcome,
            None,
        )

    def _answer(self, request: Row) -> QueryResult:
        if request["verdict"] != PASSED:
            return QueryResult(
                RequestOutcome.QUESTION_REFUSED, REFUSAL_MESSAGES[request["verdict"]]
            )
        if request["route"] == routing.EXPLANATION_REFUSED:
            return QueryResult(
                RequestOutcome.EXPLAINED,
                PERSONAL_EXPLANATION_REFUSAL,
                answer=EXPLANATION_REFUSAL,
            )
        if request["route"] == routing.EXPLANATION:
            return QueryResult(RequestOutcome.EXPLAINED, answer=self._explanation)
        if (guard_verdict := request["guard"]) != PASSED:
            outcome = (
                RequestOutcome.NO_REPLY
                if guard_verdict == "empty"
                else RequestOutcome.STATEMENT_REFUSED
            )
            return QueryResult(outcome, STATEMENT_REJECTION_REASONS[guard_verdict])

        result = self._fetch(request["statement"])
        circle_metrics = extract_circle_metrics(
            request["answer_kind"], request["top_n"], result.columns, result.rows
        )
        lines, text = circle_metrics or ((), result.preview())
        return replace(
            result,
            lines=tuple(lines),
            answer=f"{text}\n\nStatement: {request['statement']}",
        )

    @cached_property
    def _explanation(self) -> str:
        return format_explanation(
            get_validated_factors(self._spark, self._source_dir, self._model_dir)
        )

    def _fetch(self, statement: str) -> QueryResult:
        result_df = self._sandbox.query(statement).limit(self._max_rows)
        if sensitive_columns := find_sensitive_columns(self._spark, result_df.columns):
            result_df = result_df.drop(*sensitive_columns)
            ensure(
                not find_sensitive_columns(self._spark, result_df.columns),
                "A sensitive column could not be withheld",
            )
        rows = tuple(map(tuple, result_df.collect()))
        return QueryResult(
            RequestOutcome.ANSWERED,
            None,
            tuple(result_df.columns),
            rows,
            tuple(sensitive_columns),
        )

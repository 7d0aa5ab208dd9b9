"""Answers whose metrics are computed from the data, independently of any language model response."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    concat_ws,
    format_string,
    inline,
    lit,
    size,
    when,
)

from keepline.concurrency import run_concurrently
from keepline.errors import ensure
from keepline.functions.routing import EXPLANATION, EXPLANATION_REFUSED, RANGE, RANKING
from keepline.functions.text import lookup, trim_to_null
from keepline.models.scoring import load_churn_model
from keepline.operators.cleaning import normalize_text_columns
from keepline.operators.frames import create_literal_df
from keepline.plans.assistant.screening import route_questions
from keepline.plans.retention.explanations import (
    CASE_PREFIX,
    get_top_factors,
    contains_any_identifier,
    rank_features,
)
from keepline.settings import ROW_LIMIT
from keepline.sources.outputs import Outputs
from keepline.sources.tables import read_table

# These queries compute the metrics and are included with each answer.
CHURN_RANKING_SQL = """SELECT circle, ROUND(100.0 * COUNT_IF(churn_flag_30d) / COUNT(*), 2) AS figure
FROM {subscribers} WHERE circle IS NOT NULL
GROUP BY circle ORDER BY figure DESC, circle"""

ARPU_RANGE_SQL = """WITH arpu AS (
  SELECT circle, AVG(arpu_last_month_inr) AS figure FROM {subscribers}
  WHERE circle IS NOT NULL AND arpu_last_month_inr IS NOT NULL GROUP BY circle
)
(SELECT circle, figure FROM arpu ORDER BY figure DESC, circle LIMIT 1)
UNION ALL
(SELECT circle, figure FROM arpu ORDER BY figure, circle LIMIT 1)
ORDER BY figure DESC"""

_STATEMENTS = {RANKING: CHURN_RANKING_SQL, RANGE: ARPU_RANGE_SQL}
_HEADINGS = {
    RANKING: "Circles with the highest 30-day churn rate:",
    RANGE: "Average ARPU by circle:",
}
_EMPTY_RESULT_MESSAGE = "There are none to list."

# Substrings that identify the metric column for each answer type, in priority order.
_METRIC_COLUMN_HINTS = {RANKING: ("churn", "rate", "pct"), RANGE: ("arpu",)}

EXPLANATION_REFUSAL = (
    "Personal or confidential information cannot be given. An aggregated explanation of what drives the churn "
    "model can be given instead."
)


def answer_circle_questions(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Answer all churn-ranking and ARPU-range questions about circles, returning one row per answer line.

    Metrics are computed once for all requests. Writes one answer per request, along with its SQL statement.
    """
    raw_df = read_table(spark, source_dir, "subscribers")
    distinct_df = raw_df.select(
        "subscriber_id", "circle", "churn_flag_30d", "arpu_last_month_inr"
    ).distinct()
    subscribers_df = normalize_text_columns(distinct_df, "circle")

    def build_lines(answer_type: str) -> list[dict]:
        rows = (
            spark.sql(_STATEMENTS[answer_type], subscribers=subscribers_df)
            .limit(ROW_LIMIT)
            .collect()
        )
        return [
            {
                "line_no": line_no,
                "circle": circle,
                "figure": float(value),
                "text": _format_answer_line(answer_type, line_no, circle, value),
            }
            for line_no, (circle, value) in enumerate(rows, start=1)
        ]

    # Small enough to broadcast: two rows of at most ROW_LIMIT lines each.
    full_answers_df = create_literal_df(
        spark,
        zip(
            _STATEMENTS,
            run_concurrently(
                spark, lambda: build_lines(RANKING), lambda: build_lines(RANGE)
            ),
        ),
        "answer_kind string, lines array<struct<line_no: int, circle: string, figure: double, text: string>>",
    )
    is_ranking = col("answer_kind") == RANKING
    sql_by_type = {
        answer_type: statement.format(subscribers="subscribers")
        for answer_type, statement in _STATEMENTS.items()
    }
    limit_clause = when(is_ranking, format_string("LIMIT %d", "top_n"))
    body = when(size("lines") > 0, array_join("lines.text", "\n")).otherwise(
        _EMPTY_RESULT_MESSAGE
    )
    answers_df = (
        route_questions(spark, source_dir)
        .join(broadcast(full_answers_df), "answer_kind")
        .withColumn(
            "lines",
            when(is_ranking, F.slice("lines", 1, col("top_n"))).otherwise(col("lines")),
        )
        .select(
            "request_id",
            "answer_kind",
            concat_ws("\n", lookup("answer_kind", _HEADINGS), body).alias("answer"),
            concat_ws("\n", lookup("answer_kind", sql_by_type), limit_clause).alias(
                "statement"
            ),
            "lines",
        )
    )
    written_df = Outputs.of(spark, output_dir, "answers").table("answers", answers_df)
    lines_df = written_df.select("request_id", "answer_kind", inline("lines"))
    return lines_df.select("request_id", "line_no", "answer_kind", "circle", "figure")


def _format_answer_line(
    answer_type: str, line_no: int, circle: str, value: float
) -> str:
    if answer_type == RANKING:
        return f"{line_no}. {circle}: {value:.2f}%"
    return f"{'Highest' if line_no == 1 else 'Lowest'}: {circle}, ₹{value:.2f}"


def extract_circle_metrics(
    answer_type: str, top_n: int, columns: Sequence[str], rows: Sequence[tuple]
) -> tuple[list[tuple[str, float]], str] | None:
    """Return the (circle, metric) pairs and answer text for a ranking or range, using only a query result.

    Returns None for any other answer type, or if the result does not have one numeric value per circle.
    """

    def find_column_index(types: tuple[type, ...], hints: Sequence[str]) -> int | None:
        candidates = [
            i for i in range(len(columns)) if any(type(row[i]) in types for row in rows)
        ]
        return max(
            candidates,
            key=lambda i: [hint in columns[i].lower() for hint in hints],
            default=None,
        )

    if answer_type not in _METRIC_COLUMN_HINTS:
        return None
    circle_idx = find_column_index((str,), ["circle"])
    metric_idx = find_column_index(
        (int, float, Decimal), _METRIC_COLUMN_HINTS[answer_type]
    )
    if (
        circle_idx is None
        or metric_idx is None
        or "circle" not in columns[circle_idx].lower()
    ):
        return None
    pairs = sorted(
        (row[circle_idx], float(row[metric_idx]))
        for row in rows
        if None not in (row[circle_idx], row[metric_idx])
    )
    if not pairs or len(dict(pairs)) < len(pairs):
        return None

    ranked = sorted(pairs, key=lambda pair: -pair[1])
    selected = (
        ranked[:top_n]
        if answer_type == RANKING
        else [ranked[0], min(pairs, key=lambda pair: pair[1])]
    )
    prefixes = (
        (f"{rank}." for rank in range(1, len(selected) + 1))
        if answer_type == RANKING
        else ("Highest:", "Lowest:")
    )
    lines = [
        f"{prefix} {name}, {value:.6g}"
        for prefix, (name, value) in zip(prefixes, selected)
    ] or [_EMPTY_RESULT_MESSAGE]
    return selected, "\n".join(
        [
            f"Circles by {columns[metric_idx]}, among the {len(rows)} rows returned:",
            *lines,
        ]
    )


def answer_explanation_questions(
    spark: SparkSession, source_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Answer each churn-model question with the top factors, or refuse it if it also asks for personal data.

    The factors are ranked once over all subscribers and are the same for every question.
    """
    factors = get_validated_factors(spark, source_dir, model_dir)
    is_explanation = col("route") == EXPLANATION
    return (
        route_questions(spark, source_dir)
        .filter(col("route").isin(EXPLANATION, EXPLANATION_REFUSED))
        .select(
            "request_id",
            "route",
            when(is_explanation, "; ".join(factors)).alias("factors"),
            when(is_explanation, format_explanation(factors))
            .otherwise(EXPLANATION_REFUSAL)
            .alias("answer"),
        )
    )


def get_validated_factors(
    spark: SparkSession, source_dir: str, model_dir: str | None
) -> list[str]:
    """Return the labels of the model's top factors, raising if any contains a subscriber or case ID."""
    model = load_churn_model(spark, source_dir, model_dir)
    subscribers_df = read_table(spark, source_dir, "subscribers")
    factors = get_top_factors(rank_features(model, subscribers_df))
    ids_df = subscribers_df.select(trim_to_null("subscriber_id").alias("id"))
    matched_ids = [
        row["id"]
        for row in ids_df.filter(lit("\n".join(factors)).contains(col("id")))
        .distinct()
        .collect()
    ]
    leaks_id = contains_any_identifier(factors, matched_ids) or any(
        CASE_PREFIX in factor for factor in factors
    )
    ensure(not leaks_id, "An explanation would reveal an identifier")
    return factors


def format_explanation(factors: Sequence[str]) -> str:
    return (
        f"The main factors of the 30-day churn model are, in this order: {'; '.join(factors)}. "
        "They explain the model's scores and prove no cause of churn."
    )

"""Apply the assistant's text rules in batch to all recorded questions, LLM responses and SQL statements.

Rules run before deduplication so that their results are shuffled instead of the raw text.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode, when

from keepline.functions import routing
from keepline.functions.privacy import (
    PASSED,
    is_sensitive_name,
    normalize_column_name,
    check_question_privacy,
)
from keepline.operators.audit import with_route
from keepline.operators.statements import (
    extract_statement,
    with_guard_verdict,
    with_row_limit,
)
from keepline.sources.tables import read_table


def screen_questions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag questions that are empty or ask for personal or confidential information."""
    requests_df = read_table(spark, source_dir, "assistant_requests")
    verdicts_df = requests_df.select(
        "request_id", check_question_privacy(col("question")).alias("verdict")
    ).distinct()
    return verdicts_df.select(
        "request_id", (col("verdict") == PASSED).alias("allowed"), "verdict"
    )


def route_questions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Route each question to refusal, model explanation or data; parse the answer type and top N of data questions."""
    question = col("question")
    is_data_question = col("route") == routing.DATA
    routed_df = with_route(read_table(spark, source_dir, "assistant_requests")).select(
        "request_id",
        "route",
        when(is_data_question, routing.classify_answer_type(question)).alias(
            "answer_kind"
        ),
        when(is_data_question, routing.parse_top_n(question)).alias("top_n"),
    )
    return routed_df.distinct()


def extract_sql(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract the SQL statement from each free-text LLM response."""
    statement = extract_statement(col("llm_response")).alias("sql_text")
    return (
        read_table(spark, source_dir, "assistant_requests")
        .select("request_id", statement)
        .distinct()
    )


def guard_sql(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the first read-only or privacy rule that each submitted statement violates."""
    verdicts_df = with_guard_verdict(
        read_table(spark, source_dir, "sql_submissions"), col("sql_text"), "verdict"
    )
    return verdicts_df.select("submission_id", "verdict").distinct()


def limit_sql_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rewrite each submitted statement to return at most 200 rows."""
    submissions_df = read_table(spark, source_dir, "sql_submissions").filter(
        col("sql_text").isNotNull()
    )
    return (
        with_row_limit(submissions_df, col("sql_text"))
        .select("submission_id", "action", "limited_sql")
        .distinct()
    )


def screen_result_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag result columns whose names indicate personal or confidential data."""
    submissions_df = read_table(spark, source_dir, "sql_submissions")
    return (
        submissions_df.select("submission_id", "result_columns")
        .distinct()
        .select("submission_id", posexplode("result_columns").alias("position", "name"))
        .dropna(subset="name")
        .select(
            "submission_id",
            (col("position") + 1).alias("column_no"),
            normalize_column_name(col("name")).alias("normalized_name"),
        )
        .withColumn("sensitive", is_sensitive_name(col("normalized_name")))
    )

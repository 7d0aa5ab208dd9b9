"""Streaming jobs that audit and monitor assistant requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    timestamp_seconds,
    unix_seconds,
)

from keepline.functions.privacy import check_question_privacy
from keepline.functions.ratios import rounded_percent
from keepline.operators.audit import STATUS_COLUMNS, build_audit_records, record_date
from keepline.sources.json_lines import JSON_OPTIONS, read_json_lines
from keepline.sources.outputs import Outputs
from keepline.sources.schemas import ASSISTANT_REQUESTS
from keepline.streaming.runner import StreamRun, without_repeats

# Hourly buckets are derived from epoch seconds, so they are independent of the session time zone.
SECONDS_PER_HOUR = 3600


def stream_audit_log(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_interval: str | None = None,
) -> DataFrame:
    """Append each request's redacted audit record exactly once, as JSON Lines partitioned by UTC date."""
    run = StreamRun(
        source_dir,
        Outputs.of(spark, output_dir, "audit-stream"),
        files_per_batch,
        poll_interval,
    )
    deduplicated_df = without_repeats(
        build_audit_records(run.read(ASSISTANT_REQUESTS)), "request_id"
    )
    audit_df = deduplicated_df.withColumn("date", record_date())

    log_path = run.outputs.path("audit_log")
    run.write(
        audit_df.writeStream.format("json")
        .options(**JSON_OPTIONS, path=log_path)
        .partitionBy("date")
    )
    return read_json_lines(spark, log_path, audit_df.schema).select(
        "request_id",
        "timestamp_utc",
        "question_hash",
        "question",
        *STATUS_COLUMNS,
        "row_count"
    )


def stream_privacy_blocks(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_interval: str | None = None,
) -> DataFrame:
    """Maintain hourly counts of requests and privacy blocks by event time, including late-arriving requests."""
    run = StreamRun(
        source_dir,
        Outputs.of(spark, output_dir, "privacy-stream"),
        files_per_batch,
        poll_interval,
    )
    hour_start = timestamp_seconds(
        floor(unix_seconds("requested_at") / SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )
    empty_count, sensitive_count = (
        count_if(col("verdict") == verdict) for verdict in ("empty", "sensitive")
    )
    hourly_df = (
        run.read(ASSISTANT_REQUESTS)
        .select(
            "request_id",
            hour_start.alias("hour_start"),
            check_question_privacy(col("question")).alias("verdict"),
        )
        .transform(without_repeats, "request_id")
        .groupBy("hour_start")
        .agg(
            count("*").alias("requests"),
            empty_count.alias("empty_questions"),
            sensitive_count.alias("sensitive_questions"),
            rounded_percent(empty_count + sensitive_count, count("*")).alias(
                "blocked_pct"
            ),
        )
    )
    return run.keep_current("privacy_blocks", hourly_df, "hour_start")

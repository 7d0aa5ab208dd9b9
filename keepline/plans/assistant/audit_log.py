"""The assistant's audit log, stored as both CSV and JSON Lines."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_distinct

from keepline.concurrency import map_concurrently
from keepline.operators.audit import (
    RECORD_DDL,
    STATUS_COLUMNS,
    build_audit_records,
    record_date,
)
from keepline.sources import files
from keepline.sources.csv_files import read_csv, write_csv
from keepline.sources.json_lines import read_json_lines, write_json_lines
from keepline.sources.outputs import Outputs
from keepline.sources.tables import read_table
from keepline.sources.workspace import checkpoint

_CSV_LOG = "audit_log_csv"
_JSON_LOG = "audit_log_jsonl"
_READERS = {_CSV_LOG: read_csv, _JSON_LOG: read_json_lines}
_WRITERS = {_CSV_LOG: write_csv, _JSON_LOG: write_json_lines}


@dataclass(frozen=True)
class AuditLog:
    """The CSV and JSON Lines logs in ``outputs``, partitioned by UTC date. Concurrent writers are not supported."""

    outputs: Outputs

    def read(self) -> DataFrame:
        return read_json_lines(
            self.outputs.spark, self.outputs.path(_JSON_LOG), RECORD_DDL
        )

    def append(self, records_df: DataFrame) -> None:
        map_concurrently(
            self.outputs.spark,
            lambda log_name: self._write(log_name, records_df),
            _WRITERS,
        )

    def append_new(self, records_df: DataFrame) -> None:
        """Append to each log the records whose ``request_id`` it does not already contain.

        Duplicates of a request share the same date, so only the matching date partitions are read.
        """
        spark = self.outputs.spark
        partitions = {
            f"date={day}"
            for (day,) in records_df.select(record_date()).distinct().collect()
        }

        def append_missing(log_name: str) -> None:
            existing_partitions = partitions.intersection(
                files.list_names(spark, self.outputs.path(log_name))
            )
            paths = [
                self.outputs.path(log_name, partition)
                for partition in existing_partitions
            ]
            new_df = (
                records_df.join(
                    _READERS[log_name](spark, paths, RECORD_DDL), "request_id", "anti"
                )
                if paths
                else records_df
            )
            self._write(
                log_name,
                new_df.withColumn("date", record_date()).hint("rebalance", "date"),
            )

        map_concurrently(spark, append_missing, _WRITERS)

    def _write(self, log_name: str, records_df: DataFrame) -> None:
        _WRITERS[log_name](
            records_df.withColumn("date", record_date()),
            self.outputs.path(log_name),
            "append",
            partition_by="date",
        )


def write_audit_log(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run every request through the privacy filter, routing and SQL guard, and log a redacted record.

    The write is idempotent: each log receives only the requests it is missing, so a rerun never duplicates a
    record, even after a failure between the two writes. The logs also store the reason for each refusal or error.
    """
    records_df = checkpoint(
        build_audit_records(
            read_table(spark, source_dir, "assistant_requests")
        ).distinct()
    )
    AuditLog(Outputs.of(spark, output_dir, "audit")).append_new(records_df)
    return records_df.drop("reason")


def audit_outcome_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize request counts, distinct questions, returned rows and runtimes by audit outcome."""
    records_df = build_audit_records(
        read_table(spark, source_dir, "assistant_requests")
    )
    return (
        records_df.select(
            "request_id",
            *STATUS_COLUMNS,
            "question_hash",
            "row_count",
            "runtime_seconds",
        )
        .distinct()
        .groupBy(*STATUS_COLUMNS)
        .agg(
            count("*").alias("requests"),
            count_distinct("question_hash").alias("distinct_questions"),
            F.sum("row_count").alias("rows_returned"),
            avg("runtime_seconds").alias("avg_runtime_seconds"),
            F.max("runtime_seconds").alias("max_runtime_seconds"),
        )
    )

"""Write cleaned copies of the source tables, with a log of each type of change."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, datediff, lit, xxhash64

from keepline.concurrency import map_concurrently
from keepline.errors import ensure
from keepline.functions.text import trim_to_null
from keepline.operators.cleaning import clean_table, trim_column_names
from keepline.operators.frames import create_literal_df
from keepline.operators.profiling import count_duplicate_rows
from keepline.plans.intake.subscriber_rules import churns_after_30_days
from keepline.settings import SNAPSHOT_DATE
from keepline.sources.outputs import Outputs
from keepline.sources.schemas import BUSINESS_TABLE_NAMES, SUBSCRIBERS
from keepline.sources.tables import read_table, read_tables


def clean_source_tables(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    names: Sequence[str] = (*BUSINESS_TABLE_NAMES, "subscribers_csv"),
) -> DataFrame:
    """Write a cleaned copy of each source table and return the cleaning log.

    Duplicate rows and churn dates that contradict their flag are counted, and the latter are also written to
    a separate table. Neither is corrected, because the data does not show which value is wrong.
    """
    tables = read_tables(spark, source_dir, names)
    writer = Outputs.of(spark, output_dir, "cleaned").apart_from(source_dir)

    def clean_and_log(name: str) -> list[tuple[str, str, int]]:
        raw_df = trim_column_names(tables[name])
        raw_metrics = Observation()
        if name == SUBSCRIBERS.name:
            raw_df = raw_df.observe(raw_metrics, *_id_checksum_aggregates())
        result = clean_table(raw_df, partial(writer.table, name))
        cleaned_df = result.table
        counts = {**result.changes, "duplicate_rows": count_duplicate_rows(cleaned_df)}
        if name == SUBSCRIBERS.name:
            is_preserved = (
                raw_df.columns == cleaned_df.columns
                and raw_metrics.get
                == cleaned_df.agg(*_id_checksum_aggregates()).first().asDict()
            )
            ensure(
                is_preserved,
                "Cleaning changed the rows, columns or ids of the subscribers",
            )
            counts["churn_date_mismatch"] = writer.table(
                "churn_date_mismatches", _find_churn_date_mismatches(cleaned_df)
            ).count()
        return [(name, action, affected) for action, affected in counts.items()]

    log_entries = [
        entry
        for table_log in map_concurrently(spark, clean_and_log, tables)
        for entry in table_log
    ]
    log_df = create_literal_df(
        spark, log_entries, "table_name string, action string, affected bigint"
    )
    return writer.report("cleaning_log", log_df)


def _id_checksum_aggregates() -> list[Column]:
    """Return aggregates for the row count and an order-independent checksum of the subscriber ids."""
    checksum = F.sum(xxhash64(trim_to_null("subscriber_id")).cast("decimal(38,0)"))
    return [count("*").alias("rows"), checksum.cast("string").alias("checksum")]


def _find_churn_date_mismatches(subscribers_df: DataFrame) -> DataFrame:
    days_after_snapshot = datediff("churn_date", lit(SNAPSHOT_DATE)).alias(
        "days_after_snapshot"
    )
    return subscribers_df.filter(churns_after_30_days()).select(
        "subscriber_id",
        "churn_flag_30d",
        "churn_flag_90d",
        "churn_date",
        days_after_snapshot,
    )


def churn_date_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the 30-day churners whose churn date falls after the 30-day horizon."""
    return _find_churn_date_mismatches(
        read_table(spark, source_dir, "subscribers")
    ).drop("churn_flag_30d")

"""End-to-end pipeline from the raw source tables to a verified warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from keepline.concurrency import run_concurrently
from keepline.plans.intake.cleaning import clean_source_tables
from keepline.plans.intake.quality import validate_source_tables
from keepline.plans.intake.warehouse import export_load_files, load_warehouse_tables
from keepline.plans.intake.warehouse_checks import verify_warehouse_churn
from keepline.session import wide_rows
from keepline.sources.outputs import Outputs
from keepline.sources.schemas import BUSINESS_TABLE_NAMES
from keepline.sources.tables import read_tables

_BAND_KEYS = ["analysis", "band_no"]


def refresh_warehouse(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate, clean, export and load the business tables, then reconcile source and warehouse churn metrics.

    Each stage writes to its own directory, which the next stage reads. Validation findings are non-blocking.
    Returns one row per analysis and band. The metrics differ where the load rejected subscribers or tickets.
    """
    read_tables(spark, source_dir)
    writer = Outputs.of(spark, output_dir, "warehouse-refresh")
    cleaned_dir, load_files_dir, warehouse_dir = (
        writer.within(stage).apart_from(source_dir).folder
        for stage in ("cleaned", "load_files", "warehouse")
    )

    def compute_churn_metrics(prefix: str, tables_dir: str) -> DataFrame:
        return verify_warehouse_churn(
            spark, tables_dir, writer.path(f"{prefix}_figures")
        ).select(
            *_BAND_KEYS,
            col("subscribers").alias(f"{prefix}_subscribers"),
            col("churners_30d").alias(f"{prefix}_churners"),
            col("churn_rate_30d_pct").alias(f"{prefix}_rate_pct"),
        )

    def reload_warehouse() -> DataFrame:
        clean_source_tables(spark, source_dir, cleaned_dir, BUSINESS_TABLE_NAMES)
        export_load_files(spark, cleaned_dir, load_files_dir)
        load_warehouse_tables(spark, cleaned_dir, warehouse_dir, load_files_dir)
        return compute_churn_metrics("warehouse", warehouse_dir)

    with wide_rows(spark):
        warehouse_df, source_df, _ = run_concurrently(
            spark,
            reload_warehouse,
            lambda: compute_churn_metrics("source", source_dir),
            lambda: validate_source_tables(
                spark, source_dir, writer.path("validation")
            ),
        )
    count_columns = [
        "source_subscribers",
        "source_churners",
        "warehouse_subscribers",
        "warehouse_churners",
    ]
    counts_match = expr(
        "source_subscribers = warehouse_subscribers and source_churners = warehouse_churners"
    )
    return writer.report(
        "comparison",
        source_df.join(warehouse_df, _BAND_KEYS, "full")
        .fillna(0, count_columns)
        .withColumn("agrees", counts_match),
    )

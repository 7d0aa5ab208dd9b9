"""Profile the raw source tables, before any cleaning."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType, StringType

from keepline.concurrency import map_concurrently, run_concurrently
from keepline.functions.sql_text import sql_cast_double
from keepline.models.targets import LEAKAGE_COLUMNS
from keepline.operators.distribution import STATISTICS, describe
from keepline.operators.frames import (
    columns_of,
    create_literal_df,
    melt,
    union_labelled,
)
from keepline.operators.profiling import (
    column_profile,
    estimate_cardinality,
    most_frequent_values,
    table_profile,
    value_counts,
)
from keepline.sources.outputs import Outputs
from keepline.sources.schemas import BUSINESS_TABLES, SUBSCRIBERS, TableSpec
from keepline.sources.tables import read_table, read_tables

CHURN_FLAGS = ("churn_flag_30d", "churn_flag_90d")
LARGE_TABLES = ("subscribers", "service_requests", "network_sites")
TOP_VALUES = 20


def profile_source_tables(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile every column of the six business tables: data type, null count and exact distinct count.

    Also writes the per-table summary, which expected subscriber fields were found, the distribution of the
    churn flags, and the columns that would cause target leakage.
    """
    tables = read_tables(spark, source_dir)
    writer = Outputs.of(spark, output_dir, "profile")
    subscribers_df = tables[SUBSCRIBERS.name]

    field_statuses = [
        (name, "FOUND" if name in subscribers_df.columns else "MISSING")
        for name in SUBSCRIBERS.columns
    ]
    extra_reports = {
        "table_summary": _summarise(tables),
        "expected_fields": create_literal_df(
            spark, field_statuses, "column_name string, status string"
        ),
        "leakage_candidates": create_literal_df(
            spark, LEAKAGE_COLUMNS.items(), "column_name string, reason string"
        ),
    }
    if flag_columns := [name for name in CHURN_FLAGS if name in subscribers_df.columns]:
        extra_reports["churn_flag_distribution"] = value_counts(
            subscribers_df, flag_columns
        )
    profile_df, _ = run_concurrently(
        spark,
        lambda: writer.report("column_profile", column_profile(tables)),
        lambda: writer.reports(extra_reports),
    )
    return profile_df


def table_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the rows, columns, duplicate rows, distinct keys and missing values of each business table."""
    return _summarise(read_tables(spark, source_dir))


def _summarise(tables: Mapping[str, DataFrame]) -> DataFrame:
    def profile_table(spec: TableSpec) -> tuple[str, DataFrame]:
        return spec.name, table_profile(tables[spec.name], spec.key)

    profiles = dict(
        map_concurrently(
            tables[SUBSCRIBERS.name].sparkSession, profile_table, BUSINESS_TABLES
        )
    )
    return union_labelled(profiles, "table_name").drop("missing_keys", "duplicate_keys")


def top_category_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the 20 most frequent values, including null, of every string column in the subscribers table."""
    subscribers_df = read_table(spark, source_dir, "subscribers")
    top_values_df = most_frequent_values(
        subscribers_df, columns_of(subscribers_df, StringType), TOP_VALUES
    )
    return top_values_df.select(
        "column_name", "value_rank", "category_value", "row_count", "share_pct"
    )


def numeric_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Describe every numeric subscriber column: count, mean, standard deviation, min, max and exact quartiles."""
    subscribers_df = read_table(spark, source_dir, "subscribers")
    numeric_exprs = {
        name: sql_cast_double(name) for name in columns_of(subscribers_df, NumericType)
    }
    # Add one null row per column so that every column is listed even when the table is empty.
    placeholders_df = create_literal_df(
        spark,
        [(name, None) for name in numeric_exprs],
        "column_name string, value double",
    )
    melted_df = melt(subscribers_df, numeric_exprs, "column_name", "value").unionByName(
        placeholders_df
    )
    return describe(melted_df, "value", ["column_name"]).select(
        "column_name", "value_count", *STATISTICS
    )


def approx_column_cardinality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the distinct count of every column of the large tables, without shuffling their rows."""
    tables = read_tables(spark, source_dir, LARGE_TABLES)
    return union_labelled(
        {name: estimate_cardinality(df) for name, df in tables.items()}, "table_name"
    )

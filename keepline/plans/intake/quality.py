"""Data-quality checks on the raw source tables. Checks report issues without modifying the data."""

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, count_distinct, sort_array

from keepline.concurrency import map_concurrently, run_concurrently
from keepline.functions.text import trim_to_null
from keepline.models.targets import LEAKAGE_COLUMNS
from keepline.operators.frames import create_literal_df, union_all, union_labelled
from keepline.operators.profiling import (
    count_duplicate_rows,
    missingness,
    table_profile,
)
from keepline.operators.rates import churn_measures
from keepline.operators.rules import Rule, Severity, evaluate_rules
from keepline.operators.tickets import (
    count_unmatched_tickets,
    filter_unmatched_subscribers,
)
from keepline.plans.intake.subscriber_rules import consistency_rules, range_rules
from keepline.sources.outputs import Outputs
from keepline.sources.schemas import (
    BUSINESS_TABLES,
    NETWORK_SITES,
    SERVICE_REQUESTS,
    SUBSCRIBERS,
    TableSpec,
)
from keepline.sources.tables import read_table, read_tables


def validate_source_tables(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all data-quality rules on the business tables and return one row per table and check.

    Writes the check results with detail messages, those that need review as ``issues``, the missingness
    of every column, the circles missing from each table, and a summary with class balance and leakage columns.
    """
    tables = read_tables(spark, source_dir)
    writer = Outputs.of(spark, output_dir, "validation")
    subscribers_df = tables[SUBSCRIBERS.name]

    missingness_df = union_labelled(
        {name: missingness(df) for name, df in tables.items()}, "table_name"
    )
    missingness_df, missing_circles_df, class_balance = run_concurrently(
        spark,
        lambda: writer.report("missingness", missingness_df),
        lambda: writer.report("missing_circles", _find_missing_circles(tables)),
        subscribers_df.agg(*churn_measures()).first,
    )
    table_results = map_concurrently(
        spark,
        lambda spec: union_all(
            _run_table_checks(spec, tables, missingness_df, missing_circles_df)
        ),
        BUSINESS_TABLES,
    )
    checks_df = writer.report(
        "checks", union_labelled(dict(zip(tables, table_results)), "table_name")
    )

    writer.reports(
        {"issues": checks_df.filter(col("status") == "REVIEW").drop("status")}
    )
    writer.json(
        "summary",
        {
            "checks_per_status": {
                "PASS": 0,
                "REVIEW": 0,
                **dict(checks_df.groupBy("status").count().collect()),
            },
            "class_balance": class_balance.asDict(),
            "leakage_columns": [
                name for name in LEAKAGE_COLUMNS if name in subscribers_df.columns
            ],
        },
    )
    return checks_df.drop("detail")


def _distinct_circles(df: DataFrame) -> DataFrame:
    return (
        df.select("circle")
        .distinct()
        .select(trim_to_null("circle").alias("circle"))
        .dropna()
    )


def _find_missing_circles(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return, per ``table_name``, the circles that have subscribers but no row in that table."""
    expected_df = _distinct_circles(tables[SUBSCRIBERS.name])
    tables_to_check = {
        name: df for name, df in tables.items() if _requires_circle_coverage(name, df)
    }
    return union_labelled(
        {
            name: expected_df.subtract(_distinct_circles(df))
            for name, df in tables_to_check.items()
        },
        "table_name",
    )


def _requires_circle_coverage(name: str, df: DataFrame) -> bool:
    return name != SUBSCRIBERS.name and "circle" in df.columns


def _run_table_checks(
    spec: TableSpec,
    tables: Mapping[str, DataFrame],
    missingness_df: DataFrame,
    missing_circles_df: DataFrame,
) -> Iterator[DataFrame]:
    """Yield the results of all rules that apply to the table described by ``spec``."""
    df = tables[spec.name]
    is_current_table = col("table_name") == spec.name
    yield _check_duplicates(spec, df)
    yield _check_empty_columns(missingness_df.filter(is_current_table))
    if _requires_circle_coverage(spec.name, df):
        yield _check_circle_coverage(missing_circles_df.filter(is_current_table))
    if spec is SUBSCRIBERS:
        yield evaluate_rules(df, consistency_rules() + range_rules(df))
    if spec is SERVICE_REQUESTS:
        unmatched_count_df = count_unmatched_tickets(
            df.dropna(subset="subscriber_id"), tables[SUBSCRIBERS.name]
        )
        description = "tickets name a subscriber who does not exist"
        rule = Rule(
            "unknown_subscriber",
            Severity.CRITICAL,
            F.sum("unmatched_rows"),
            description,
        )
        yield evaluate_rules(unmatched_count_df, [rule])


def _check_duplicates(spec: TableSpec, df: DataFrame) -> DataFrame:
    rules = [
        Rule(
            "duplicate_rows",
            Severity.HIGH,
            F.sum("duplicate_rows"),
            "rows repeat another exactly",
        )
    ]
    if spec not in (SUBSCRIBERS, NETWORK_SITES):
        duplicate_count_df = create_literal_df(
            df.sparkSession, [(count_duplicate_rows(df),)], "duplicate_rows bigint"
        )
        return evaluate_rules(duplicate_count_df, rules)
    (key,) = spec.key
    rules += [
        Rule(
            "missing_key",
            Severity.CRITICAL,
            F.sum("missing_keys"),
            f"rows have no {key}",
        ),
        Rule(
            "duplicate_key",
            Severity.CRITICAL,
            F.sum("duplicate_keys"),
            f"rows repeat a {key}",
        ),
    ]
    return evaluate_rules(table_profile(df, spec.key), rules)


def _check_empty_columns(missingness_df: DataFrame) -> DataFrame:
    empty_columns_df = missingness_df.filter(col("missing_count") == col("row_count"))
    column_names = sort_array(collect_list("column_name"))
    rule = Rule(
        "empty_columns",
        Severity.MEDIUM,
        count("*"),
        "columns hold no value",
        column_names,
    )
    return evaluate_rules(empty_columns_df, [rule])


def _check_circle_coverage(missing_circles_df: DataFrame) -> DataFrame:
    circle_names = sort_array(collect_list("circle"))
    rule = Rule(
        "missing_circles",
        Severity.MEDIUM,
        count("*"),
        "circles with subscribers are absent",
        circle_names,
    )
    return evaluate_rules(missing_circles_df, [rule])


def subscriber_logic_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the subscriber rows whose flags, dates and counts contradict each other."""
    return evaluate_rules(
        read_table(spark, source_dir, "subscribers"), consistency_rules()
    ).drop("detail")


def subscriber_range_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the values outside the allowed range of each numeric subscriber column."""
    subscribers_df = read_table(spark, source_dir, "subscribers")
    return evaluate_rules(subscribers_df, range_rules(subscribers_df)).drop("detail")


def orphan_service_requests(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the subscriber ids, including null, that have tickets but no subscriber row.

    Writes the list and the totals of matched and unmatched ticket rows.
    """
    tickets_df = read_table(spark, source_dir, "service_requests")
    subscribers_df = read_table(spark, source_dir, "subscribers")
    writer = Outputs.of(spark, output_dir, "orphans")

    ticket_stats_df = tickets_df.groupBy("subscriber_id").agg(
        count("*").alias("row_count"),
        count_distinct("sr_id").alias("tickets"),
        F.min("raised_date").alias("first_raised"),
        F.max("raised_date").alias("last_raised"),
    )
    orphans_df = writer.table(
        "orphans", filter_unmatched_subscribers(ticket_stats_df, subscribers_df)
    )
    unmatched_count = orphans_df.agg(F.sum("row_count")).first()[0] or 0
    writer.json(
        "totals",
        {
            "matched_rows": tickets_df.count() - unmatched_count,
            "unmatched_rows": unmatched_count,
        },
    )
    return orphans_df

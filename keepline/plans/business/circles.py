"""Churn, company KPIs, targets and infrastructure per circle (service region).

Large tables are aggregated by circle first, so each join involves only a few rows per circle.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_if,
    desc,
    try_divide,
    zeroifnull,
)

from keepline.functions.ratios import rounded_difference, rounded_percent
from keepline.functions.text import trim_to_null
from keepline.operators.cleaning import normalize_text_columns
from keepline.operators.ordering import (
    number_rows_single_partition,
    number_rows,
    top_rows,
)
from keepline.operators.rates import CHURN_FLAG, churn_measures
from keepline.plans.business.customers import read_labelled_subscribers
from keepline.sources.tables import read_table

REGION_COLUMNS = ("circle", "circle_code", "zone")
TOP_CIRCLES = 10
MONTHLY_VOLUMES = (
    "closing_base",
    "gross_adds",
    "churned_subscribers",
    "net_adds",
    "port_in_requests",
    "port_out_requests",
    "complaints_logged",
)


def _read_latest_month_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the KPIs for the latest month company-wide. Circles with no data for that month are omitted."""
    kpis_df = read_table(spark, source_dir, "circle_monthly_kpi")
    return kpis_df.filter(
        col("month_end") == kpis_df.select(F.max("month_end")).scalar()
    )


def region_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank circles by subscriber churn rate and include their latest KPIs, churn ceilings and budgets."""
    subscriber_metrics_df = (
        normalize_text_columns(
            read_labelled_subscribers(spark, source_dir), *REGION_COLUMNS
        )
        .groupBy(*REGION_COLUMNS)
        .agg(
            *churn_measures(),
            avg("arpu_last_month_inr").alias("avg_arpu_inr"),
            avg("complaints_6m").alias("avg_complaints_6m"),
            avg("unresolved_complaints").alias("avg_unresolved_complaints"),
            avg("avg_sinr_db").alias("avg_sinr_db"),
            avg("site_congestion_score").alias("avg_congestion_score"),
        )
    )
    latest_kpis_df = _read_latest_month_kpis(spark, source_dir).select(
        "circle",
        "closing_base",
        "churned_subscribers",
        col("monthly_churn_pct").alias("latest_kpi_churn_pct"),
        col("arpu_inr").alias("latest_kpi_arpu_inr"),
        "port_out_requests",
        "complaints_logged",
    )
    targets_df = read_table(spark, source_dir, "circle_targets").select(
        "circle",
        "churn_ceiling_fy27_pct",
        "retention_budget_lakh",
        "budget_utilised_lakh",
        trim_to_null("review_status").alias("review_status"),
    )
    ceiling_gap = rounded_difference("latest_kpi_churn_pct", "churn_ceiling_fy27_pct")
    scorecard_df = (
        subscriber_metrics_df.join(latest_kpis_df, "circle", "left")
        .join(targets_df, "circle", "left")
        .withColumn("above_churn_ceiling_pct_points", ceiling_gap)
    )
    sort_order = [
        desc("churn_rate_30d_pct"),
        desc("latest_kpi_churn_pct"),
        *map(asc_nulls_last, REGION_COLUMNS),
    ]
    ranked_df = number_rows(scorecard_df, sort_order, "sample_churn_rank")
    return ranked_df.select(col("sample_churn_rank").cast("int"), *scorecard_df.columns)


def top_churn_circles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the ten circles with the highest churn rate among distinct subscribers."""
    subscribers_df = (
        read_labelled_subscribers(spark, source_dir)
        .select("subscriber_id", "circle", CHURN_FLAG)
        .distinct()
    )
    rates_df = (
        normalize_text_columns(subscribers_df, "circle")
        .groupBy("circle")
        .agg(*churn_measures())
        .dropna(subset="circle")
    )
    top_circles_df = top_rows(
        rates_df, [desc("churn_rate_30d_pct"), "circle"], TOP_CIRCLES, "churn_rank"
    )
    return top_circles_df.select("churn_rank", *rates_df.columns)


def circle_infrastructure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate radio site metrics by circle and join the latest reported churn rate."""
    site_count = count("*")
    congested_count = count_if("congestion_flag")
    site_metrics_df = (
        normalize_text_columns(read_table(spark, source_dir, "network_sites"), "circle")
        .groupBy("circle")
        .agg(
            site_count.alias("site_count"),
            zeroifnull(F.sum("subscribers_served")).alias("subscribers_served"),
            avg("prb_utilisation_pct").alias("avg_prb_utilisation_pct"),
            avg("avg_sinr_db").alias("avg_site_sinr_db"),
            avg("drop_call_rate_pct").alias("avg_site_drop_call_pct"),
            avg("avg_throughput_mbps").alias("avg_throughput_mbps"),
            congested_count.alias("congested_sites"),
            rounded_percent(congested_count, site_count).alias("congested_site_pct"),
        )
        .dropna(subset="circle")
    )
    latest_churn = col("monthly_churn_pct").alias("latest_kpi_churn_pct")
    return site_metrics_df.join(
        _read_latest_month_kpis(spark, source_dir).select("circle", latest_churn),
        "circle",
        "left",
    )


def monthly_churn_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate circle KPIs into a company-wide monthly trend, weighting churn and ARPU by subscriber base."""
    totals = {name: zeroifnull(F.sum(name)) for name in MONTHLY_VOLUMES}
    revenue = zeroifnull(F.sum(col("arpu_inr") * col("closing_base")))
    return (
        read_table(spark, source_dir, "circle_monthly_kpi")
        .groupBy("month_end")
        .agg(
            *(total.alias(name) for name, total in totals.items()),
            rounded_percent(
                totals["churned_subscribers"], totals["closing_base"]
            ).alias("weighted_churn_pct"),
            try_divide(revenue, totals["closing_base"]).alias("weighted_arpu_inr"),
            (totals["port_in_requests"] - totals["port_out_requests"]).alias(
                "net_porting"
            ),
        )
    )


def latest_circle_kpi(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank the circles with KPIs for the latest month by that month's churn rate."""
    sort_order = [desc("monthly_churn_pct"), "circle"]
    return number_rows_single_partition(
        _read_latest_month_kpis(spark, source_dir), sort_order, "churn_rank"
    ).select(
        "circle",
        "churn_rank",
        "month_end",
        "monthly_churn_pct",
        "arpu_inr",
        "port_out_requests",
        "complaints_logged",
    )


def circle_target_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank circles by how much their churn rate exceeds the annual ceiling."""
    gap_col = "gap_vs_ceiling_pct_points"
    targets_df = normalize_text_columns(
        read_table(spark, source_dir, "circle_targets"), "review_status"
    )
    gaps_df = targets_df.withColumn(
        gap_col, rounded_difference("churn_actual_pct", "churn_ceiling_fy27_pct")
    )
    return number_rows_single_partition(
        gaps_df, [desc(gap_col), "circle"], "gap_rank"
    ).select(
        "circle",
        "gap_rank",
        "churn_actual_pct",
        "churn_ceiling_fy27_pct",
        gap_col,
        "review_status",
    )

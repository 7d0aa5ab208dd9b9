"""Generate all business reports, headline metrics and standard chart data in one run."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from keepline.concurrency import map_concurrently, run_concurrently
from keepline.operators.frames import create_literal_df, union_labelled
from keepline.operators.ordering import number_rows_single_partition
from keepline.operators.rates import CHURN_FLAG, Dimension, churn_by
from keepline.plans.business import care, circles, customers, segments
from keepline.sources.csv_files import read_csv
from keepline.sources.outputs import Outputs
from keepline.sources.tables import read_tables, require_columns

SOURCES = (
    "subscribers",
    "service_requests",
    "network_sites",
    "circle_monthly_kpi",
    "circle_targets",
)

REPORTS = {
    "region_scorecard": circles.region_scorecard,
    "monthly_churn_trend": circles.monthly_churn_trend,
    "tenure_churn": customers.tenure_churn,
    "complaint_churn": care.complaint_churn,
    "service_request_churn": care.service_request_churn,
    "ticket_category_churn": care.ticket_category_churn,
    "network_quality_churn": customers.network_quality_churn,
    "circle_infrastructure": circles.circle_infrastructure,
    "customer_pattern_churn": customers.customer_pattern_churn,
    "churn_reason_shares": customers.churn_reason_shares,
    "churn_correlations": customers.churn_correlations,
}

BAND_CHARTS = {
    "churn_by_tenure": segments.TENURE,
    "churn_by_complaints": segments.COMPLAINTS,
    "churn_by_unresolved_complaints": segments.UNRESOLVED_COMPLAINTS,
    "churn_by_signal_quality": segments.SIGNAL,
    "churn_by_congestion": segments.CONGESTION,
    "churn_by_dropped_calls": segments.DROPPED_CALLS,
    "churn_by_arpu": segments.ARPU,
    "churn_by_days_since_recharge": segments.DAYS_SINCE_RECHARGE,
}
CHARTED_REPORTS = ("region_scorecard", "monthly_churn_trend", "churn_correlations")
BARS_PER_RANKING = 10
HEADLINES_PER_RANKING = 5


def run_business_analysis(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the eleven business reports as CSV and return a manifest with one row per written report.

    Also writes the headline metrics, the chart data and the chart manifest.
    """
    subscribers_df = require_columns(
        read_tables(spark, source_dir, SOURCES)["subscribers"],
        [CHURN_FLAG],
        "subscribers",
    )
    writer = Outputs.of(spark, output_dir, "business-analysis")

    def write_report(name: str) -> DataFrame:
        report_df = REPORTS[name](spark, source_dir)
        return writer.report(
            name,
            report_df,
            [column for column in report_df.columns if column.endswith("_rank")],
        )

    def write_charts() -> None:
        chart_df = writer.report(
            "chart_data",
            _build_chart_data(subscribers_df, reports),
            ["chart", "position"],
        )
        writer.reports(
            {
                "chart_manifest": chart_df.groupBy("chart").agg(
                    count("*").alias("points")
                )
            }
        )

    reports = dict(zip(REPORTS, map_concurrently(spark, write_report, REPORTS)))
    manifest_df, _, _ = run_concurrently(
        spark,
        lambda: writer.report("manifest", _build_manifest(reports, writer)),
        lambda: writer.json(
            "headlines",
            _build_headlines(customers.overall_churn(spark, source_dir), reports),
        ),
        write_charts,
    )
    return manifest_df


def _build_manifest(reports: Mapping[str, DataFrame], writer: Outputs) -> DataFrame:
    def build_manifest_row(name: str) -> tuple:
        written_df = read_csv(writer.spark, writer.path(name), reports[name].schema)
        total_subscribers = (
            F.sum("subscribers") if "subscribers" in written_df.columns else lit(None)
        )
        return (
            name,
            *written_df.agg(count("*"), total_subscribers).first(),
            writer.path(name),
        )

    ddl = "report string, row_count bigint, subscribers_total bigint, folder string"
    return create_literal_df(
        writer.spark, map_concurrently(writer.spark, build_manifest_row, reports), ddl
    )


def _get_worst_regions(scorecard_df: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` highest-churn regions, excluding the few rows with a null circle, code or zone."""
    return (
        scorecard_df.dropna(subset=list(circles.REGION_COLUMNS))
        .orderBy("sample_churn_rank")
        .limit(top_n)
    )


def _build_headlines(overall_df: DataFrame, reports: Mapping[str, DataFrame]) -> dict:
    worst_regions_df = _get_worst_regions(
        reports["region_scorecard"], HEADLINES_PER_RANKING
    )
    top_correlations_df = (
        reports["churn_correlations"]
        .orderBy("strength_rank")
        .limit(HEADLINES_PER_RANKING)
    )
    return {
        "overall": overall_df.first().asDict(),
        "worst_circles": list(
            map(
                Row.asDict,
                worst_regions_df.select(
                    "circle", "subscribers", "churn_rate_30d_pct"
                ).collect(),
            )
        ),
        "strongest_correlations": list(
            map(
                Row.asDict,
                top_correlations_df.select("feature", "correlation").collect(),
            )
        ),
    }


def business_chart_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the data points of the eleven standard churn charts, numbered in display order for a BI tool."""
    reports = {name: REPORTS[name](spark, source_dir) for name in CHARTED_REPORTS}
    return _build_chart_data(
        customers.read_labelled_subscribers(spark, source_dir), reports
    )


def _build_chart_data(
    subscribers_df: DataFrame, reports: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per data point with ``chart``, ``position``, ``label`` and ``value`` columns."""

    def build_series(
        df: DataFrame, order_col: str, label_col: str, value_col: str
    ) -> DataFrame:
        return number_rows_single_partition(df, [order_col], "position").select(
            "position",
            col(label_col).cast("string").alias("label"),
            col(value_col).alias("value"),
        )

    worst_regions_df = _get_worst_regions(reports["region_scorecard"], BARS_PER_RANKING)
    top_correlations_df = reports["churn_correlations"].filter(
        col("strength_rank") <= BARS_PER_RANKING
    )
    series = {
        "worst_circles": build_series(
            worst_regions_df, "sample_churn_rank", "circle", "churn_rate_30d_pct"
        ),
        "monthly_churn": build_series(
            reports["monthly_churn_trend"],
            "month_end",
            "month_end",
            "weighted_churn_pct",
        ),
        "strongest_correlations": build_series(
            top_correlations_df, "strength_rank", "feature", "correlation"
        ),
    }
    dimensions = [
        Dimension.banded(chart, bands, list_empty=True)
        for chart, bands in BAND_CHARTS.items()
    ]
    band_charts_df = churn_by(subscribers_df, dimensions).select(
        col("analysis").alias("chart"),
        col("band_order").alias("position"),
        coalesce("segment", lit("Unknown")).alias("label"),
        col("churn_rate_30d_pct").alias("value"),
    )
    return union_labelled(series, "chart").unionByName(band_charts_df)

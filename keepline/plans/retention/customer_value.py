"""Estimate each distinct subscriber's annual value and summarise its distribution."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    grouping,
    lit,
    percentile_approx,
    when,
)

from keepline.concurrency import run_concurrently
from keepline.functions.text import trim_to_null
from keepline.operators.distribution import QUARTILES, STATISTICS, describe
from keepline.operators.rates import CHURN_FLAG
from keepline.operators.value import (
    BAND,
    BASIS,
    PROXY,
    SOURCE,
    VALUE_SOURCES,
    ValueEdges,
    monthly_basis,
    revenue_proxy,
    value_source,
)
from keepline.sources.outputs import Outputs
from keepline.sources.tables import read_table
from keepline.sources.workspace import checkpoint

# An observed lifetime value (monetary value beyond the snapshot date) would be preferable to a proxy. A column
# is a candidate if its name contains both a monetary and a time horizon keyword, or a common abbreviation.
MONEY_WORDS = frozenset(
    {"income", "margin", "profit", "revenue", "spend", "value", "worth"}
)
HORIZON_WORDS = frozenset(
    {"cumulative", "forward", "future", "lifetime", "next", "remaining"}
)
ABBREVIATIONS = frozenset({"cltv", "clv", "ltv"})

# Passed through to the value table when present in the source.
CONTEXT_COLUMNS = (
    "circle",
    "tenure_months",
    "plan_type",
    "plan_price_inr",
    *VALUE_SOURCES,
    "recharge_count_6m",
    "avg_recharge_gap_days",
    "days_since_last_recharge",
    "churn_flag_30d",
    "churn_flag_90d",
)

# The relative rank error of an approximate quartile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def suggests_lifetime_value(column: str) -> bool:
    words = {
        word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+(?![a-z])", column)
    }
    return bool(
        words & ABBREVIATIONS or (words & MONEY_WORDS and words & HORIZON_WORDS)
    )


def compute_subscriber_values(subscribers: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the monthly value basis, its source and the annual revenue proxy for each distinct subscriber."""
    return subscribers.select(
        "subscriber_id", monthly_basis(), value_source(), revenue_proxy(), *extra_cols
    ).distinct()


def prepare_customer_value(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each subscriber's annual revenue proxy and quartile value band.

    Writes the value table, the band edges for downstream jobs, and summaries by source and by band.
    """
    subscribers = read_table(spark, source_dir, "subscribers", requires=VALUE_SOURCES)
    writer = Outputs.of(spark, output_dir, "customer-value")

    edges = ValueEdges.fit(compute_subscriber_values(subscribers))
    edges.save(spark, writer.folder)
    ltv_cols = list(filter(suggests_lifetime_value, subscribers.columns))
    writer.json(
        "lifetime_value_search",
        {"observed_value_available": bool(ltv_cols), "columns": ltv_cols},
    )

    context_cols = [name for name in CONTEXT_COLUMNS if name in subscribers.columns]
    values_df = writer.table(
        "customer_value",
        compute_subscriber_values(subscribers, *context_cols).withColumn(
            BAND, edges.band()
        ),
    )

    def write_statistics() -> None:
        statistics = writer.report("proxy_statistics", _proxy_statistics(values_df))
        writer.reports(
            {
                "source_counts": statistics.filter(col(SOURCE) != "All").select(
                    SOURCE, "customers"
                )
            }
        )

    run_concurrently(
        spark,
        write_statistics,
        lambda: writer.reports({"band_summary": _band_summary(values_df)}),
    )
    return values_df.drop(*context_cols)


def value_band_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarise the customer count, revenue and churn rate of each value band."""
    subscribers = read_table(spark, source_dir, "subscribers")
    values_df = checkpoint(
        compute_subscriber_values(subscribers, CHURN_FLAG).select(
            BASIS, PROXY, CHURN_FLAG
        )
    )
    return _band_summary(values_df.withColumn(BAND, ValueEdges.fit(values_df).band()))


def _band_summary(values_df: DataFrame) -> DataFrame:
    churn_count = count_if(CHURN_FLAG) if CHURN_FLAG in values_df.columns else lit(None)
    summary_df = values_df.groupBy(BAND).agg(
        count("*").alias("customers"),
        avg(BASIS).alias("avg_monthly_value_inr"),
        (100 * churn_count / count("*")).alias("churn_30d_pct"),
    )
    return summary_df.join(describe(values_df, PROXY, [BAND]), BAND).select(
        BAND,
        "customers",
        "avg_monthly_value_inr",
        col("mean_value").alias("avg_revenue_proxy_12m_inr"),
        col("q50").alias("median_revenue_proxy_12m_inr"),
        "churn_30d_pct",
    )


def value_proxy_statistics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return summary statistics for the revenue proxy, by value source and overall."""
    return _proxy_statistics(
        compute_subscriber_values(read_table(spark, source_dir, "subscribers"))
    )


def _proxy_statistics(values_df: DataFrame) -> DataFrame:
    exploded_df = values_df.select(
        PROXY, explode(array(SOURCE, lit("All"))).alias(SOURCE)
    )
    return describe(exploded_df, PROXY, [SOURCE]).select(
        SOURCE,
        col("row_count").alias("customers"),
        (col("row_count") - col("value_count")).alias("missing_count"),
        "negative_count",
        "zero_count",
        *STATISTICS,
    )


def approx_value_quartiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the value band edges, overall and per circle, using mergeable quantile sketches."""
    subscribers = read_table(spark, source_dir, "subscribers")
    values_df = subscribers.select(
        "subscriber_id", trim_to_null("circle").alias("circle"), revenue_proxy()
    ).distinct()
    estimates = (
        values_df.dropna(subset=PROXY)
        .rollup("circle")
        .agg(
            when(grouping("circle") == 1, "all").otherwise("circle").alias("scope"),
            count("*").alias("customers"),
            percentile_approx(PROXY, list(QUARTILES.values()), QUANTILE_ACCURACY).alias(
                "quartiles"
            ),
        )
        .filter((col("scope") == "all") | col("circle").isNotNull())
    )
    quartile_cols = (
        col("quartiles")[index].alias(name) for index, name in enumerate(QUARTILES)
    )
    return estimates.select("scope", "circle", "customers", *quartile_cols)

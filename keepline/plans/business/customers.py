"""Churn reports by subscriber attributes. Rows are counted as stored, without deduplication."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    covar_pop,
    desc,
    isnull,
    stddev_pop,
    try_divide,
    when,
)
from pyspark.sql.types import NumericType

from keepline.functions.ratios import rounded_percent
from keepline.functions.sql_text import sql_cast_double
from keepline.functions.text import trim_to_null
from keepline.operators.frames import columns_of, melt
from keepline.operators.ordering import number_rows_single_partition, number_rows
from keepline.operators.rates import CHURN_FLAG, Dimension, churn_by
from keepline.plans.business import segments
from keepline.sources.tables import read_table

# Numeric columns excluded from the correlation ranking.
UNRANKED_FEATURES = (
    "plan_validity_days",
    "arpu_6m_avg_inr",
    "data_gb_3m_avg",
    "sms_count_last_month",
    "num_services",
)


def read_labelled_subscribers(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "subscribers", requires=[CHURN_FLAG])


def overall_churn(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the 30-day and 90-day churn rates and the class imbalance ratio that training must account for."""
    total_subscribers = count("*")
    churners_30d = count_if(CHURN_FLAG)
    churners_90d = count_if("churn_flag_90d")
    return read_labelled_subscribers(spark, source_dir).agg(
        total_subscribers.alias("total_subscribers"),
        churners_30d.alias("churners_30d"),
        rounded_percent(churners_30d, total_subscribers).alias("churn_rate_30d_pct"),
        churners_90d.alias("churners_90d"),
        count_if(isnull("churn_flag_90d")).alias("unknown_90d"),
        rounded_percent(churners_90d, total_subscribers).alias("churn_rate_90d_pct"),
        try_divide(count_if(~col(CHURN_FLAG)), churners_30d).alias("imbalance_ratio"),
    )


def tenure_churn(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute churn rates by tenure band; null and negative tenures fall into a final, unlabelled band."""
    tenure_dimension = Dimension.banded("Tenure", segments.TENURE, list_empty=True)
    rates_df = churn_by(
        read_labelled_subscribers(spark, source_dir), [tenure_dimension]
    )
    return rates_df.drop("analysis").withColumnRenamed("segment", "tenure_band")


def network_quality_churn(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute churn rates by signal quality, site congestion and dropped calls."""
    dimensions = [
        Dimension.banded("SINR quality", segments.SIGNAL, list_empty=True),
        Dimension.banded("Congestion score", segments.CONGESTION, list_empty=True),
        Dimension.banded("Drop-call rate", segments.DROPPED_CALLS, list_empty=True),
    ]
    return churn_by(read_labelled_subscribers(spark, source_dir), dimensions)


def customer_pattern_churn(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute churn rates across nine spending, recharge, plan and service dimensions."""
    dimensions = [
        Dimension.banded("ARPU band", segments.ARPU, list_empty=True),
        Dimension.banded(
            "Average recharge gap", segments.RECHARGE_GAP, list_empty=True
        ),
        Dimension.banded(
            "Days since last recharge", segments.DAYS_SINCE_RECHARGE, list_empty=True
        ),
        Dimension.banded("Payment failures", segments.PAYMENT_FAILURES),
        Dimension.by_value("Plan type", trim_to_null("plan_type")),
        Dimension.by_value("5G active", _flag_label("is_5g_active")),
        Dimension.by_value("Autopay enabled", _flag_label("autopay_enabled")),
        Dimension.by_value("Family plan", _flag_label("family_plan_flag")),
        Dimension.by_value("Number of services", col("num_services")),
    ]
    return churn_by(read_labelled_subscribers(spark, source_dir), dimensions).drop(
        "band_order"
    )


def _flag_label(column_name: str) -> Column:
    return when(col(column_name), "True").when(~col(column_name), "False")


def churn_reason_shares(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank churn reasons by their share of all reported reasons."""
    with_reason_df = read_table(spark, source_dir, "subscribers").dropna(
        subset="churn_reason"
    )
    reason_counts_df = with_reason_df.groupBy(
        trim_to_null("churn_reason").alias("churn_reason")
    ).agg(count("*").alias("customers"))
    # Reasons include free text, so their cardinality grows with the number of subscribers.
    ranked_df = number_rows(
        reason_counts_df.dropna(), [desc("customers"), "churn_reason"], "reason_rank"
    )
    return ranked_df.select(
        "churn_reason",
        col("reason_rank").cast("int"),
        "customers",
        rounded_percent(
            "customers", ranked_df.select(F.sum("customers")).scalar()
        ).alias("share_pct"),
    )


def churn_correlations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank numeric features by absolute Pearson correlation with churn, using each feature's non-null rows."""
    subscribers_df = read_labelled_subscribers(spark, source_dir)
    feature_columns = [
        name
        for name in columns_of(subscribers_df, NumericType)
        if name not in UNRANKED_FEATURES
    ]
    value_exprs = {name: sql_cast_double(name) for name in feature_columns}
    unpivoted_df = melt(
        subscribers_df,
        value_exprs,
        "feature",
        "value",
        keep=[f"double({CHURN_FLAG}) as churned"],
    )

    # Spark's corr() raises an error in ANSI mode when either column is constant.
    correlation = try_divide(
        covar_pop("value", "churned"), stddev_pop("value") * stddev_pop("churned")
    )
    correlations_df = (
        unpivoted_df.dropna()
        .groupBy("feature")
        .agg(
            correlation.alias("correlation"),
            F.abs(correlation).alias("absolute_correlation"),
            count("*").alias("non_missing_rows"),
            (F.min("value") < F.max("value")).alias("varies"),
        )
        .filter("varies")
    )
    ranked_df = number_rows_single_partition(
        correlations_df, [desc("absolute_correlation"), "feature"], "strength_rank"
    )
    return ranked_df.select(
        "feature",
        "strength_rank",
        "correlation",
        "absolute_correlation",
        "non_missing_rows",
    )

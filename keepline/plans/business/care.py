"""Churn reports by complaints and customer care tickets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lit

from keepline.functions.ratios import rounded_percent
from keepline.functions.text import trim_to_null
from keepline.operators.rates import CHURN_FLAG, Dimension, churn_by
from keepline.operators.tickets import with_ticket_features
from keepline.plans.business import segments
from keepline.plans.business.customers import read_labelled_subscribers
from keepline.sources.tables import read_table


def complaint_churn(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute churn rates by total and unresolved complaint counts."""
    dimensions = [
        Dimension.banded("Complaints in last 6 months", segments.COMPLAINTS),
        Dimension.banded("Unresolved complaints", segments.UNRESOLVED_COMPLAINTS),
    ]
    return churn_by(read_labelled_subscribers(spark, source_dir), dimensions).drop(
        "band_order"
    )


def subscriber_ticket_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return ticket counts and mean satisfaction for every subscriber, including those without tickets."""
    subscribers_df = (
        read_table(spark, source_dir, "subscribers").select("subscriber_id").distinct()
    )
    return with_ticket_features(
        subscribers_df, read_table(spark, source_dir, "service_requests")
    )


def service_request_churn(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute churn rates by ticket history: ticket count, SLA breaches, and open and reopened tickets."""
    row_counts_df = (
        read_labelled_subscribers(spark, source_dir)
        .groupBy("subscriber_id", CHURN_FLAG)
        .count()
    )
    features_df = with_ticket_features(
        row_counts_df, read_table(spark, source_dir, "service_requests")
    )
    dimensions = [
        Dimension.banded("Service request count", segments.TICKETS),
        Dimension.banded("SLA breach", segments.SLA_BREACHES),
        Dimension.banded("Open service request", segments.OPEN_TICKETS),
        Dimension.banded("Reopened service request", segments.REOPENED_TICKETS),
    ]
    return churn_by(features_df, dimensions, weight="count").drop("band_order")


def ticket_category_churn(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the churn rate among the distinct subscribers who raised a ticket in each category.

    The rate covers only subscribers matched in the subscribers table, since unmatched ones have no churn label.
    """
    tickets_df = read_table(spark, source_dir, "service_requests")
    category_subscribers_df = tickets_df.select(
        trim_to_null("sr_category").alias("sr_category"), "subscriber_id"
    ).distinct()
    labels_df = (
        read_labelled_subscribers(spark, source_dir)
        .groupBy("subscriber_id")
        .agg(F.max(CHURN_FLAG).alias("churned"), lit(True).alias("known"))
    )
    matched_count = count("known")
    churner_count = count_if("churned")
    return (
        category_subscribers_df.join(labels_df, "subscriber_id", "left")
        .groupBy("sr_category")
        .agg(
            count("subscriber_id").alias("subscribers"),
            matched_count.alias("matched_subscribers"),
            churner_count.alias("churners_30d"),
            rounded_percent(churner_count, matched_count).alias("churn_rate_30d_pct"),
        )
    )

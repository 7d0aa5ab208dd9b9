"""Customer care tickets aggregated per subscriber.

Tickets are always aggregated before joining to subscribers to avoid skew: an account with a large share of all
tickets is reduced to a single row per task, so no join has a hot key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, zeroifnull

from keepline.functions.text import equals_any_ignore_case

TICKET_COUNTS = (
    "service_request_count",
    "sla_breach_count",
    "reopened_count",
    "open_request_count",
)


def is_open(status: Column) -> Column:
    """Return true unless ``status`` is ``closed``, ignoring case. A null status counts as open."""
    return status.isNull() | ~equals_any_ignore_case(status, "closed")


def ticket_measures() -> list[Column]:
    """Return the aggregates for ``TICKET_COUNTS`` and ``avg_csat_score``."""
    return [
        count("*").alias("service_request_count"),
        count_if("sla_breach_flag").alias("sla_breach_count"),
        count_if("reopened_flag").alias("reopened_count"),
        count_if(is_open(col("status"))).alias("open_request_count"),
        avg("csat_score").alias("avg_csat_score"),
    ]


def with_ticket_features(subscribers_df: DataFrame, tickets_df: DataFrame) -> DataFrame:
    """Add the ``ticket_measures`` to ``subscribers_df``; subscribers without tickets get zero counts."""
    features_df = tickets_df.groupBy("subscriber_id").agg(*ticket_measures())
    return subscribers_df.join(features_df, "subscriber_id", "left").fillna(
        0, list(TICKET_COUNTS)
    )


def filter_unmatched_subscribers(
    per_subscriber_df: DataFrame, subscribers_df: DataFrame
) -> DataFrame:
    """Return the rows of a per-subscriber aggregate whose ``subscriber_id`` is null or not in ``subscribers_df``."""
    return per_subscriber_df.join(
        subscribers_df.select("subscriber_id").distinct(), "subscriber_id", "left_anti"
    )


def count_unmatched_tickets(
    tickets_df: DataFrame, subscribers_df: DataFrame
) -> DataFrame:
    """Return a single row whose ``unmatched_rows`` counts the tickets with no match in ``subscribers_df``."""
    unmatched_df = filter_unmatched_subscribers(
        tickets_df.groupBy("subscriber_id").count(), subscribers_df
    )
    return unmatched_df.agg(zeroifnull(F.sum("count")).alias("unmatched_rows"))

"""Churn metric and primary key checks for the warehouse tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    expr,
    lit,
    when,
    zeroifnull,
)

from keepline.operators.frames import union_labelled
from keepline.operators.rates import CHURN_FLAG, Dimension, churn_by
from keepline.operators.tickets import filter_unmatched_subscribers
from keepline.plans.business import segments
from keepline.sources.outputs import Outputs
from keepline.sources.schemas import BUSINESS_TABLES, TableSpec
from keepline.sources.tables import read_table, read_tables
from keepline.sources.workspace import checkpoint

_SEGMENT_BANDS = (segments.TENURE, segments.CONGESTION, segments.SIGNAL, segments.ARPU)
_COMPLAINT_COUNTS = ("complaints_6m", "unresolved_complaints")


def verify_warehouse_churn(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute churn overall and by numbered band, counting each subscriber and ticket once.

    Subscribers with a null in a column are excluded from that column's analysis. Writes the result, the
    deduplicated row counts of both tables and the number of orphan tickets.
    """
    required_columns = [
        "subscriber_id",
        CHURN_FLAG,
        *(bands.column for bands in _SEGMENT_BANDS),
        *_COMPLAINT_COUNTS,
    ]
    subscribers_df = read_table(
        spark, source_dir, "subscribers", requires=required_columns
    ).dropDuplicates(["subscriber_id"])
    tickets_df = read_table(spark, source_dir, "service_requests")
    writer = Outputs.of(spark, output_dir, "warehouse-checks")

    request_counts_df = checkpoint(
        tickets_df.groupBy("subscriber_id").agg(
            count_distinct("sr_id").alias("request_count")
        )
    )
    dimensions = [
        Dimension("overall", lit(1)),
        *(
            Dimension(bands.column, bands.unbounded_number())
            for bands in _SEGMENT_BANDS
        ),
        *(
            Dimension(name, _count_band_number(name))
            for name in (*_COMPLAINT_COUNTS, "request_count")
        ),
    ]
    rates_df = churn_by(
        subscribers_df.join(request_counts_df, "subscriber_id", "left").fillna(
            0, "request_count"
        ),
        dimensions,
    )
    band_rates_df = (
        rates_df.dropna(subset="band_order")
        .drop("segment")
        .withColumnRenamed("band_order", "band_no")
    )
    checks_df = writer.report("churn_checks", band_rates_df)

    ticket_count = zeroifnull(F.sum("request_count")).alias("row_count")
    overall_df = checks_df.filter(col("analysis") == "overall")
    row_counts = {
        "subscribers": overall_df.agg(
            zeroifnull(F.sum("subscribers")).alias("row_count")
        ),
        "service_requests": request_counts_df.agg(ticket_count),
        "service_requests without a subscriber": filter_unmatched_subscribers(
            request_counts_df, subscribers_df
        ).agg(ticket_count),
    }
    writer.json("row_counts", dict(union_labelled(row_counts, "rows_of").collect()))
    return checks_df


def _count_band_number(column_name: str) -> Column:
    count = col(column_name)
    return when(count == 0, 1).when(count == 1, 2).when(count.isNotNull(), 3)


def table_key_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check whether each business table's key is non-null and unique, reading only the key columns."""
    tables = read_tables(spark, source_dir)

    def check_primary_key(spec: TableSpec) -> DataFrame:
        has_key = expr(" and ".join(f"{name} is not null" for name in spec.key))
        row_count = F.count("*")
        key_count = count_distinct(*spec.key)
        return tables[spec.name].agg(
            lit(", ".join(spec.key)).alias("key_columns"),
            row_count.alias("row_count"),
            key_count.alias("distinct_keys"),
            count_if(~has_key).alias("missing_keys"),
            (count_if(has_key) - key_count).alias("duplicate_keys"),
            (row_count == key_count).alias("is_primary_key"),
        )

    return union_labelled(
        {spec.name: check_primary_key(spec) for spec in BUSINESS_TABLES}, "table_name"
    )

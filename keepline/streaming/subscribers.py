"""Streaming jobs for subscriber ticket features and churn risk alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from keepline.functions.text import trim_to_null
from keepline.models.scoring import load_churn_model
from keepline.operators.priority import RISK
from keepline.operators.tickets import ticket_measures
from keepline.settings import SAVED_MODEL_THRESHOLD
from keepline.sources.outputs import Outputs
from keepline.sources.schemas import SERVICE_REQUESTS, SUBSCRIBERS
from keepline.sources.tables import read_table, table_path
from keepline.streaming.runner import StreamRun, without_repeats


def stream_ticket_features(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_interval: str | None = None,
) -> DataFrame:
    """Maintain ticket counts, mean CSAT and the latest ticket date per subscriber from deduplicated tickets."""
    run = StreamRun(
        source_dir,
        Outputs.of(spark, output_dir, "ticket-stream"),
        files_per_batch,
        poll_interval,
    )
    features_df = (
        run.read(SERVICE_REQUESTS)
        .filter(col("subscriber_id").isNotNull())
        .select(
            "sr_id",
            "subscriber_id",
            "raised_date",
            "sla_breach_flag",
            "reopened_flag",
            "status",
            "csat_score",
        )
        .transform(without_repeats, "sr_id")
        .groupBy("subscriber_id")
        .agg(*ticket_measures(), F.max("raised_date").alias("last_raised"))
    )
    return run.keep_current("ticket_features", features_df, "subscriber_id")


def stream_risk_alerts(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_interval: str | None = None,
    model_dir: str | None = None,
    threshold: float = SAVED_MODEL_THRESHOLD,
) -> DataFrame:
    """Score incoming subscriber records with the saved model and emit one alert per predicted churner.

    Only subscribers who triggered an alert are kept in the deduplication state.
    """
    model = load_churn_model(spark, source_dir, model_dir)
    # Validate the stored schema, because the declared schema would read a missing feature column as nulls.
    model.check_inputs(read_table(spark, source_dir, SUBSCRIBERS.name))

    run = StreamRun(
        source_dir,
        Outputs.of(spark, output_dir, "alert-stream"),
        files_per_batch,
        poll_interval,
    )
    scores_df = model.score(
        run.read(SUBSCRIBERS), ["subscriber_id", trim_to_null("circle").alias("circle")]
    )
    alerts_df = without_repeats(
        scores_df.filter(col(RISK) >= threshold).drop("margin"), "subscriber_id"
    )

    path = table_path(run.outputs.folder, "risk_alerts")
    run.write(alerts_df.writeStream.format("parquet").option("path", path))
    return spark.read.schema(alerts_df.schema).parquet(path)

"""Score subscribers with the saved model and persist the scores for downstream teams."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, max_by

from keepline.concurrency import run_concurrently
from keepline.models.scoring import load_churn_model
from keepline.operators.ordering import number_rows
from keepline.operators.priority import RISK
from keepline.operators.ranking_metrics import decile_of_rank
from keepline.operators.value import PROXY, revenue_proxy
from keepline.settings import SAVED_MODEL_THRESHOLD
from keepline.sources.keyed_table import KeyedTable
from keepline.sources.outputs import Outputs
from keepline.sources.schemas import TableSpec
from keepline.sources.tables import read_table

SAVED_MODEL_VERSION = "saved"

SCORE_STORE = TableSpec(
    name="score_store",
    key=("subscriber_id",),
    ddl="""
        subscriber_id string, churn_probability_30d double, risk_decile int, revenue_proxy_12m_inr double,
        model_version string, first_version string, scored_at timestamp
    """,
)


def compute_subscriber_scores(
    spark: SparkSession,
    source_dir: str,
    model_dir: str | None,
    *extra_cols: Column | str
) -> DataFrame:
    """Return the churn model's margin and score for each distinct subscriber.

    Rows are deduplicated after scoring to avoid shuffling the feature columns.
    """
    model = load_churn_model(spark, source_dir, model_dir)
    return model.score(
        read_table(spark, source_dir, "subscribers"), ["subscriber_id", *extra_cols]
    ).distinct()


def score_subscribers(
    spark: SparkSession,
    source_dir: str,
    model_dir: str | None = None,
    threshold: float = SAVED_MODEL_THRESHOLD,
) -> DataFrame:
    """Score every subscriber and predict churn, using the saved model's fixed threshold by default."""
    prediction = (col(RISK) >= threshold).cast("int")
    return compute_subscriber_scores(spark, source_dir, model_dir).withColumn(
        "predicted_churn", prediction
    )


def open_score_store(spark: SparkSession, output_dir: str) -> KeyedTable:
    store_dir = Outputs(spark, output_dir).path(SCORE_STORE.name)
    return KeyedTable(
        spark,
        store_dir,
        "subscriber_id",
        SCORE_STORE.schema,
        insert_only=("first_version",),
    )


def upsert_score_store(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Upsert new scores into the score store and return the current row for each subscriber.

    A new store is seeded from the prediction files. Rescored rows get a ``scored_at`` timestamp. ``first_version``
    preserves the model version from the initial insert, and subscribers no longer in the source keep their last row.
    """
    store = open_score_store(spark, Outputs.of(spark, output_dir, "scores").folder)

    def initialize_store() -> None:
        if not store.exists():
            store.upsert(
                _get_latest_predictions(read_table(spark, source_dir, "model_scores"))
            )

    new_scores, _ = run_concurrently(
        spark, lambda: _recompute_scores(spark, source_dir, model_dir), initialize_store
    )
    store.upsert(new_scores)
    store.compact()
    return store.read().drop("scored_at")


def _get_latest_predictions(predictions: DataFrame) -> DataFrame:
    return predictions.groupBy("subscriber_id").agg(
        max_by("churn_probability", "model_name").alias("churn_probability_30d"),
        lit(None).cast("int").alias("risk_decile"),
        lit(None).cast("double").alias(PROXY),
        F.max("model_name").alias("model_version"),
        F.max("model_name").alias("first_version"),
        lit(None).cast("timestamp").alias("scored_at"),
    )


def _recompute_scores(
    spark: SparkSession, source_dir: str, model_dir: str | None
) -> DataFrame:
    model_version = lit(model_dir or SAVED_MODEL_VERSION)
    scores = compute_subscriber_scores(
        spark, source_dir, model_dir, revenue_proxy()
    ).drop("margin")
    ranked_df = number_rows(scores, [desc(RISK), "subscriber_id"], "risk_rank")
    return ranked_df.select(
        "subscriber_id",
        col(RISK).alias("churn_probability_30d"),
        decile_of_rank(col("risk_rank"), ranked_df.select(count("*")).scalar()).alias(
            "risk_decile"
        ),
        PROXY,
        model_version.alias("model_version"),
        model_version.alias("first_version"),
        lit(datetime.now(UTC)).alias("scored_at"),
    )

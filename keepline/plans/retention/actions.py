"""Build the retention teams' action list: priority subscribers, their risk reasons and recommended offers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, lit, sort_array, struct, transform

from keepline.models.scoring import ChurnModel, load_churn_model
from keepline.operators.frames import broadcast_if_small
from keepline.operators.priority import (
    OVERALL_RANK,
    RISK,
    STANDARD_SEGMENT,
    prioritize,
    rank_by_priority,
)
from keepline.operators.value import PROXY, revenue_proxy
from keepline.plans.retention.explanations import REASONS_PER_CASE, REDUNDANT_FEATURE
from keepline.plans.retention.offers import match_offers
from keepline.sources.outputs import Outputs
from keepline.sources.tables import read_table
from keepline.sources.workspace import stage_table

LIMITATIONS = (
    "The reasons explain the model's scores and prove no cause of churn. An offer's uplift is the catalogue's "
    "expectation, not an effect that was measured.\n"
)


def plan_retention_actions(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """List each priority subscriber with the top five reasons for their score and their best approved offer.

    Ranks are computed over all subscribers; reasons and offers only for priority subscribers. Those without an
    eligible offer are retained. The output contains subscriber IDs, so it must not be written to the source
    directory, which the assistant can read. Also writes a note on the list's limitations.
    """
    model = load_churn_model(spark, source_dir, model_dir)
    subscribers = read_table(spark, source_dir, "subscribers")
    catalogue = read_table(spark, source_dir, "offer_catalogue")
    writer = Outputs.of(spark, output_dir, "retention-actions").apart_from(source_dir)

    scores = (
        model.score(subscribers, ["subscriber_id", revenue_proxy()])
        .drop("margin")
        .distinct()
    )
    priority_df = rank_by_priority(prioritize(scores)).filter(
        col("segment") != STANDARD_SEGMENT
    )
    selected_df = stage_table(
        subscribers.join(
            broadcast_if_small(priority_df.select("subscriber_id")),
            "subscriber_id",
            "semi",
        )
    )
    actions = (
        priority_df.select("subscriber_id", "segment", OVERALL_RANK, RISK, PROXY)
        .join(_compute_risk_reasons(model, selected_df), "subscriber_id")
        .join(
            match_offers(selected_df, catalogue).drop("eligible_offers"),
            "subscriber_id",
        )
    )
    writer.text("limitations", LIMITATIONS)
    return writer.table("retention_actions", actions)


def _compute_risk_reasons(model: ChurnModel, subscribers: DataFrame) -> DataFrame:
    """Return each subscriber's top risk reasons, using an array sort to avoid an explode and a window."""
    names = lit(list(model.features))
    labels = lit([feature.label for feature in model.features.values()])

    def build_reason(shap_value: Column, index: Column) -> Column:
        feature = names[index].alias("feature")
        label = labels[index].alias("label")
        return struct(-F.abs(shap_value), feature, label, shap_value.alias("value"))

    reasons = F.filter(
        transform("shap_values", build_reason),
        lambda x: x["feature"] != REDUNDANT_FEATURE,
    )
    top_reasons = F.slice(sort_array(reasons), 1, REASONS_PER_CASE)
    raising = F.filter("top", lambda x: x["value"] > 0)
    lowering = F.filter("top", lambda x: x["value"] <= 0)
    return (
        model.shap_values(subscribers, ["subscriber_id"])
        .withColumn("top", top_reasons)
        .select(
            "subscriber_id",
            array_join(raising["label"], "; ").alias("raising"),
            array_join(lowering["label"], "; ").alias("lowering"),
        )
    )

"""Offer redemption models, trained on subscribers who were exposed to an offer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from keepline.concurrency import map_concurrently
from keepline.errors import ensure
from keepline.models import recipes
from keepline.models.targets import OFFER_RESPONSE
from keepline.models.training import Recipe, TrainingData
from keepline.operators.frames import create_literal_df, union_labelled
from keepline.operators.ranking_metrics import RANKING_METRICS, compute_metrics
from keepline.operators.sampling import TRAIN, VALIDATION, in_dataset
from keepline.plans.modelling.datasets import DatasetSplit
from keepline.plans.modelling.experiment import (
    named_predictions,
    prepare_each,
    run_experiment,
    score_examples,
)
from keepline.settings import DEFAULT_THRESHOLD
from keepline.sources.outputs import Outputs
from keepline.sources.tables import read_table
from keepline.sources.workspace import stage_table

CAUSALITY_DISCLAIMER = (
    "These models predict who redeems an offer, which is not causal uplift. Offers were not assigned at "
    "random, so nothing here shows that an offer changes whether a subscriber stays.\n"
)

_COMPARISON_DDL = """
    model_name string, validation_rows bigint, response_rate double, roc_auc double, pr_auc double,
    recall_at_top10 double, lift_at_top10 double, beats_random boolean
"""


def train_offer_logistic(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    split_dir: str | None = None,
) -> DataFrame:
    """Train, evaluate and save the logistic regression baseline for offer redemption."""
    return run_experiment(
        spark, source_dir, output_dir, OFFER_RESPONSE, recipes.OFFER_LOGISTIC, split_dir
    )


def train_offer_boosting(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    split_dir: str | None = None,
) -> DataFrame:
    """Train, evaluate and save gradient-boosted trees with early stopping for offer redemption."""
    return run_experiment(
        spark, source_dir, output_dir, OFFER_RESPONSE, recipes.OFFER_BOOSTING, split_dir
    )


def offer_logistic_coefficients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit the logistic model on the full offer population and return its signed coefficients by feature name."""
    subscribers = read_table(spark, source_dir, "subscribers")
    config = recipes.OFFER_COEFFICIENTS
    train_df = stage_table(OFFER_RESPONSE.labelled(subscribers).distinct()).withColumn(
        "dataset", lit(TRAIN)
    )
    training_data = TrainingData.prepare(
        train_df, OFFER_RESPONSE.features(subscribers), config.preparation
    )
    return training_data.fit(config).coefficients(spark)


def compare_offer_models(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    logistic_config: Recipe = recipes.OFFER_LOGISTIC,
    boosting_config: Recipe = recipes.OFFER_BOOSTING,
    split_dir: str | None = None,
) -> DataFrame:
    """Compare both response models with a random targeting baseline on the same validation set.

    A model beats the baseline if both its ROC-AUC and its average precision are higher. Writes both models'
    validation predictions, the comparison report and a causality disclaimer.
    """
    target = OFFER_RESPONSE
    split = DatasetSplit.for_training(spark, source_dir, target, split_dir)
    writer = Outputs.of(spark, output_dir, "offer-comparison")
    configs = {"logistic": logistic_config, "boosting": boosting_config}
    training_data = prepare_each(split, configs.values())

    def predict(name: str) -> DataFrame:
        config = configs[name]
        model = training_data[config.preparation].fit(config)
        scored_df = score_examples(model, split.examples.filter(in_dataset(VALIDATION)))
        predictions = writer.table(
            f"{name}_validation_predictions", named_predictions(scored_df, target)
        )
        return predictions.withColumnsRenamed(
            {target.actual: "label", target.probability: "score"}
        )

    scored_df = union_labelled(
        dict(zip(configs, map_concurrently(spark, predict, configs))), "model_name"
    )
    results = {
        row["model_name"]: row
        for row in compute_metrics(
            scored_df, ["model_name"], DEFAULT_THRESHOLD
        ).collect()
    }
    ensure(bool(results), "The offer population is too small to have a Validation set")

    row_count = results["logistic"]["row_count"]
    response_rate = results["logistic"]["positives"] / row_count
    random_baseline = {
        "roc_auc": 0.5,
        "pr_auc": response_rate,
        "recall_at_top10": 0.1,
        "lift_at_top10": 1.0,
    }
    rows = [
        (
            name,
            row_count,
            response_rate,
            *(metrics[metric] for metric in RANKING_METRICS),
            all(
                (metrics[metric] or 0) > random_baseline[metric]
                for metric in ("roc_auc", "pr_auc")
            ),
        )
        for name, metrics in {**results, "random": random_baseline}.items()
    ]
    writer.text("limitations", CAUSALITY_DISCLAIMER)
    return writer.report("comparison", create_literal_df(spark, rows, _COMPARISON_DDL))

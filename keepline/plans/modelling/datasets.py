"""Build leakage-free train, validation and test splits, and encode their features."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, desc, lit

from keepline.concurrency import run_concurrently
from keepline.errors import ensure
from keepline.models.encoding import CategoryFill, FeatureEncoding
from keepline.models.targets import CHURN, OFFER_RESPONSE, Features, Target
from keepline.operators.classification import class_counts
from keepline.operators.joins import deduplicate_rows
from keepline.operators.ordering import number_rows_single_partition
from keepline.operators.profiling import missingness
from keepline.operators.sampling import (
    SPLIT_PERCENT,
    TEST,
    TRAIN,
    in_dataset,
    sample_keys,
    stratified_split,
)
from keepline.session import wide_rows
from keepline.settings import SEED
from keepline.sources.outputs import Outputs
from keepline.sources.tables import read_table
from keepline.sources.workspace import stage_table

SAMPLE_SIZE = 3000


@dataclass(frozen=True)
class DatasetSplit:
    """``examples`` has one row per subscriber: ``subscriber_id``, ``label``, the features and ``dataset``."""

    target: Target
    features: Features
    examples: DataFrame

    @classmethod
    def draw(cls, subscribers_df: DataFrame, target: Target) -> Self:
        examples_df = stratified_split(
            target.labelled(subscribers_df), "subscriber_id", "label", SEED
        )
        return cls(
            target,
            target.features(subscribers_df),
            deduplicate_rows(examples_df, "subscriber_id"),
        )

    @classmethod
    def for_training(
        cls,
        spark: SparkSession,
        source_dir: str,
        target: Target,
        split_dir: str | None = None,
    ) -> Self:
        """Load the split from ``split_dir`` if given; otherwise split the subscribers and stage them for reuse."""
        if split_dir:
            return cls.load(spark, split_dir, target)
        split = cls.draw(read_table(spark, source_dir, "subscribers"), target)
        with wide_rows(spark):
            return cls(target, split.features, stage_table(split.examples))

    @classmethod
    def load(cls, spark: SparkSession, split_dir: str, target: Target) -> Self:
        """Load the split that ``save`` wrote to ``split_dir``."""
        examples_df = read_table(spark, split_dir, "sets", requires=[target.actual])
        features = target.features(examples_df.drop(target.actual, "dataset"))
        return cls(
            target, features, examples_df.withColumnRenamed(target.actual, "label")
        )

    def save(self, writer: Outputs) -> DataFrame:
        """Write the three splits with their summary, missing-value report and metadata, and return the splits."""
        target = self.target
        splits_df = writer.table(
            "sets",
            self.examples.withColumnRenamed("label", target.actual),
            partition_by="dataset",
        )
        summary_df = (
            splits_df.withColumnRenamed(target.actual, "label")
            .groupBy("dataset")
            .agg(
                count("*").alias("row_count"),
                *class_counts(),
                avg("label").alias(f"{target.outcome}_rate"),
            )
        )
        ids_are_unique, _ = run_concurrently(
            writer.spark,
            splits_df.groupBy("subscriber_id").count().filter(col("count") > 1).isEmpty,
            lambda: writer.reports(
                {
                    "split_summary": summary_df,
                    "missing_features": _summarise_missing_values(
                        splits_df, self.features
                    ),
                }
            ),
        )
        ensure(
            ids_are_unique,
            "A subscriber appears more than once in the Train, Validation and Test sets",
        )
        writer.json(
            "metadata",
            {
                "target": target.flag,
                "label_column": target.actual,
                "population": target.membership,
                "seed": SEED,
                "shares": {
                    name: percent / 100 for name, percent in SPLIT_PERCENT.items()
                },
                "numeric_features": self.features.numeric,
                "categorical_features": self.features.categorical,
                "excluded_columns": dict(target.excluded),
            },
        )
        return splits_df


def _summarise_missing_values(examples_df: DataFrame, features: Features) -> DataFrame:
    missingness_df = missingness(examples_df.select(*features.names)).filter(
        col("missing_count") > 0
    )
    ranked_df = number_rows_single_partition(
        missingness_df, [desc("missing_count"), "column_name"], "missing_rank"
    )
    return ranked_df.select(
        "missing_rank",
        col("column_name").alias("feature"),
        "missing_count",
        "missing_pct",
    )


def _prepare_splits(
    spark: SparkSession, source_dir: str, output_dir: str | None, target: Target
) -> DataFrame:
    split = DatasetSplit.draw(read_table(spark, source_dir, "subscribers"), target)
    splits_df = split.save(Outputs.of(spark, output_dir, f"{target.outcome}-splits"))
    return splits_df.select("subscriber_id", "dataset", target.actual)


def prepare_churn_splits(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a leakage-free 60/20/20 split of the distinct subscribers, stratified by churn label."""
    return _prepare_splits(spark, source_dir, output_dir, CHURN)


def prepare_offer_splits(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a 60/20/20 split of the subscribers with a recorded offer response, stratified by response label."""
    return _prepare_splits(spark, source_dir, output_dir, OFFER_RESPONSE)


def feature_missingness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank the churn model's features by null count, to show where training relies on imputation."""
    subscribers_df = read_table(spark, source_dir, "subscribers")
    return _summarise_missing_values(subscribers_df, CHURN.features(subscribers_df))


def _read_dataset_ids(spark: SparkSession, source_dir: str, dataset: str) -> DataFrame:
    return (
        read_table(spark, source_dir, "model_scores")
        .filter(in_dataset(dataset))
        .select("subscriber_id")
        .distinct()
    )


def get_dataset_subscribers(
    spark: SparkSession, source_dir: str, subscribers_df: DataFrame, dataset: str
) -> DataFrame:
    """Return one row for each subscriber in ``subscribers_df`` that ``model_scores`` assigns to ``dataset``.

    Both sides are deduplicated on the join key, so the join needs no extra shuffle and has no key skew.
    """
    return subscribers_df.dropDuplicates(["subscriber_id"]).join(
        _read_dataset_ids(spark, source_dir, dataset), "subscriber_id"
    )


def encode_model_features(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit fills, scales and categories on the training subscribers, save them, and encode everyone.

    Returns one row per subscriber and feature: a standardised number, or the filled category and whether
    training has seen it.
    """
    subscribers_df = read_table(spark, source_dir, "subscribers")
    train_ids_df = _read_dataset_ids(spark, source_dir, TRAIN).withColumn(
        "dataset", lit(TRAIN)
    )
    deduplicated_df = CHURN.labelled(subscribers_df).dropDuplicates(["subscriber_id"])
    examples_df = stage_table(
        deduplicated_df.join(train_ids_df, "subscriber_id", "left")
    )
    train_df = examples_df.filter(in_dataset(TRAIN))
    encoding = FeatureEncoding.fit(
        train_df, CHURN.features(subscribers_df), CategoryFill.MOST_FREQUENT
    )
    encoding.save(Outputs.of(spark, output_dir, "encoding"))
    return encoding.encode_long(examples_df, "subscriber_id")


def sample_test_subscribers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Draw a reproducible random sample of 3,000 test-set subscribers for manual review of the model."""
    subscribers_df = read_table(spark, source_dir, "subscribers").select(
        "subscriber_id", "circle", CHURN.flag
    )
    test_df = get_dataset_subscribers(spark, source_dir, subscribers_df, TEST)
    return sample_keys(test_df, "subscriber_id", SAMPLE_SIZE, SEED)

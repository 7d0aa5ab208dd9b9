"""Train MLlib classifiers and save them together with their feature encoding."""

import math
from collections import Counter
from collections.abc import Iterable
from contextlib import closing
from dataclasses import dataclass
from enum import StrEnum
from typing import Self

from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    LogisticRegressionModel,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, exp, when

from keepline.concurrency import map_concurrently, run_concurrently
from keepline.models.boosted_trees import build_gbt_model, extract_trees
from keepline.models.boosting import TreeSettings, grow_trees
from keepline.models.early_stopping import select_trees_with_early_stopping
from keepline.models.encoding import CategoryFill, FeatureEncoding
from keepline.models.targets import Features
from keepline.models.vectors import MAX_CATEGORIES, CategoryLayout, Vectorizer
from keepline.operators.classification import class_counts
from keepline.operators.frames import create_literal_df
from keepline.operators.sampling import TRAIN, VALIDATION, in_dataset
from keepline.settings import SEED
from keepline.sources import files
from keepline.sources.outputs import Outputs
from keepline.sources.workspace import Scratch, checkpoint

INTERCEPT = "(intercept)"

# Training makes hundreds of passes over the vectors: task overhead dominates for tiny partitions, and huge ones do
# not stay cached.
MIN_VALUES_PER_TASK = 1_500_000
MAX_VALUES_PER_TASK = 30_000_000

_CLASSIFIERS = {
    model_cls.__name__: model_cls
    for model_cls in (LogisticRegressionModel, GBTClassificationModel)
}


class Weighting(StrEnum):
    """Class weighting strategy. The imbalance is the ratio of negatives to positives."""

    NONE = "none"
    BALANCED = "balanced"
    FULL_IMBALANCE = "full"
    HALF_IMBALANCE = "half"
    ROOT_OF_IMBALANCE = "sqrt"

    def weights(self, positives: int, negatives: int) -> tuple[float, float]:
        """Return the positive and negative class weights. Both are 1 if only one class is present."""
        if not positives or not negatives:
            return 1.0, 1.0
        imbalance = negatives / positives
        half_total = (positives + negatives) / 2
        return {
            Weighting.NONE: (1.0, 1.0),
            Weighting.BALANCED: (half_total / positives, half_total / negatives),
            Weighting.FULL_IMBALANCE: (imbalance, 1.0),
            Weighting.HALF_IMBALANCE: (imbalance / 2, 1.0),
            Weighting.ROOT_OF_IMBALANCE: (math.sqrt(imbalance), 1.0),
        }[self]


@dataclass(frozen=True)
class WeightedSets:
    """Learner input. Both datasets have ``label`` and ``features``; ``train`` also has the class ``weight``."""

    train: DataFrame
    validation: DataFrame
    train_weight: float
    class_weights: tuple[float, float]
    slots: int


@dataclass(frozen=True)
class Logistic:
    """L2-regularised logistic regression: minimises total weighted log loss plus half the squared coefficient norm."""

    max_iterations: int = 2000
    tolerance: float = 1e-6

    def fit(self, datasets: WeightedSets) -> LogisticRegressionModel:
        # MLlib regularises against the mean loss, so divide by the total weight.
        model = LogisticRegression(
            family="binomial",
            regParam=1 / datasets.train_weight,
            standardization=False,
            maxIter=self.max_iterations,
            tol=self.tolerance,
            weightCol="weight",
        ).fit(datasets.train)
        # A fitted model serialises its session into every task, which fails once that session has used an Observation.
        # Save and reload the model to drop the session reference.
        spark = datasets.train.sparkSession
        with Scratch(spark, "logistic") as scratch:
            model.write().session(spark).save(model_dir := scratch.path())
            return LogisticRegressionModel.read().session(spark).load(model_dir)


@dataclass(frozen=True)
class Boosting(TreeSettings):
    """Gradient-boosted trees with log loss. ``patience`` enables early stopping, making ``trees`` an upper limit."""

    patience: int | None = None

    @property
    def estimator(self) -> GBTClassifier:
        """An MLlib ``GBTClassifier`` with equivalent hyperparameters."""
        return GBTClassifier(
            maxIter=self.trees,
            maxDepth=self.depth,
            stepSize=self.learning_rate,
            subsamplingRate=self.row_share,
            featureSubsetStrategy=(
                "all" if self.feature_share == 1 else str(self.feature_share)
            ),
            minInstancesPerNode=self.min_leaf_rows,
            minWeightFractionPerNode=self.min_leaf_share,
            weightCol="weight",
            seed=SEED,
        )

    def fit(self, datasets: WeightedSets) -> GBTClassificationModel:
        with closing(grow_trees(datasets.train, datasets.class_weights, self)) as trees:
            selected_trees = (
                list(trees)
                if self.patience is None
                else select_trees_with_early_stopping(
                    trees, datasets.validation, self.patience
                )
            )
        return build_gbt_model(
            datasets.train.sparkSession, selected_trees, datasets.slots, self.estimator
        )


type Learner = Logistic | Boosting


@dataclass(frozen=True)
class Preparation:
    """Settings for imputing and encoding categorical features and standardising median-imputed numeric features.

    Every category value is a model parameter, so training fails if there are more than ``max_categories``.
    """

    fill: CategoryFill
    layout: CategoryLayout
    standardise: bool = False
    max_categories: int = MAX_CATEGORIES


@dataclass(frozen=True)
class Recipe:
    name: str
    preparation: Preparation
    learner: Learner
    weighting: Weighting


@dataclass(frozen=True)
class TrainedModel:
    name: str
    vectorizer: Vectorizer
    classifier: LogisticRegressionModel | GBTClassificationModel

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Self:
        metadata = files.read_json(spark, files.join_path(model_dir, "model.json"))
        encoding = FeatureEncoding.load(spark, model_dir)
        layout = CategoryLayout(metadata["category_layout"])
        vectorizer = Vectorizer(
            encoding, layout, metadata["standardise"], metadata["max_categories"]
        )
        reader = _CLASSIFIERS[metadata["classifier"]].read().session(spark)
        return cls(
            metadata["name"],
            vectorizer,
            reader.load(files.join_path(model_dir, "classifier")),
        )

    def save(self, outputs: Outputs) -> None:
        writer = self.classifier.write().session(outputs.spark).overwrite()
        run_concurrently(
            outputs.spark,
            lambda: writer.save(outputs.path("classifier")),
            lambda: self.vectorizer.encoding.save(outputs),
        )
        outputs.json(
            "model",
            {
                "name": self.name,
                "classifier": type(self.classifier).__name__,
                "category_layout": self.vectorizer.layout,
                "standardise": self.vectorizer.standardise,
                "max_categories": self.vectorizer.max_categories,
            },
        )

    def score(self, subscribers: DataFrame, keep_cols: list[str]) -> DataFrame:
        """Return ``keep_cols`` and ``score``, the probability of the positive class."""
        if isinstance(self.classifier, GBTClassificationModel):
            margins = self.vectorizer.margins(
                subscribers,
                keep_cols,
                extract_trees(subscribers.sparkSession, self.classifier),
            )
            return margins.select(
                *keep_cols, (1 - 1 / (1 + exp(2 * col("margin")))).alias("score")
            )
        predictions = self.classifier.transform(
            self.vectorizer.vectorize(subscribers, keep_cols)
        )
        return predictions.select(
            *keep_cols, vector_to_array("probability")[1].alias("score")
        )

    def importances(self, spark: SparkSession) -> DataFrame:
        """Rank features by their share of total split gain, summing over each feature's one-hot slots."""
        feature_importances = Counter()
        for (feature, _), importance in zip(
            self.vectorizer.slots, self.classifier.featureImportances.toArray()
        ):
            feature_importances[feature] += float(importance)
        ranked = sorted(
            feature_importances.items(), key=lambda entry: (-entry[1], entry[0])
        )
        rows = [(*entry, rank) for rank, entry in enumerate(ranked, start=1)]
        return create_literal_df(
            spark, rows, "feature string, importance double, importance_rank int"
        )

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """Return a logistic model's signed coefficients, ranked by magnitude, and its unranked intercept."""
        terms = zip(
            (term for _, term in self.vectorizer.slots),
            self.classifier.coefficients.toArray().tolist(),
        )
        ranked = sorted(terms, key=lambda entry: (-abs(entry[1]), entry[0]))
        rows = [(*entry, rank) for rank, entry in enumerate(ranked, start=1)]
        rows.append((INTERCEPT, self.classifier.intercept, None))
        return create_literal_df(
            spark, rows, "term string, coefficient double, magnitude_rank int"
        )


@dataclass(frozen=True)
class TrainingData:
    """Vectorized Train and Validation sets that can be reused to fit multiple models."""

    vectorizer: Vectorizer
    train: DataFrame
    validation: DataFrame
    positives: int
    negatives: int

    @classmethod
    def prepare(
        cls, examples: DataFrame, features: Features, config: Preparation
    ) -> Self:
        """Fit the feature encoding and vectorize the Train and Validation sets. The Test set is never read.

        ``examples`` must have ``subscriber_id``, ``dataset``, ``label`` and the feature columns.
        """
        return cls.prepare_each(examples, features, [config])[config]

    @classmethod
    def prepare_each(
        cls, examples: DataFrame, features: Features, configs: Iterable[Preparation]
    ) -> dict[Preparation, Self]:
        """Like ``prepare`` for each of ``configs``, computing medians, categories and class counts only once."""
        spark = examples.sparkSession
        train_df = examples.filter(in_dataset(TRAIN))
        unique_configs = list(dict.fromkeys(configs))
        imputations = sorted({config.fill for config in unique_configs})
        encodings, (positives, negatives) = run_concurrently(
            spark,
            lambda: FeatureEncoding.fit_each(train_df, features, imputations),
            train_df.agg(*class_counts()).first,
        )

        def build_training_data(config: Preparation) -> Self:
            encoding = encodings[config.fill]
            vectorizer = Vectorizer(
                encoding, config.layout, config.standardise, config.max_categories
            )

            # Partition and sort by ID so MLlib's seeded subsampling is independent of the input layout and the cluster.
            num_partitions = get_num_training_partitions(
                (positives + negatives) * len(vectorizer.slots)
            )
            partitioned_df = train_df.repartition(
                num_partitions, "subscriber_id"
            ).sortWithinPartitions("subscriber_id")
            validation_df = examples.filter(in_dataset(VALIDATION)).repartition(
                num_partitions, "subscriber_id"
            )
            validation_vectors = vectorizer.vectorize(validation_df, ["label"])
            train_vectors = checkpoint(
                vectorizer.vectorize(partitioned_df, ["label"], out_of_fold=True)
            )
            return cls(
                vectorizer, train_vectors, validation_vectors, positives, negatives
            )

        return dict(
            zip(
                unique_configs,
                map_concurrently(spark, build_training_data, unique_configs),
            )
        )

    def class_weights(self, weighting: Weighting) -> tuple[float, float]:
        return weighting.weights(self.positives, self.negatives)

    def fit(self, config: Recipe) -> TrainedModel:
        pos_weight, neg_weight = self.class_weights(config.weighting)
        weighted_df = self.train.withColumn(
            "weight", when(col("label") == 1, pos_weight).otherwise(neg_weight)
        )
        total_weight = pos_weight * self.positives + neg_weight * self.negatives
        datasets = WeightedSets(
            weighted_df,
            self.validation,
            total_weight,
            (pos_weight, neg_weight),
            len(self.vectorizer.slots),
        )
        return TrainedModel(config.name, self.vectorizer, config.learner.fit(datasets))


def get_num_training_partitions(num_values: int) -> int:
    """Return the number of partitions for ``num_values`` feature values.

    Partition count and size grow together until the size reaches ``MAX_VALUES_PER_TASK``.
    """
    return math.ceil(
        max(
            math.sqrt(num_values / MIN_VALUES_PER_TASK),
            num_values / MAX_VALUES_PER_TASK,
        )
    )

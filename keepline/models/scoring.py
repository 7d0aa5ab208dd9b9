"""The churn model used by the scoring, priority and explanation jobs: the saved trees or a training job's model."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from keepline.models.boosted_trees import read_trees
from keepline.models.saved_trees import Feature, SavedTrees
from keepline.models.shapley import shapley_of_leaf
from keepline.models.training import TrainedModel
from keepline.sources import files
from keepline.sources.tables import require_columns

# Takes feature vectors as the rows of a matrix, and returns each row's Shapley value per feature.
type Explainer = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class TrainedScorer:
    """Adapts the model that a training job saved in ``folder`` to the ``SavedTrees`` interface."""

    model: TrainedModel
    folder: str

    @cached_property
    def features(self) -> dict[str, Feature]:
        encoding = self.model.vectorizer.encoding
        fill_values = {
            name: scale.fill for name, scale in encoding.scales.items()
        } | encoding.category_fills
        return {
            name: Feature(name, fill_value) for name, fill_value in fill_values.items()
        }

    def check_inputs(self, subscribers: DataFrame) -> None:
        require_columns(subscribers, self.features, "subscribers")

    def score(
        self, subscribers: DataFrame, keep_cols: Sequence[Column | str]
    ) -> DataFrame:
        """Return ``keep_cols``, the log-odds ``margin`` and the probability ``churn_risk_score``."""
        vectors_df, output_cols = self._vectors(subscribers, keep_cols)
        predictions = self.model.classifier.transform(vectors_df)
        # The raw prediction of MLlib's boosted trees is half the log-odds.
        margin = vector_to_array("rawPrediction")[1] * (1 if self._is_linear else 2)
        score = vector_to_array("probability")[1]
        return predictions.select(
            *output_cols, margin.alias("margin"), score.alias("churn_risk_score")
        )

    def shap_values(
        self, subscribers: DataFrame, keep_cols: Sequence[str]
    ) -> DataFrame:
        """Return one row per distinct subscriber with the margin's exact ``shap_values``, in ``features`` order."""
        explainer = (
            self._linear_explainer()
            if self._is_linear
            else self._tree_explainer(subscribers.sparkSession)
        )
        num_slots = len(self.model.vectorizer.slots)
        num_features = len(self.features)

        @arrow_udf("array<double>")
        def compute_shap_values(vectors: pa.Array) -> pa.Array:
            values = explainer(
                vectors.flatten().to_numpy().reshape(-1, num_slots)
            ).ravel()
            return pa.ListArray.from_arrays(
                np.arange(0, values.size + 1, num_features, dtype=np.int32), values
            )

        vectors_df, output_cols = self._vectors(
            subscribers.dropDuplicates(["subscriber_id"]), keep_cols
        )
        return vectors_df.select(
            *output_cols,
            compute_shap_values(vector_to_array("features")).alias("shap_values"),
        )

    @property
    def _is_linear(self) -> bool:
        return isinstance(self.model.classifier, LogisticRegressionModel)

    @property
    def _feature_of_slot(self) -> list[int]:
        return [
            list(self.features).index(feature)
            for feature, _ in self.model.vectorizer.slots
        ]

    def _vectors(
        self, subscribers: DataFrame, keep_cols: Sequence[Column | str]
    ) -> tuple[DataFrame, list[Column]]:
        """Return the vectorized DataFrame and the expressions that select ``keep_cols`` from it.

        ``keep_cols`` are passed through under temporary aliases to avoid collisions with feature names.
        """
        aliases = [f"_kept_{i}" for i in range(len(keep_cols))]
        aliased_df = subscribers.select("*", *keep_cols).toDF(
            *subscribers.columns, *aliases
        )
        output_cols = [
            col(alias).alias(name)
            for alias, name in zip(aliases, subscribers.select(*keep_cols).columns)
        ]
        return self.model.vectorizer.vectorize(aliased_df, aliases), output_cols

    def _linear_explainer(self) -> Explainer:
        """Build an explainer in which each slot contributes coefficient * (value - training mean)."""
        means = np.array(self.model.vectorizer.means)
        coefficients = self.model.classifier.coefficients.toArray()
        coefficient_matrix = (
            np.eye(len(self.features))[self._feature_of_slot] * coefficients[:, None]
        )
        return lambda vectors: (vectors - means) @ coefficient_matrix

    def _tree_explainer(self, spark: SparkSession) -> Explainer:
        """Build an explainer that sums leaf contributions, keyed by which features fail the leaf's path conditions."""
        slot_to_feature = self._feature_of_slot
        num_features = len(self.features)

        leaves = []
        for tree in read_trees(
            spark, self.model.classifier, files.join_path(self.folder, "classifier")
        ):
            for leaf_value, path in tree.paths():
                path_features = sorted({slot_to_feature[slot] for slot, *_ in path})
                fractions = [
                    np.prod(
                        [
                            frac
                            for slot, *_, frac in path
                            if slot_to_feature[slot] == feature
                        ]
                    )
                    for feature in path_features
                ]
                splits = [
                    (
                        slot,
                        threshold,
                        is_right,
                        path_features.index(slot_to_feature[slot]),
                    )
                    for slot, threshold, is_right, _ in path
                ]
                if path_features:
                    leaves.append(
                        (
                            path_features,
                            splits,
                            shapley_of_leaf(2 * leaf_value, fractions),
                        )
                    )

        def explain(vectors: np.ndarray) -> np.ndarray:
            slot_values = vectors.T.copy()
            totals = np.zeros((num_features, len(vectors)))
            for path_features, splits, shap_table in leaves:
                mismatch_mask = np.zeros(len(vectors), dtype=np.intp)
                for slot, threshold, is_right, bit in splits:
                    mismatch_mask |= (
                        (slot_values[slot] > threshold) != is_right
                    ) << bit
                totals[path_features] += shap_table[:, mismatch_mask]
            return totals.T

        return explain


type ChurnModel = SavedTrees | TrainedScorer


def load_churn_model(
    spark: SparkSession, source_dir: str, model_dir: str | None = None
) -> ChurnModel:
    """Load the trained model from ``model_dir`` if given, otherwise the saved trees from the source tables."""
    if model_dir is None:
        return SavedTrees.load(spark, source_dir)
    return TrainedScorer(TrainedModel.load(spark, model_dir), model_dir)

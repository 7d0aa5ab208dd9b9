"""The saved churn model, an ensemble of symmetric trees, compiled into Spark expressions.

Scoring is a plain projection: it needs no joins or shuffles, runs entirely in the JVM, and supports both batch and
streaming input. SHAP values use the same leaf indices with lookup tables too large to embed in a query plan.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import batched
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import array, arrow_udf, col, exp, explode_outer

from keepline.concurrency import run_concurrently
from keepline.errors import MissingInputError, ensure
from keepline.functions.sql_text import (
    quote_name,
    sql_double,
    sql_double_array,
    sql_filled_category,
    sql_filled_number,
    sql_string,
)
from keepline.models.encoding import MISSING_CATEGORY
from keepline.models.shapley import shapley_by_leaf
from keepline.operators.frames import collect_bounded
from keepline.sources.tables import read_table, require_columns

MAX_FEATURES = 1_000
MAX_TREES = 10_000
MAX_DEPTH = 6

# Number of trees whose leaf indices can be packed into one 64-bit word.
_TREES_PER_WORD = 10


@dataclass(frozen=True)
class Feature:
    """A model input. ``fill`` replaces nulls: a number for a numeric feature, a string for a categorical one."""

    name: str
    fill: float | str
    display_label: str | None = None

    @classmethod
    def of(cls, row: Row) -> Self:
        fill_value = (
            (row["fill_value"] or 0.0) if row["kind"] == "numeric" else MISSING_CATEGORY
        )
        return cls(row["feature"], fill_value, row["display_label"])

    @property
    def is_numeric(self) -> bool:
        return not isinstance(self.fill, str)

    @property
    def label(self) -> str:
        return (
            self.name.replace("_", " ")
            if self.display_label is None
            else self.display_label
        )

    def filled(self) -> str:
        """Return the SQL expression for this feature with missing values imputed."""
        return (sql_filled_number if self.is_numeric else sql_filled_category)(
            self.name, self.fill
        )


@dataclass(frozen=True)
class SavedTrees:
    """A tree ensemble built from ``model_trees`` rows. Split i adds 2^i to the leaf index if its condition is true."""

    features: dict[str, Feature]
    trees: tuple[Row, ...]

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Self:
        features, trees = run_concurrently(
            spark,
            lambda: collect_bounded(
                read_table(spark, model_dir, "model_features"),
                MAX_FEATURES,
                "model features",
            ),
            lambda: collect_bounded(
                read_table(spark, model_dir, "model_trees"), MAX_TREES, "model trees"
            ),
        )
        if not features or not trees:
            raise MissingInputError(f"The saved model in {model_dir} is empty")
        by_name = {
            row["feature"]: Feature.of(row)
            for row in sorted(features, key=lambda row: row["feature"])
        }
        return cls(by_name, tuple(sorted(trees, key=lambda tree: tree["tree_id"])))

    def __post_init__(self) -> None:
        for tree in self.trees:
            depth = len(tree["splits"])
            leaf_counts = {len(tree["leaf_values"]), len(tree["leaf_weights"])}
            features_exist = all(
                split["feature"] in self.features for split in tree["splits"]
            )
            ensure(
                1 <= depth <= MAX_DEPTH
                and leaf_counts == {2**depth}
                and features_exist,
                f"Tree {tree['tree_id']} is malformed",
            )

    def check_inputs(self, subscribers: DataFrame) -> None:
        require_columns(subscribers, self.features, "subscribers")

    def score(
        self, subscribers: DataFrame, keep_cols: Sequence[Column | str]
    ) -> DataFrame:
        """Return ``keep_cols``, the log-odds ``margin`` and the probability ``churn_risk_score``.

        The margin is exploded from a single-element array to block predicate pushdown. Otherwise, a filter on the
        projected score would inline its own copy of the whole model per tree.
        """
        output_cols = [
            quote_name(name) for name in subscribers.select(*keep_cols).columns
        ]
        margin = _build_sum_expression(
            self._lookup(i, tree["leaf_values"]) for i, tree in enumerate(self.trees)
        )
        leaf_indices_df = self._with_leaf_positions(subscribers).select(
            *keep_cols, *self._words
        )
        scored_df = leaf_indices_df.selectExpr(
            *output_cols, f"array({margin}) as _margin"
        )
        scored_df = scored_df.select(
            *output_cols, explode_outer("_margin").alias("margin")
        )
        return scored_df.withColumn("churn_risk_score", 1 / (1 + exp(-col("margin"))))

    def shap_values(
        self, subscribers: DataFrame, keep_cols: Sequence[str]
    ) -> DataFrame:
        """Return one row per distinct ``keep_cols`` with the margin's exact ``shap_values``, in ``features`` order."""
        feature_names = list(self.features)
        shap_tables = []
        for i, tree in enumerate(self.trees):
            split_features = [split["feature"] for split in tree["splits"]]
            tree_shap = shapley_by_leaf(
                split_features, tree["leaf_values"], tree["leaf_weights"]
            )
            shap_tables.append(
                (
                    *divmod(i, _TREES_PER_WORD),
                    list(map(feature_names.index, tree_shap)),
                    list(tree_shap.values()),
                )
            )

        # Spark broadcasts a closure of this size, so each executor fetches the lookup tables once.
        @arrow_udf("array<double>")
        def lookup_shap_values(words: pa.Array) -> pa.Array:
            word_matrix = words.flatten().to_numpy().reshape(len(words), -1).T
            totals = np.zeros((len(feature_names), len(words)))
            for word_index, tree_offset, feature_indices, contributions in shap_tables:
                leaf_indices = (
                    word_matrix[word_index] >> tree_offset * MAX_DEPTH
                    & 2**MAX_DEPTH - 1
                )
                for feature_index, shap_by_leaf in zip(feature_indices, contributions):
                    totals[feature_index] += shap_by_leaf[leaf_indices]
            return pa.ListArray.from_arrays(
                np.arange(0, totals.size + 1, len(feature_names), dtype=np.int32),
                totals.T.ravel(),
            )

        leaf_indices_df = (
            self._with_leaf_positions(subscribers)
            .select(*keep_cols, *self._words)
            .distinct()
        )
        return leaf_indices_df.select(
            *keep_cols, lookup_shap_values(array(*self._words)).alias("shap_values")
        )

    @property
    def _words(self) -> list[str]:
        return [
            f"_leaves_{word_index}"
            for word_index in range(math.ceil(len(self.trees) / _TREES_PER_WORD))
        ]

    def _with_leaf_positions(self, subscribers: DataFrame) -> DataFrame:
        """Add bit-packed leaf indices ``_leaves_0``, ``_leaves_1``, ..., with a bit set per true split condition."""
        self.check_inputs(subscribers)
        inputs = {name: f"_input_{i}" for i, name in enumerate(self.features)}
        imputed_df = subscribers.selectExpr(
            "*",
            *(f"{self.features[name].filled()} as {inputs[name]}" for name in inputs),
        )

        def build_split_condition(split: Row) -> str:
            if self.features[split["feature"]].is_numeric:
                return f"{inputs[split['feature']]} > {sql_double(split['threshold'])}"
            return f"{inputs[split['feature']]} = {sql_string(split['category'])}"

        word_exprs = []
        for word_index, trees in enumerate(batched(self.trees, _TREES_PER_WORD)):
            mask_by_condition = defaultdict(int)
            for tree_offset, tree in enumerate(trees):
                for level, split in enumerate(tree["splits"]):
                    mask_by_condition[build_split_condition(split)] |= 1 << (
                        tree_offset * MAX_DEPTH + level
                    )
            packed_expr = " | ".join(
                f"if({condition}, {mask}L, 0L)"
                for condition, mask in mask_by_condition.items()
            )
            word_exprs.append(
                f"{_force_codegen_split(packed_expr)} as _leaves_{word_index}"
            )
        return imputed_df.selectExpr("*", *word_exprs)

    def _lookup(self, tree_index: int, leaf_values: Iterable[float]) -> str:
        """Return SQL that selects the ``leaf_values`` entry for the leaf a row reaches in tree ``tree_index``."""
        word_index, tree_offset = divmod(tree_index, _TREES_PER_WORD)
        leaf_index = f"int(shiftright(_leaves_{word_index}, {tree_offset * MAX_DEPTH}) & {2**MAX_DEPTH - 1})"
        return f"get({sql_double_array(leaf_values)}, {leaf_index})"


def _force_codegen_split(expression: str) -> str:
    """Force Spark to generate a separate method for ``expression`` by making it a common subexpression.

    The JVM does not JIT-compile methods above 8 kB, so a model generated as one method is several times slower.
    """
    return f"greatest({expression}, {expression})"


def _build_sum_expression(terms: Iterable[str]) -> str:
    return (
        " + ".join(
            _force_codegen_split(" + ".join(chunk))
            for chunk in batched(terms, _TREES_PER_WORD)
        )
        or "0D"
    )

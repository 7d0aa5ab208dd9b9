"""Imputation values, scalers and category vocabularies, fitted on the training data only."""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from enum import StrEnum
from typing import Self

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    lit,
    struct,
    zeroifnull,
)

from keepline.concurrency import map_concurrently, run_concurrently
from keepline.errors import MissingInputError
from keepline.functions.sql_text import (
    sql_cast_double,
    sql_cast_string,
    sql_double,
    sql_filled_category,
    sql_filled_number,
)
from keepline.functions.text import lookup, trim_to_null
from keepline.models.targets import Features
from keepline.operators.distribution import describe
from keepline.operators.frames import melt
from keepline.operators.joins import join_lookup
from keepline.sources import files
from keepline.sources.outputs import Outputs
from keepline.sources.tables import read_table
from keepline.sources.workspace import checkpoint

MISSING_CATEGORY = "Missing"

# Hash training subscribers into folds so each row can use out-of-fold statistics, which avoids target leakage.
FOLDS = 5
FOLD = f"int(pmod(xxhash64('fold', subscriber_id), {FOLDS}))"


class CategoryFill(StrEnum):
    """Imputation strategy for null or blank categories."""

    MOST_FREQUENT = "most_frequent"
    OWN_CATEGORY = "own_category"


@dataclass(frozen=True)
class NumericScaler:
    """The median used to impute nulls, and the mean and population standard deviation (1 if 0) after imputation."""

    fill: float = 0.0
    mean: float = 0.0
    deviation: float = 1.0

    @classmethod
    def of(cls, stats: Row) -> Self:
        """Derive the post-imputation moments from the raw summary statistics, avoiding a second pass."""
        row_count = stats["row_count"]
        value_count = stats["value_count"]
        if not value_count:
            return cls()
        null_count = row_count - value_count
        delta = stats["q50"] - stats["mean_value"]
        sum_squares = (stats["std_value"] or 0.0) ** 2 * (
            value_count - 1
        ) + delta**2 * value_count * null_count / row_count
        mean = stats["mean_value"] + delta * null_count / row_count
        return cls(stats["q50"], mean, math.sqrt(sum_squares / row_count) or 1.0)


@dataclass(frozen=True)
class FeatureEncoding:
    """Fitted scalers, imputation values and category statistics.

    ``categories`` holds the training counts ``rows`` and ``positives`` per ``feature`` and imputed ``category``.
    ``fold_rows`` and ``fold_positives`` hold the same counts per fold.
    """

    scales: dict[str, NumericScaler]
    category_fills: dict[str, str]
    categories: DataFrame

    @classmethod
    def fit(cls, train: DataFrame, features: Features, strategy: CategoryFill) -> Self:
        """Fit on ``train``, which needs ``subscriber_id``, a 0/1 ``label``, and numeric and categorical features."""
        return cls.fit_each(train, features, [strategy])[strategy]

    @classmethod
    def fit_each(
        cls, train: DataFrame, features: Features, strategies: Sequence[CategoryFill]
    ) -> dict[CategoryFill, Self]:
        """Fit one encoding per imputation strategy, computing numeric statistics and category counts only once."""
        spark = train.sparkSession
        columns = features.categorical

        def fit_categories() -> list[tuple[dict[str, str], DataFrame]]:
            counts = _count_categories(train, columns)
            return map_concurrently(
                spark,
                lambda strategy: _impute_categories(counts, columns, strategy),
                strategies,
            )

        scalers, categories = run_concurrently(
            spark, lambda: _fit_numeric_scalers(train, features.numeric), fit_categories
        )
        return {
            strategy: cls(scalers, *imputed)
            for strategy, imputed in zip(strategies, categories)
        }

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        metadata = files.read_json(spark, files.join_path(path, "encoding.json"))
        scalers = {
            name: NumericScaler(**params)
            for name, params in metadata["numeric_features"].items()
        }
        return cls(
            scalers,
            metadata["categorical_features"],
            read_table(spark, path, "categories"),
        )

    def save(self, writer: Outputs) -> None:
        writer.table("categories", self.categories)
        scaler_params = {name: asdict(scaler) for name, scaler in self.scales.items()}
        writer.json(
            "encoding",
            {
                "numeric_features": scaler_params,
                "categorical_features": self.category_fills,
            },
        )

    @property
    def features(self) -> Features:
        return Features(tuple(self.scales), tuple(self.category_fills))

    def number(self, name: str) -> str:
        """Return the SQL expression that imputes the numeric feature ``name``."""
        return sql_filled_number(name, self.scales[name].fill)

    def standardised(self, name: str) -> str:
        """Return the SQL expression that imputes and standardises the numeric feature ``name``."""
        scaler = self.scales[name]
        return f"({self.number(name)} - {sql_double(scaler.mean)}) / {sql_double(scaler.deviation)}"

    def category(self, name: str) -> str:
        """Return the SQL expression that imputes the categorical feature ``name``."""
        return sql_filled_category(name, self.category_fills[name])

    def encode_long(self, df: DataFrame, key_col: str) -> DataFrame:
        """Encode ``df`` in long format, with one row per ``key_col`` and ``feature``.

        Numeric features are standardised. Categories are encoded as 1 if seen in training and 0 otherwise.
        """
        numeric = melt(
            df,
            {name: self.standardised(name) for name in self.scales},
            "feature",
            "number",
            [key_col],
        )
        categorical = melt(
            df,
            {name: self.category(name) for name in self.category_fills},
            "feature",
            "category",
            [key_col],
        )
        vocabulary = checkpoint(
            self.categories.select("feature", "category", lit(1.0).alias("number"))
        )
        indicators = join_lookup(
            categorical,
            vocabulary,
            ["feature", "category"],
            spread_by=key_col,
            how="left",
        )
        encoded = indicators.unionByName(numeric, allowMissingColumns=True)
        return encoded.select(
            key_col, "feature", "category", zeroifnull("number").alias("encoded_value")
        )


def _fit_numeric_scalers(
    train: DataFrame, columns: tuple[str, ...]
) -> dict[str, NumericScaler]:
    melted = melt(
        train, {name: sql_cast_double(name) for name in columns}, "feature", "value"
    )
    stats = {
        row["feature"]: row for row in describe(melted, "value", ["feature"]).collect()
    }
    if not stats:
        raise MissingInputError("There are no training subscribers")
    return {name: NumericScaler.of(stats[name]) for name in columns}


def _total_aggregations() -> list[Column]:
    return [F.sum("rows").alias("rows"), F.sum("positives").alias("positives")]


def _count_categories(train: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    with_folds = train.withColumn("_fold", expr(FOLD))
    return checkpoint(
        melt(
            with_folds,
            {name: sql_cast_string(name) for name in columns},
            "feature",
            "spelling",
            keep=["label", "_fold"],
        )
        .groupBy("feature", "spelling", "_fold")
        .agg(count("*").alias("rows"), F.sum("label").alias("positives"))
        .groupBy("feature", trim_to_null("spelling").alias("category"), "_fold")
        .agg(*_total_aggregations())
    )


def _impute_categories(
    category_counts: DataFrame, columns: tuple[str, ...], strategy: CategoryFill
) -> tuple[dict[str, str], DataFrame]:
    total_aggs = _total_aggregations()
    fill_values = dict.fromkeys(columns, MISSING_CATEGORY)
    if strategy is CategoryFill.MOST_FREQUENT:
        most_frequent = F.min(struct((-col("rows")).alias("rarity"), "category"))[
            "category"
        ]
        non_null_counts = (
            category_counts.dropna(subset="category")
            .groupBy("feature", "category")
            .agg(*total_aggs)
        )
        fill_values |= dict(
            non_null_counts.groupBy("feature").agg(most_frequent).collect()
        )

    def sum_by_fold(count_col: str) -> Column:
        return array(
            *(expr(f"sum(if(_fold = {fold}, {count_col}, 0))") for fold in range(FOLDS))
        )

    imputed = category_counts.withColumn(
        "category", coalesce("category", lookup("feature", fill_values))
    )
    fold_aggs = (
        sum_by_fold(count_col).alias(f"fold_{count_col}")
        for count_col in ("rows", "positives")
    )
    return fill_values, imputed.groupBy("feature", "category").agg(
        *total_aggs, *fold_aggs
    )

"""Convert subscriber rows into MLlib feature vectors."""

import math
from collections.abc import Callable, Iterator
from enum import StrEnum
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.types import BooleanType, DataType, DoubleType

from keepline.functions.sql_text import quote_name, sql_cast_string
from keepline.models.boosted_trees import Tree
from keepline.models.encoding import FOLD, FOLDS, FeatureEncoding
from keepline.models.slots import Category, Entries, entries, tree_margins, vectors
from keepline.operators.frames import collect_bounded, columns_of
from keepline.sources.tables import require_columns

# Above this total cardinality, one of the columns is probably an identifier rather than a feature.
MAX_CATEGORIES = 100_000

# Target encoding pseudo-count: each category's rate is smoothed as if it had this many extra rows at the overall rate.
RATE_SMOOTHING_ROWS = 200


class CategoryLayout(StrEnum):
    """Encoding strategy for categorical features.

    ``INDICATORS`` is one-hot encoding: each training value gets a 0/1 slot, and unseen values encode as all zeros.

    ``RATES`` is target encoding: each feature gets one slot with the category's positive rate minus the overall
    rate, so a single tree split can separate whole sets of categories. Unseen values encode as 0.
    """

    INDICATORS = "indicators"
    RATES = "rates"


class Vectorizer:
    """Assembles vectors of imputed, optionally standardised numeric features followed by encoded categorical ones."""

    def __init__(
        self,
        encoding: FeatureEncoding,
        layout: CategoryLayout,
        standardise: bool,
        max_categories: int,
    ):
        self.encoding = encoding
        self.layout = layout
        self.standardise = standardise
        self.max_categories = max_categories
        stats = collect_bounded(
            encoding.categories, max_categories, "category values; see max_categories"
        )
        stats.sort(key=lambda row: (-row["rows"], row["category"]))
        self._categories = {
            name: [row for row in stats if row["feature"] == name]
            for name in encoding.category_fills
        }

    @property
    def slots(self) -> list[tuple[str, str]]:
        """The source feature and slot name for each position in the vector."""
        features = self.encoding.features
        if self.layout is CategoryLayout.RATES:
            return [(name, name) for name in features.names]
        indicators = [
            (name, f"{name}={row['category']}")
            for name, rows in self._categories.items()
            for row in rows
        ]
        return [(name, name) for name in features.numeric] + indicators

    @property
    def means(self) -> list[float]:
        """The mean of each slot over the training rows."""
        means = [
            0.0 if self.standardise else scale.mean
            for scale in self.encoding.scales.values()
        ]
        for name, rows in self._categories.items():
            total = sum(row["rows"] for row in rows)
            freqs = [row["rows"] / total for row in rows]
            means += (
                [math.sumprod(freqs, self._rates(name)[:-1])]
                if self.layout is CategoryLayout.RATES
                else freqs
            )
        return means

    def vectorize(
        self, df: DataFrame, keep_cols: list[str], out_of_fold: bool = False
    ) -> DataFrame:
        """Return ``keep_cols`` and the ``features`` vector.

        For training, ``out_of_fold`` computes each row's target encoding from the other folds to avoid label leakage.
        """
        features = self._by_batch(
            df, partial(vectors, len(self.slots)), VectorUDT(), out_of_fold
        )
        return df.select(*keep_cols, features.alias("features"))

    def margins(
        self, df: DataFrame, keep_cols: list[str], trees: list[Tree]
    ) -> DataFrame:
        """Return ``keep_cols`` and the ``margin`` predicted by ``trees``, without materialising feature vectors."""
        names = self.encoding.features.names
        nodes = [
            (
                tree.slots.tolist(),
                tree.thresholds.tolist(),
                tree.children.tolist(),
                tree.values,
            )
            for tree in trees
        ]
        compute_margins = partial(
            tree_margins, nodes, [names.index(feature) for feature, _ in self.slots]
        )
        return df.select(
            *keep_cols,
            self._by_batch(df, compute_margins, DoubleType()).alias("margin"),
        )

    def _by_batch(
        self,
        df: DataFrame,
        convert: Callable[[Entries], pa.Array],
        return_type: DataType,
        out_of_fold: bool = False,
    ) -> Column:
        """Return an Arrow UDF column that encodes each batch of ``df`` as slot entries and applies ``convert``."""
        encoding = self.encoding
        require_columns(df, encoding.features.names, "subscribers")
        numeric_sql = encoding.standardised if self.standardise else encoding.number
        bool_cols = columns_of(df, BooleanType)
        category_exprs = (
            quote_name(name) if name in bool_cols else sql_cast_string(name)
            for name in self._categories
        )
        input_exprs = [
            *map(numeric_sql, encoding.scales),
            *category_exprs,
            *([FOLD] if out_of_fold else []),
        ]
        encode_batch = partial(entries, len(encoding.scales), list(self._lookups()))

        @arrow_udf(return_type)
        def convert_batch(*columns: pa.Array) -> pa.Array:
            return convert(encode_batch(columns))

        return convert_batch(*map(expr, input_exprs))

    def _lookups(self) -> Iterator[Category]:
        slot_offset = len(self.encoding.scales)
        for name, rows in self._categories.items():
            if self.layout is CategoryLayout.RATES:
                width = 1
                values = [self._rates(name, fold) for fold in (*range(FOLDS), None)]
            else:
                width = len(rows)
                values = [[1.0] * len(rows) + [0.0]] * (FOLDS + 1)
            vocabulary = {row["category"]: index for index, row in enumerate(rows)}
            slots = slot_offset + np.minimum(np.arange(len(rows) + 1), width - 1)
            yield self.encoding.category_fills[name], vocabulary, slots, np.array(
                values
            )
            slot_offset += width

    def _rates(self, feature: str, excluded_fold: int | None = None) -> list[float]:
        def get_counts(name: str) -> list[int]:
            stats = self._categories[feature]
            return [
                row[name]
                - (0 if excluded_fold is None else row[f"fold_{name}"][excluded_fold])
                for row in stats
            ]

        row_counts = get_counts("rows")
        positive_counts = get_counts("positives")
        total_rows = max(sum(row_counts), 1)
        total_positives = sum(positive_counts)
        residuals = (
            (positives * total_rows - count * total_positives) / total_rows
            for positives, count in zip(positive_counts, row_counts)
        )
        return [
            *(
                residual / (count + RATE_SMOOTHING_ROWS)
                for residual, count in zip(residuals, row_counts)
            ),
            0.0,
        ]

"""Churn rates across multiple dimensions, computed in a single scan."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, zeroifnull

from keepline.functions.bands import Bands
from keepline.functions.ratios import rounded_percent
from keepline.functions.sql_text import sql_string
from keepline.operators.frames import create_literal_df

CHURN_FLAG = "churn_flag_30d"


@dataclass(frozen=True)
class Dimension:
    """A subscriber segmentation, either by a 1-based band ``number`` named by ``labels`` or by a string ``value``.

    The first ``listed`` bands appear in the output even when empty.
    """

    analysis: str
    number: Column | None = None
    labels: tuple[str | None, ...] = ()
    listed: int = 0
    value: Column | None = None

    @classmethod
    def banded(cls, analysis: str, bands: Bands, list_empty: bool = False) -> Self:
        return cls(
            analysis,
            bands.number(),
            (*bands.labels, bands.rest_label),
            len(bands.labels) if list_empty else 0,
        )

    @classmethod
    def by_value(cls, analysis: str, value: Column) -> Self:
        return cls(analysis, value=value.cast("string"))

    def membership(self, key_col: str) -> str:
        """Return SQL mapping the band number or value in ``key_col`` to a struct of analysis, band and segment."""
        labels_sql = ", ".join(
            "null" if label is None else sql_string(label) for label in self.labels
        )
        order, segment = (
            ("0", key_col)
            if self.number is None
            else (key_col, f"string(get(array({labels_sql}), {key_col} - 1))")
        )
        return f"named_struct('analysis', {sql_string(self.analysis)}, 'band_order', {order}, 'segment', {segment})"


def churn_measures(weight: Column | None = None) -> list[Column]:
    """Return the aggregates ``subscribers``, ``churners_30d`` and ``churn_rate_30d_pct``.

    ``weight`` is the number of subscribers each row represents and defaults to 1.
    """
    weight = lit(1) if weight is None else weight
    subscribers = zeroifnull(F.sum(weight))
    churners = zeroifnull(F.sum(when(col(CHURN_FLAG), weight)))
    return [
        subscribers.alias("subscribers"),
        churners.alias("churners_30d"),
        rounded_percent(churners, subscribers).alias("churn_rate_30d_pct"),
    ]


def churn_by(
    df: DataFrame, dimensions: Sequence[Dimension], weight: str | None = None
) -> DataFrame:
    """Compute the ``churn_measures`` per ``analysis``, ``band_order`` and ``segment``.

    Rows are pre-aggregated by their combination of segments, so only those counts are exploded per dimension.
    """
    dimensions_by_key = {
        f"_key_{index}": dimension for index, dimension in enumerate(dimensions)
    }
    group_keys = [
        (dim.value if dim.number is None else dim.number).alias(key)
        for key, dim in dimensions_by_key.items()
    ]
    counts_df = df.groupBy(CHURN_FLAG, *group_keys).agg(
        F.sum(weight or lit(1)).alias("weight")
    )
    segments_sql = ", ".join(
        dimension.membership(key) for key, dimension in dimensions_by_key.items()
    )
    segments_df = counts_df.selectExpr(
        f"inline(array({segments_sql}))", CHURN_FLAG, "weight"
    )

    placeholder_rows = [
        (dimension.analysis, band_number, label, False, 0)
        for dimension in dimensions
        for band_number, label in enumerate(
            dimension.labels[: dimension.listed], start=1
        )
    ]
    if placeholder_rows:
        ddl = f"analysis string, band_order int, segment string, {CHURN_FLAG} boolean, weight long"
        segments_df = segments_df.unionByName(
            create_literal_df(df.sparkSession, placeholder_rows, ddl)
        )
    return segments_df.groupBy("analysis", "band_order", "segment").agg(
        *churn_measures(col("weight"))
    )

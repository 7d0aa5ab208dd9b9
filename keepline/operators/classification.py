"""Binary classification metrics.

``scored_df`` has a 0/1 ``label`` and a ``score`` between 0 and 1; ``group_cols`` lists its grouping columns.
A score at or above the threshold predicts 1. Metrics with a zero denominator are 0.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    explode,
    floor,
    inline,
    lit,
    max_by,
    row_number,
    sequence,
    struct,
    when,
)

from keepline.functions.ratios import ratio_or_zero
from keepline.operators.frames import melt

CONFUSION_COLUMNS = ("tn", "fp", "fn", "tp")
THRESHOLD_METRICS = ("accuracy", "precision", "recall", "f1_score")

# Inclusive bounds of the threshold sweep, in hundredths.
LOWEST_STEP, HIGHEST_STEP = 5, 95

RECALL_TARGET_PERCENT = 80
BEST_F1 = "Maximum F1"
RECALL_TARGET = f"Recall >= {RECALL_TARGET_PERCENT}%"


def confusion_counts(
    predicted: Column, positives: Column, negatives: Column
) -> list[Column]:
    """Return the ``CONFUSION_COLUMNS`` aggregates, given each row's count of ``positives`` and ``negatives``."""
    cells = {
        "tn": (~predicted, negatives),
        "fp": (predicted, negatives),
        "fn": (~predicted, positives),
        "tp": (predicted, positives),
    }
    return [
        F.sum(when(condition, count).otherwise(0)).alias(name)
        for name, (condition, count) in cells.items()
    ]


def class_counts() -> list[Column]:
    """Return aggregates that count the ``positives`` and ``negatives``."""
    return [
        count_if(col("label") == 1).alias("positives"),
        count_if(col("label") == 0).alias("negatives"),
    ]


def _class_metrics(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    return {
        "precision": ratio_or_zero(tp, tp + fp),
        "recall": ratio_or_zero(tp, tp + fn),
        "f1_score": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
    }


def with_threshold_metrics(confusion_df: DataFrame) -> DataFrame:
    """Add the ``THRESHOLD_METRICS`` to a DataFrame of confusion matrix counts."""
    tn, fp, fn, tp = map(col, CONFUSION_COLUMNS)
    accuracy = ratio_or_zero(tp + tn, tn + fp + fn + tp)
    return confusion_df.withColumns(
        {"accuracy": accuracy, **_class_metrics(tp, fp, fn)}
    )


def compute_confusion_matrix(
    scored_df: DataFrame, group_cols: Sequence[str], threshold: float
) -> DataFrame:
    label = col("label")
    return scored_df.groupBy(*group_cols).agg(
        *confusion_counts(col("score") >= threshold, label, 1 - label)
    )


def build_classification_report(
    confusion_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return precision, recall, F1 and support per class, followed by the macro and weighted averages."""
    tn, fp, fn, tp = map(col, CONFUSION_COLUMNS)
    n_neg, n_pos = tn + fp, tp + fn
    neg_metrics = _class_metrics(tn, fn, fp)
    pos_metrics = _class_metrics(tp, fp, fn)
    macro = {name: (neg_metrics[name] + pos_metrics[name]) / 2 for name in pos_metrics}
    weighted = {
        name: ratio_or_zero(
            neg_metrics[name] * n_neg + pos_metrics[name] * n_pos, n_neg + n_pos
        )
        for name in pos_metrics
    }

    def build_report_row(
        label: str, metrics: dict[str, Column], support: Column
    ) -> Column:
        metric_cols = (metric.alias(name) for name, metric in metrics.items())
        return struct(
            lit(label).alias("class_label"), *metric_cols, support.alias("support")
        )

    report_rows = array(
        build_report_row("0", neg_metrics, n_neg),
        build_report_row("1", pos_metrics, n_pos),
        build_report_row("macro avg", macro, n_neg + n_pos),
        build_report_row("weighted avg", weighted, n_neg + n_pos),
    )
    return confusion_df.select(*group_cols, inline(report_rows))


def sweep_thresholds(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute metrics and confusion matrix counts per group at each threshold from 0.05 to 0.95.

    Scores are pre-aggregated into buckets of width 0.01, leaving at most 101 rows per group.
    """
    score = col("score")
    nearest_step = floor(score * 100 + 0.5)
    score_bucket = when(nearest_step / 100 <= score, nearest_step).otherwise(
        nearest_step - 1
    )
    predicted = col("reached") >= col("step")
    confusion_df = (
        scored_df.groupBy(*group_cols, score_bucket.alias("reached"))
        .agg(*class_counts())
        .withColumn("step", explode(sequence(lit(LOWEST_STEP), lit(HIGHEST_STEP))))
        .groupBy(*group_cols, (col("step") / 100).alias("threshold"))
        .agg(*confusion_counts(predicted, col("positives"), col("negatives")))
    )
    return with_threshold_metrics(confusion_df).select(
        *group_cols, "threshold", *THRESHOLD_METRICS, *CONFUSION_COLUMNS
    )


def select_operating_points(
    sweep_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Select the best row of ``sweep_df`` per group and ``strategy``, breaking ties by lowest threshold.

    ``BEST_F1`` maximises F1. ``RECALL_TARGET`` maximises precision among the thresholds that meet the
    recall target, and produces no row if none does.
    """
    meets_recall_target = f"tp > 0 and 100 * tp >= {RECALL_TARGET_PERCENT} * (tp + fn)"
    objectives = {
        BEST_F1: "f1_score",
        RECALL_TARGET: f"if({meets_recall_target}, precision, null)",
    }
    rank_window = Window.partitionBy(*group_cols, "strategy").orderBy(
        desc("merit"), "threshold"
    )
    return (
        melt(sweep_df, objectives, "strategy", "merit", keep=sweep_df.columns)
        .dropna(subset="merit")
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") == 1)
        .select(
            *group_cols, "strategy", "threshold", *THRESHOLD_METRICS, *CONFUSION_COLUMNS
        )
    )


def select_thresholds(
    operating_points_df: DataFrame, group_col: str
) -> dict[str, float]:
    """Return each group's recall-target threshold, falling back to its best-F1 threshold.

    Takes the output of ``select_operating_points``. Results are collected, so the number of groups should be small.
    """
    preferred_threshold = max_by("threshold", col("strategy") == RECALL_TARGET)
    return dict(
        operating_points_df.groupBy(group_col).agg(preferred_threshold).collect()
    )

"""Ranking metrics: ROC-AUC, average precision, top-decile recall and lift, and risk deciles.

``scored_df`` has ``subscriber_id``, a 0/1 ``label`` and a ``score``; ``group_cols`` names its grouping columns.
All functions handle ties exactly, and no group has to fit into a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from keepline.functions.ratios import ceil_divide, clamp, floor_divide, ratio_or_zero
from keepline.operators.classification import (
    class_counts,
    confusion_counts,
    with_threshold_metrics,
)
from keepline.operators.joins import join_lookup, filter_by_keys
from keepline.operators.ordering import with_running_totals
from keepline.sources.workspace import checkpoint

RANKING_METRICS = ("roc_auc", "pr_auc", "recall_at_top10", "lift_at_top10")

# AUC estimates bin scores by log-odds, which gives fine resolution near both 0 and 1.
BINS_PER_LOG_ODDS = 512
MAX_LOG_ODDS = 40
ROC_AUC_TOLERANCE = 0.002
PR_AUC_TOLERANCE = 0.01


def build_score_curve(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return one row per group and distinct score, with its counts of ``positives`` and ``negatives``.

    ``tp`` and ``fp`` are cumulative counts at or above the score; ``positives_total`` and ``negatives_total``
    are the group totals.
    """
    histogram_df = scored_df.groupBy(*group_cols, "score").agg(*class_counts())
    curve_df = with_running_totals(
        histogram_df, group_cols, [desc("score")], ["positives", "negatives"]
    )
    return curve_df.withColumnsRenamed(
        {"positives_through": "tp", "negatives_through": "fp"}
    )


def _positive_negative_pair_count() -> Column:
    return F.max("positives_total").cast("double") * F.max("negatives_total")


def curve_areas() -> list[Column]:
    """Return ``roc_auc`` and ``pr_auc`` aggregates over ``build_score_curve`` rows; null unless both classes occur."""
    positives = col("positives")
    tp = col("tp")
    fp = col("fp")
    negatives_below = col("negatives_total") - fp + col("negatives") / 2
    average_precision = try_divide(
        F.sum(positives * (tp / (tp + fp))), F.max("positives_total")
    )
    return [
        try_divide(
            F.sum(positives * negatives_below), _positive_negative_pair_count()
        ).alias("roc_auc"),
        when(_positive_negative_pair_count() > 0, average_precision).alias("pr_auc"),
    ]


def compute_metrics(
    scored_df: DataFrame, group_cols: Sequence[str], threshold: Column | float
) -> DataFrame:
    """Compute all metrics per group: ``row_count``, ``positives``, the confusion counts and metrics at
    ``threshold``, ``top10_positives`` and the ``RANKING_METRICS``.

    The top decile is the first 10% of rows, rounded up, ordered by score descending and then ``subscriber_id``.
    """
    positives = col("positives")
    negatives = col("negatives")
    tie_size = positives + negatives
    top_size = ceil_divide(col("positives_total") + col("negatives_total"), lit(10))
    rows_in_top = clamp(top_size - (col("tp") + col("fp") - tie_size), lit(0), tie_size)
    needs_tiebreak = (
        (rows_in_top > 0) & (rows_in_top < tie_size) & (positives > 0) & (negatives > 0)
    )

    summary_df = checkpoint(
        build_score_curve(scored_df, group_cols)
        .groupBy(*group_cols)
        .agg(
            F.sum(tie_size).alias("row_count"),
            F.sum(positives).alias("positives"),
            *confusion_counts(col("score") >= threshold, positives, negatives),
            *curve_areas(),
            F.sum(rows_in_top).alias("top10_rows"),
            F.sum(
                when(needs_tiebreak, 0).otherwise(least(rows_in_top, positives))
            ).alias("top10_positives"),
            F.max(when(needs_tiebreak, col("score"))).alias("contested_score"),
            F.max(when(needs_tiebreak, rows_in_top)).alias("contested_seats"),
        )
    )
    top_positives = col("top10_positives")
    return with_threshold_metrics(
        _break_top_decile_ties(summary_df, scored_df, group_cols)
    ).withColumns(
        {
            "recall_at_top10": ratio_or_zero(top_positives, positives),
            "lift_at_top10": ratio_or_zero(
                top_positives / col("top10_rows"), positives / col("row_count")
            ),
        }
    )


def _break_top_decile_ties(
    summary_df: DataFrame, scored_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Break ties by lowest ``subscriber_id`` where the top-decile cutoff splits a score shared by both classes.

    IDs are read and sorted only for the cutoff score.
    """
    metrics_df = summary_df.drop("contested_score", "contested_seats")
    cutoff_ties_df = summary_df.select(
        *group_cols, col("contested_score").alias("score"), "contested_seats"
    ).dropna()
    if cutoff_ties_df.isEmpty():
        return metrics_df

    tied_rows_df = (
        join_lookup(
            scored_df,
            checkpoint(cutoff_ties_df),
            [*group_cols, "score"],
            spread_by="subscriber_id",
        )
        .groupBy(*group_cols, "subscriber_id", "label", "contested_seats")
        .agg(count("*").alias("copies"))
    )
    copies = col("copies")
    rows_in_top = clamp(
        col("contested_seats") - (col("copies_through") - copies), lit(0), copies
    )
    tiebreak_positives_df = (
        with_running_totals(
            tied_rows_df, group_cols, ["subscriber_id", "label"], ["copies"]
        )
        .groupBy(*group_cols)
        .agg(F.sum(rows_in_top * col("label")).alias("seated_positives"))
    )
    return (
        metrics_df.join(tiebreak_positives_df, list(group_cols), "left")
        .withColumn(
            "top10_positives", col("top10_positives") + zeroifnull("seated_positives")
        )
        .drop("seated_positives")
    )


def decile_of_rank(rank: Column, group_size: Column) -> Column:
    """Return the targeting decile for a 1-based rank. Decile 1 never holds more than 10% of the rows."""
    return ceil_divide(10 * rank, group_size).cast("int")


def assign_risk_deciles(
    scored_df: DataFrame, group_cols: Sequence[str], round_up: bool
) -> DataFrame:
    """Order each group by score descending, then ``subscriber_id``, and add ``risk_decile``.

    The first k deciles hold k tenths of the rows: rounded up for lift tables, rounded down (as in
    ``decile_of_rank``) for targeting. Duplicate rows are ranked together and returned as one row per decile
    they span, with their count in that decile in ``copies``.
    """
    distinct_df = scored_df.groupBy(*group_cols, "subscriber_id", "label", "score").agg(
        count("*").alias("copies")
    )
    ranked_df = with_running_totals(
        distinct_df, group_cols, [desc("score"), "subscriber_id", "label"], ["copies"]
    )

    group_size = col("copies_total")
    last_rank = col("copies_through")
    decile = col("risk_decile")
    offset = last_rank - col("copies")
    divide = ceil_divide if round_up else floor_divide
    candidates = sequence(
        floor_divide(10 * offset, group_size).cast("int") + 1,
        decile_of_rank(last_rank, group_size),
    )
    start = divide((decile - 1) * group_size, lit(10))
    end = divide(decile * group_size, lit(10))
    return (
        ranked_df.withColumn("risk_decile", explode(candidates))
        .withColumn("copies", least(last_rank, end) - greatest(offset, start))
        .filter(col("copies") > 0)
        .drop("copies_through", "copies_total")
    )


def build_lift_table(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the size, churn rate, mean score, lift and cumulative capture of each group's risk deciles."""
    copies = col("copies")
    churners = col("churners")
    deciles_df = (
        assign_risk_deciles(scored_df, group_cols, round_up=True)
        .groupBy(*group_cols, "risk_decile")
        .agg(
            F.sum(copies).alias("customers"),
            F.sum(copies * col("label")).alias("churners"),
            (F.sum(copies * col("score")) / F.sum(copies)).alias("average_score"),
        )
    )
    group_window = Window.partitionBy(*group_cols)
    total_churners = F.sum(churners).over(group_window)
    cumulative_churners = F.sum(churners).over(group_window.orderBy("risk_decile"))
    churn_rate = churners / col("customers")
    return deciles_df.select(
        *group_cols,
        "risk_decile",
        "customers",
        "churners",
        churn_rate.alias("churn_rate"),
        "average_score",
        try_divide(
            churn_rate, total_churners / F.sum("customers").over(group_window)
        ).alias("lift"),
        cumulative_churners.alias("cumulative_churners"),
        try_divide(cumulative_churners, total_churners).alias("cumulative_capture"),
    )


def estimate_curve_areas(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Estimate ``roc_auc`` and ``pr_auc`` per group within their tolerances, with ``row_count`` and ``positives``.

    A single pass counts probabilities in a fixed number of bins and treats each bin as a tie. The counts also
    give an upper bound on the binning error. Groups whose scores are so close together that this bound exceeds
    the tolerance fall back to the exact computation.
    """
    score = col("score")
    log_odds = (
        when(score <= 0, -MAX_LOG_ODDS)
        .when(score >= 1, MAX_LOG_ODDS)
        .otherwise(log(score / (1 - score)))
    )
    binned = scored_df.groupBy(
        *group_cols,
        floor(greatest(log_odds, lit(-MAX_LOG_ODDS)) * BINS_PER_LOG_ODDS).alias("bin"),
    )

    positives, negatives, tp, fp = map(col, ("positives", "negatives", "tp", "fp"))
    group_window = Window.partitionBy(*group_cols)
    cumulative_window = group_window.orderBy(desc("bin"))
    curve_df = binned.agg(
        *class_counts(), (F.min(score) < F.max(score)).alias("blurred")
    ).withColumns(
        {
            "tp": F.sum(positives).over(cumulative_window),
            "fp": F.sum(negatives).over(cumulative_window),
            "positives_total": F.sum(positives).over(group_window),
            "negatives_total": F.sum(negatives).over(group_window),
        }
    )

    # Within a bin, precision is highest when positives rank first, and lowest at the first positive when they rank last.
    ambiguous_positives = when(col("blurred"), positives.cast("double")).otherwise(0.0)
    max_precision = ratio_or_zero(tp, tp + fp - negatives)
    min_precision = (tp - positives + 1) / (tp - positives + 1 + fp)
    within_tolerance = (
        F.sum(ambiguous_positives * negatives) / 2
        <= ROC_AUC_TOLERANCE * _positive_negative_pair_count()
    ) & (
        F.sum(ambiguous_positives * (max_precision - min_precision))
        <= PR_AUC_TOLERANCE * F.sum(positives)
    )
    agg_exprs = [
        F.sum(positives + negatives).alias("row_count"),
        F.sum(positives).alias("positives"),
        *curve_areas(),
    ]
    estimates_df = checkpoint(
        curve_df.groupBy(*group_cols).agg(*agg_exprs, within_tolerance.alias("certain"))
    )

    accepted_df = estimates_df.filter("certain").drop("certain")
    fallback_keys_df = estimates_df.filter("not certain").select(*group_cols)
    if fallback_keys_df.isEmpty():
        return accepted_df
    exact_curve_df = build_score_curve(
        filter_by_keys(scored_df, checkpoint(fallback_keys_df)), group_cols
    )
    return accepted_df.unionByName(exact_curve_df.groupBy(*group_cols).agg(*agg_exprs))

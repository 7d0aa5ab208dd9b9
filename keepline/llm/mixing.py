"""Mix sources to target weights using full epochs, then quality-weighted sampling without replacement.

Sampling follows Efraimidis and Spirakis (2006). Each document's sampling key is an exponential variate divided by its
quality, and a source's documents are selected in key order until its budget is used. Uses only DataFrame functions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    expr,
    floor,
    greatest,
    isnan,
    isnotnull,
    least,
    lit,
    log,
    nanvl,
    pmod,
    struct,
    try_divide,
    xxhash64,
)

from keepline.operators.joins import join_lookup
from keepline.operators.ordering import number_rows, with_running_totals
from keepline.settings import SEED
from keepline.sources.workspace import Scratch, checkpoint

MIN_QUALITY = 0.01


def lexical_diversity(words: Column | str) -> Column:
    """Compute Herdan's C for an array of words, from 0 (a single repeated word) to 1 (all words distinct)."""
    return try_divide(log(F.size(array_distinct(words))), log(F.size(words)))


def assign_cyclic_weights(
    documents: DataFrame, weight_cycle: Sequence[float], source_col: str = "source"
) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``weight_cycle``, in code point order with null last."""
    sources = documents.select(col(source_col).alias("source")).distinct()
    numbered = number_rows(sources, [asc_nulls_last("source")], "number")
    weights = lit([float(weight) for weight in weight_cycle])
    return numbered.select(
        "source", weights[(col("number") - 1) % len(weight_cycle)].alias("weight")
    )


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    size: Column | str,
    quality: Column | str,
    identity: Sequence[Column | str],
    source_col: str = "source",
    budget_share: float = 1.0,
    max_epochs: int = 1,
    seed: int = SEED,
) -> DataFrame:
    """Return each input row as a ``document`` struct with its ``size``, ``source_size``, ``target`` and ``copies``.

    The budget is ``budget_share`` times the total document size, allocated to sources in proportion to ``weights``
    (``source``, ``weight``). Each target is capped at ``max_epochs`` times the source's size, and the excess is
    redistributed by weight. A document gets one copy per full epoch in its source's target, plus one if it is sampled
    for the remainder. Sampling stops at the document that brings the total closest to the target. Sampling keys are
    derived from a hash of ``identity`` and ``seed``, so results are deterministic across reruns and task retries,
    regardless of row order and partitioning.

    Null is treated as a regular source. A source without a positive weight has target 0. A null or negative size counts
    as 0, and such documents get no copies. A quality that is null or below ``MIN_QUALITY`` is clamped to that minimum.
    Rows with equal keys, such as duplicates, all count towards the size and are sampled as a unit. Documents are never
    truncated. Input columns may have any names, and empty input gives an empty result.

    Only keys and sizes are sorted, and range partitioning spreads a large source over many tasks. A single cutoff key
    per source is joined back to the documents, which are read twice and shuffled only if there are too many sources to
    broadcast.
    """
    uniform = (pmod(xxhash64(lit(seed), *identity), lit(2**52)) + 0.5) / 2**52
    projected = documents.select(struct("*"), source_col, size, quality, uniform)
    rows = projected.toDF("document", "source", "size", "quality", "draw").select(
        "document",
        "source",
        greatest(col("size").cast("long"), lit(0)).alias("size"),
        (-log("draw") / greatest(nanvl("quality", lit(0.0)), lit(MIN_QUALITY))).alias(
            "key"
        ),
    )
    with Scratch(documents.sparkSession, "mix") as scratch:
        key_sizes = scratch.table(
            rows.groupBy("source", "key").agg(F.sum("size").alias("size"))
        )
        budgets = scratch.table(
            _allocate_budgets(key_sizes, weights, budget_share, max_epochs, scratch)
        )
        running_totals = _join_source_lookup(
            with_running_totals(key_sizes, ["source"], ["key"], ["size"]), budgets
        )
        sampled = running_totals.filter(
            "size_through - size / 2 <= target - epochs * source_size"
        )
        cutoffs = sampled.groupBy("source").agg(F.max("key").alias("cutoff"))
        sampling_plan = checkpoint(_join_on_source(budgets, cutoffs))
    copies = expr("if(size > 0, epochs + if(key <= cutoff, 1, 0), 0)").alias("copies")
    return _join_source_lookup(rows, sampling_plan).select(
        "document", "size", "source_size", "target", copies
    )


def expand_mixed_documents(mix: DataFrame) -> DataFrame:
    """Expand the output of ``mix_sources`` into the original rows, each repeated ``copies`` times."""
    repeats = explode(array_repeat(lit(0), col("copies").cast("int")))
    return mix.select("document", repeats).select("document.*")


def _allocate_budgets(
    key_sizes: DataFrame,
    weights: DataFrame,
    budget_share: float,
    max_epochs: int,
    scratch: Scratch,
) -> DataFrame:
    """Compute each source's ``source_size``, ``target`` and number of full ``epochs`` by water-filling.

    Sources reach their caps in order of cap-to-weight ratio. Each source gives a candidate rate (budget per unit of
    weight) by assuming that only the sources before it are capped. The largest candidate is the actual rate.
    """
    sizes = key_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    valid_weights = weights.filter((col("weight") > 0) & ~isnan("weight"))
    weighted = _join_on_source(
        sizes,
        valid_weights.groupBy("source").agg(
            F.max("weight").cast("double").alias("weight")
        ),
    )
    sources = scratch.table(weighted.withColumn("cap", col("source_size") * max_epochs))
    budget = float(budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0))

    cap_ratios = sources.filter(isnotnull("weight")).withColumn(
        "cap_per_weight", col("cap") / col("weight")
    )
    running_totals = with_running_totals(
        cap_ratios, [], ["cap_per_weight", "source"], ["cap", "weight"]
    )
    candidate_rate = (budget - expr("cap_through - cap")) / expr(
        "weight_total - weight_through + weight"
    )
    budget_per_weight = running_totals.agg(F.max(candidate_rate)).first()[0] or 0.0

    target = least(col("cap"), coalesce("weight", lit(0.0)) * budget_per_weight)
    epochs = coalesce(floor(try_divide(target, "source_size")), lit(0))
    return sources.select(
        "source", "source_size", target.alias("target"), epochs.alias("epochs")
    )


def _join_source_lookup(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left-join a per-source lookup with null-safe equality, using the ``key`` column of ``df`` to mitigate skew."""
    return join_lookup(
        df, lookup, ["source"], spread_by="key", how="left", null_safe=True
    )


def _join_on_source(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left-join two DataFrames that each have one row per source, using null-safe equality."""
    lookup = right.withColumnRenamed("source", "of_source")
    return left.join(lookup, col("source").eqNullSafe(col("of_source")), "left").drop(
        "of_source"
    )

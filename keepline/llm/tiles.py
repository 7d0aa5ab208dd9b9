"""Partition the similarity self-join into bounded tasks, regardless of the size of a near-duplicate group.

Sets that share prefix tokens are grouped into a *zone*, which is split into *cells* of bounded size. Two cells with
enough prefix tokens in common form a candidate pair, and the smaller (``guest``) is replicated to the larger
(``host``). A *tile* is the unit of work for one task: either a host cell with about one cell's worth of guest sets, or
a single cell joined with itself. Any partitioning produces the same links; this one keeps replication low.
"""

from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    size,
    struct,
    xxhash64,
)

from keepline.llm.prefix_filter import join_tile
from keepline.operators.joins import salted_join
from keepline.sources.workspace import Scratch

# A cell holds about CELL_SETS sets of up to SET_TOKENS tokens, or proportionally fewer larger sets.
CELL_SETS = 1024
SET_TOKENS = 1024


def search_links(
    sets: DataFrame,
    threshold: Fraction,
    cell_sets: int,
    count_links: bool,
    scratch: Scratch,
) -> DataFrame:
    """Find similar sets and return rows of set ``id``, a connected ``root`` and a count of ``linked`` members.

    If ``count_links`` is false, the roots yield the same connected components, but the counts only indicate whether a
    set has any link.
    """
    prefix_token = explode(F.slice("tokens", 1, "prefix"))
    prefix_entries = sets.select(
        "id", "members", "shared", "matches", prefix_token.alias("token")
    )
    token_stats = prefix_entries.groupBy("token").agg(
        F.min("id").alias("anchor"), count("*").alias("holders")
    )
    anchors = scratch.table(token_stats.filter("holders > 1").drop("holders"))
    postings = scratch.table(
        salted_join(prefix_entries, anchors, ["token"], spread_by="id")
    )

    padded_size = greatest("shared", lit(SET_TOKENS)).alias("room")
    num_cells = ceil(F.sum("room") / (cell_sets * SET_TOKENS)).alias("parts")
    anchored = scratch.table(
        postings.groupBy("id", "members", padded_size).agg(
            F.min("anchor").alias("anchor")
        )
    )
    marked_sets = _mark_resolved_sets(
        anchored, sets, num_cells, threshold, count_links, scratch
    )
    cells = scratch.table(_assign_cells(marked_sets, num_cells, scratch))
    set_tiles = cells.select("id", "cell").join(
        scratch.table(_build_tiles(postings, cells, num_cells, scratch)), "cell"
    )

    def search_tile(tile: pa.Table) -> pa.Table:
        return join_tile(tile, threshold)

    tiled = sets.drop("twins").join(
        set_tiles.select("id", "host", "party", expr("cell != host as second")), "id"
    )
    links = tiled.groupBy("host", "party").applyInArrow(
        search_tile, "id long, root long, linked long"
    )
    return links.union(cells.filter("settled").select("id", "cell.zone.id", "others"))


def _mark_resolved_sets(
    anchored: DataFrame,
    sets: DataFrame,
    num_cells: Column,
    threshold: Fraction,
    count_links: bool,
    scratch: Scratch,
) -> DataFrame:
    """In anchor groups larger than one cell, flag the sets that need no pairwise comparison as ``settled``.

    A group's *core* is the tokens present in most of its sets. The overlap of two sets is at least the core size minus
    the core tokens that each is missing. If this lower bound meets the threshold for each set paired with itself, it
    also does for the two together. Such pairs are counted without being compared, so a very large group of
    near-duplicates takes linear time.

    If ``count_links`` is false, only connectivity matters, so less similar duplicates are resolved as well.
    """
    group_sizes = anchored.groupBy("anchor").agg(num_cells, count("*").alias("crowd"))
    skewed_anchors = scratch.table(group_sizes.filter("parts > 1"))
    if skewed_anchors.isEmpty():
        return anchored.withColumn("settled", lit(False))
    skewed_rows = salted_join(anchored, skewed_anchors, ["anchor"], spread_by="id")
    skewed = scratch.table(skewed_rows.join(sets.select("id", "size", "tokens"), "id"))
    by_token = skewed.select(
        "anchor", "crowd", explode("tokens").alias("token")
    ).groupBy("anchor", "crowd", "token")
    cores = (
        by_token.count()
        .filter("2 * count > crowd")
        .groupBy("anchor")
        .agg(collect_list("token").alias("core"))
    )

    min_overlap = expr("2L * size(array_intersect(tokens, core)) - size(core)")
    with_bounds = salted_join(
        skewed, scratch.table(cores), ["anchor"], spread_by="id"
    ).withColumn("bound", min_overlap)
    if count_links:
        flags = with_bounds.select(
            "id",
            _meets_jaccard_threshold(col("bound"), 2 * col("size"), threshold).alias(
                "settled"
            ),
        )
    else:
        hubs = with_bounds.groupBy("anchor").agg(
            expr("max_by(id, struct(bound / size, id)) as id")
        )
        flags = _resolve_hub_links(skewed, hubs, threshold, scratch)
    return scratch.table(anchored.join(flags, "id", "left").fillna(False, "settled"))


def _resolve_hub_links(
    skewed: DataFrame, hubs: DataFrame, threshold: Fraction, scratch: Scratch
) -> DataFrame:
    """Flag each anchor's hub (the set closest to its core) and all sets verified to link to it as ``settled``."""
    hub_sets = skewed.join(hubs, "id", "left_semi").select(
        "anchor", struct("id", "size", "tokens").alias("hub")
    )
    with_hub = salted_join(skewed, scratch.table(hub_sets), ["anchor"], spread_by="id")
    overlap = size(array_intersect("tokens", "hub.tokens")).cast("long")
    is_resolved = expr("id = hub.id") | _meets_jaccard_threshold(
        overlap, expr("size + hub.size"), threshold
    )
    return with_hub.select("id", is_resolved.alias("settled"))


def _meets_jaccard_threshold(
    overlap: Column, size_sum: Column, threshold: Fraction
) -> Column:
    return (
        threshold.denominator + threshold.numerator
    ) * overlap >= threshold.numerator * size_sum


def _assign_cells(
    marked_sets: DataFrame, num_cells: Column, scratch: Scratch
) -> DataFrame:
    """Hash-partition sets into cells, with one zone per (``anchor``, ``settled``). Zones sort by average cell size."""
    zone = struct(
        ceil(F.sum("room") / num_cells).alias("room"), F.min("id").alias("id")
    )
    aggregations = zone.alias("zone"), num_cells, F.sum("members").alias("everyone")
    zones = scratch.table(marked_sets.groupBy("anchor", "settled").agg(*aggregations))
    cell = struct("zone", pmod(xxhash64("id"), "parts").alias("part")).alias("cell")
    other_members = expr("everyone - members as others")
    with_zone = salted_join(marked_sets, zones, ["anchor", "settled"], spread_by="id")
    return with_zone.select("id", cell, "settled", "parts", other_members)


def _build_tiles(
    postings: DataFrame, cells: DataFrame, num_cells: Column, scratch: Scratch
) -> DataFrame:
    """Return one row per ``cell`` in each tile, keyed by (``host``, ``party``). Self-join tiles have ``party`` -1."""
    cell_pairs = scratch.table(_find_candidate_cell_pairs(postings, cells, scratch))
    tile_counts = scratch.table(
        cell_pairs.select("host", "guest.zone.room").groupBy("host").agg(num_cells)
    )
    guest_bucket = pmod(xxhash64("guest"), "parts")
    pairs_with_counts = salted_join(
        cell_pairs, tile_counts, ["host"], spread_by="guest"
    )
    cross_cell_tiles = pairs_with_counts.select(
        "host", guest_bucket, explode(array("host", "guest"))
    ).distinct()
    self_join_cells = (
        cells.filter("not settled").groupBy("cell").count().filter("count > 1")
    )
    return cross_cell_tiles.union(self_join_cells.select("cell", lit(-1), "cell")).toDF(
        "host", "party", "cell"
    )


def _find_candidate_cell_pairs(
    postings: DataFrame, cells: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return the cell pairs that may contain a link. Joining on zones first skips pairs within a resolved zone."""
    cell_postings = postings.select("id", "token", "matches").join(cells, "id")
    by_cell = cell_postings.groupBy(
        "token", "cell", expr("parts > 1 and not settled as inward")
    )
    cell_tokens = scratch.table(by_cell.agg(F.min("matches").alias("matches")))
    zone_tokens = scratch.table(cell_tokens.select("token", "cell.zone").distinct())
    host_tokens = cell_tokens.selectExpr(
        "token", "cell.zone", "cell as host", "matches as host_matches"
    )
    return (
        cell_tokens.withColumnRenamed("cell", "guest")
        .join(zone_tokens, "token")
        .filter("guest.zone < zone or (guest.zone = zone and inward)")
        .join(host_tokens, ["token", "zone"])
        .filter("guest < host")
        .groupBy("host", "guest")
        .agg(expr("count(*) >= min(least(matches, host_matches)) as enough"))
        .filter("enough")
    )

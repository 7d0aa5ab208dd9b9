"""Connected components: distributed for graphs of any size, and in-memory for small graphs within a task."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, count, greatest, least

from keepline.operators.joins import salted_join
from keepline.sources.workspace import Scratch


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each non-root ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), which never increase the edge count
    and converge in O(log^2 n) iterations even for a path graph. Neighbours are only ever aggregated to their minimum,
    and salted joins spread the edges of high-degree nodes across tasks.
    """
    pairs = edges.select(
        greatest(*edges.columns).alias("node"), least(*edges.columns).alias("root")
    )
    links = scratch.table(pairs.filter("node > root").distinct())
    while not _is_star_forest(links):
        min_roots = scratch.table(_min_root_per_node(links)).withColumnRenamed(
            "node", "root"
        )
        large_star = salted_join(
            links, min_roots, ["root"], spread_by="node", how="left"
        )
        links = scratch.table(
            large_star.select(
                "node", coalesce("lowest", "root").alias("root")
            ).distinct()
        )

        min_roots = scratch.table(_min_root_per_node(links))
        small_star = (
            salted_join(links, min_roots, ["node"], spread_by="root")
            .filter("root > lowest")
            .drop("node")
        )
        links = scratch.table(
            min_roots.union(small_star).toDF("node", "root").distinct()
        )
    return links


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) as (node, has_root)"
    )
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("links"), bool_or("has_root").alias("has_root")
    )
    return degrees.filter("has_root and links > 1").isEmpty()


def find_local_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Map each node in ``range(num_nodes)`` to the smallest node in its component, given edges ``(src, dst)``."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        src, dst = roots[src], roots[dst]
        src, dst = src[src != dst], dst[src != dst]
    return roots

"""Approximate nearest neighbour search by inner product, using a kd-tree over low-dimensional stable projections.

The top levels of the tree partition the candidates into cells, and each task builds the lower levels over its shard of
a cell. A query visits candidates in order of projected distance and scores them on the original vectors, until the
chi-square test indicates that no remaining candidate is likely to beat its k-th best. Each query searches its home
cell first, and then any other cells that the test does not prune.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sqrt,
    xxhash64,
)

from keepline.llm.batches import to_list_array
from keepline.llm.columns import deduplicate_by_id
from keepline.llm.kd_tree import KdTree, PointIndex
from keepline.llm.projections import ROUNDING_TOLERANCE, Projection
from keepline.operators.frames import create_literal_df
from keepline.settings import SEED
from keepline.sources.workspace import Scratch, stage_table

RESULT_DDL = "query_id long, rank int, vec_id long, score double"

# Query blocks are sized to give each core this many tiles, unless that would make them smaller than SMALL_BLOCK_ROWS.
TILES_PER_CORE = 4
SMALL_BLOCK_ROWS = 1_024


@dataclass(frozen=True)
class SearchSettings:
    """Recall and partitioning settings for the nearest neighbour search.

    Each true neighbour is found with a probability of at least ``confidence``; at 1 the search is exact.

    The partition tree is fitted on at most ``sample_rows`` candidates, which also bounds the number of cells. A task
    searches about ``shard_rows`` candidates for up to about ``block_rows`` queries; larger cells, such as one skewed by
    a heavily duplicated vector, are split. The block size does not affect the result.
    """

    projections: int = 12
    confidence: float = 0.97
    sample_rows: int = 65_536
    shard_rows: int = 16_384
    block_rows: int = 16_384
    seed: int = SEED


def nearest_neighbours(
    candidates: DataFrame,
    queries: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return each query's approximate top ``k`` candidates by inner product, with schema ``RESULT_DDL``.

    Both inputs need an integer ``id_col`` and a ``vector_col``. A query never matches its own id. ``score`` is summed
    left to right from the original components in double precision. Ranks start at 1, and ties go to the smaller id.

    Rows are dropped if the id or vector is null, or the vector is empty, zero, or has a null or non-finite component.
    Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the greatest vector. A query returns all
    candidates if there are fewer than ``k``, and no rows if there are none. Other columns are not read.
    """
    spark = candidates.sparkSession
    candidates = _filter_valid_vectors(candidates, id_col, vector_col)
    queries = _filter_valid_vectors(queries, id_col, vector_col)
    max_dim = F.max(size("vector"))
    num_rows, max_norm, candidate_dim = candidates.agg(
        F.count("*"), F.max(_norm("vector")), max_dim
    ).first()
    query_dim = queries.agg(max_dim).first()[0]
    if not num_rows or not query_dim:
        return create_literal_df(spark, [], RESULT_DDL)
    dimensions = max(candidate_dim, query_dim)
    projection = Projection.draw(
        dimensions, settings.projections, max_norm, settings.confidence, settings.seed
    )

    with Scratch(spark, "neighbours") as scratch:
        index = _CandidateIndex(candidates, num_rows, projection, settings, scratch)
        probes = queries.withColumns(
            {"floor": lit(-math.inf), "home": index.home_cell("vector")}
        )
        probes = scratch.table(probes)
        home_matches = scratch.table(
            _select_top_k(index.search(probes.withColumnRenamed("home", "cell"), k), k)
        )

        kth_scores = home_matches.filter(col("rank") == k).select(
            col("query_id").alias("id"), "score"
        )
        bounded_probes = probes.join(kth_scores, "id", "left").withColumn(
            "floor", coalesce("score", "floor")
        )
        other_cells = array_remove(index.cells_in_reach("vector", "floor"), col("home"))
        routed_probes = scratch.table(
            bounded_probes.select("id", "vector", "floor", other_cells.alias("cells"))
        )
        other_matches = index.search(
            routed_probes.withColumn("cell", explode("cells")), k
        )
        return stage_table(
            _select_top_k(other_matches.unionByName(home_matches.drop("rank")), k)
        )


class _CandidateIndex:
    """Candidates partitioned into kd-tree cells.

    The number of cells is less than twice the sample size, so the cell metadata is small enough to broadcast.
    """

    def __init__(
        self,
        candidates: DataFrame,
        num_rows: int,
        projection: Projection,
        settings: SearchSettings,
        scratch: Scratch,
    ):
        self._space, self._settings = projection, settings
        self._tree = tree = _fit_partition_tree(
            candidates, num_rows, projection, settings
        )

        @arrow_udf("long")
        def assign_cell(vectors: pa.Array) -> pa.Array:
            return pa.array(
                tree.leaves_of(projection.of_candidates(projection.matrix(vectors)))
            )

        self._rows = scratch.table(candidates.withColumn("cell", assign_cell("vector")))
        self._sizes = dict(self._rows.groupBy("cell").count().collect())

    def home_cell(self, vector_col: str) -> Column:
        """Return the nearest non-empty cell."""
        return self._route(
            lambda cells, distances, _: cells[[distances.argmin()]],
            vector_col,
            lit(-math.inf),
        )[0]

    def cells_in_reach(self, vector_col: str, min_score_col: str) -> Column:
        """Return the cells that may contain a candidate scoring at least ``min_score_col``."""
        return self._route(
            lambda cells, distances, radius: cells[distances <= radius],
            vector_col,
            min_score_col,
        )

    def _route(
        self,
        select_cells: Callable[..., np.ndarray],
        vector_col: str,
        min_score_col: Column | str,
    ) -> Column:
        projection = self._space
        tree = self._tree
        cells = np.array(sorted(self._sizes))

        @arrow_udf("array<long>")
        def route(vectors: pa.Array, min_scores: pa.Array) -> pa.Array:
            matrix = projection.matrix(vectors)
            radii = map(
                projection.reach, np.linalg.norm(matrix, axis=1), min_scores.to_numpy()
            )
            points = projection.of_queries(matrix)
            selected = [
                select_cells(cells, tree.gaps(point)[cells], radius)
                for point, radius in zip(points, radii)
            ]
            return pa.array(selected, pa.list_(pa.int64()))

        return route(vector_col, min_score_col)

    def search(self, probes: DataFrame, k: int) -> DataFrame:
        """Search each cell by cogrouping every block of its ``probes`` with every shard of its candidates."""
        projection = self._space
        query_counts = dict(probes.groupBy("cell").count().collect())
        plan = plan_tile_grid(
            self._sizes,
            query_counts,
            self._settings,
            probes.sparkSession.sparkContext.defaultParallelism,
        )
        grid = broadcast(
            create_literal_df(
                probes.sparkSession, plan, "cell long, shards long, blocks long"
            )
        )

        def assign_tiles(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
            salted = df.join(grid, "cell").withColumn(
                salt_col, pmod(xxhash64("id"), f"{salt_col}s")
            )
            replicas = explode(sequence(lit(0), col(f"{replica_col}s") - 1))
            return salted.withColumn(replica_col, replicas).drop("shards", "blocks")

        def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
            return _search_shard(shard, block, projection, k)

        tile_keys = ["cell", "shard", "block"]
        shards = assign_tiles(self._rows, "shard", "block").groupBy(tile_keys)
        blocks = assign_tiles(
            probes.select("cell", "id", "vector", "floor"), "block", "shard"
        ).groupBy(tile_keys)
        return shards.cogroup(blocks).applyInArrow(
            search_tile, "query_id long, vec_id long, score double"
        )


def plan_tile_grid(
    candidate_counts: Mapping[int, int],
    query_counts: Mapping[int, int],
    settings: SearchSettings,
    cores: int,
) -> list[tuple[int, int, int]]:
    """Return (cell, shard count, block count) for each cell in ``query_counts``.

    A shard is shuffled once per block, so blocks are as large as possible while still keeping all ``cores`` busy.
    """
    shard_counts = {
        cell: math.ceil(candidate_counts[cell] / settings.shard_rows)
        for cell in query_counts
    }
    num_searches = sum(
        shard_counts[cell] * count for cell, count in query_counts.items()
    )
    block_rows = min(
        max(num_searches / (TILES_PER_CORE * cores), SMALL_BLOCK_ROWS),
        settings.block_rows,
    )
    return [
        (cell, shard_counts[cell], math.ceil(count / block_rows))
        for cell, count in query_counts.items()
    ]


def _filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vectors = df.select(
        col(id_col).cast("long").alias("id"), col(vector_col).alias("vector")
    )
    return deduplicate_by_id(
        vectors.dropna().filter((_norm("vector") > 0) & (_norm("vector") < math.inf)),
        "vector",
    )


def _norm(vector_col: str) -> Column:
    return sqrt(
        aggregate(vector_col, lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )


def _fit_partition_tree(
    candidates: DataFrame,
    num_rows: int,
    projection: Projection,
    settings: SearchSettings,
) -> KdTree:
    @arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        points = projection.of_candidates(projection.matrix(vectors))
        return to_list_array(points.ravel(), np.full(len(points), points.shape[1]))

    sample_key = pmod(xxhash64("id", lit(settings.seed)), lit(2**52)) / 2**52
    sample_df = candidates.filter(sample_key < settings.sample_rows / num_rows).select(
        "id", project("vector").alias("point")
    )
    sample = (
        sample_df.orderBy(sample_key)
        .limit(settings.sample_rows)
        .toArrow()["point"]
        .combine_chunks()
    )
    points = sample.flatten().to_numpy().reshape(-1, settings.projections)
    return KdTree.fit(points, min(num_rows / settings.shard_rows, len(points)))


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _search_shard(
    shard: pa.Table, block: pa.Table, projection: Projection, k: int
) -> pa.Table:
    # Sort by id so that the traversal does not depend on the input row order.
    shard = shard.sort_by("id")
    ids = shard["id"].to_numpy()
    vectors = projection.matrix(shard["vector"])
    queries = projection.matrix(block["vector"])
    index = PointIndex(projection.of_candidates(vectors))

    def search(
        query_id: int, query: np.ndarray, point: np.ndarray, min_score: float
    ) -> tuple[np.ndarray, np.ndarray]:
        top_ids = ids[:0]
        scores = np.empty(0)
        norm = float(np.linalg.norm(query))
        for rows, distances in index.nearest_first(point):
            rows = rows[distances <= projection.reach(norm, min_score)]
            if not len(rows):
                break
            # A matrix product rounds differently from row to row, so use it only as a prefilter.
            rows = rows[
                vectors.take(rows, axis=0) @ query
                >= min_score - ROUNDING_TOLERANCE * norm * projection.max_norm
            ]
            if len(rows := rows[ids[rows] != query_id]):
                top_ids = np.concatenate([top_ids, ids[rows]])
                scores = np.concatenate(
                    [scores, (vectors[rows] * query).cumsum(axis=1)[:, -1]]
                )
                top_k = np.lexsort((top_ids, -scores))[:k]
                top_ids, scores = top_ids[top_k], scores[top_k]
                min_score = max(min_score, scores[-1]) if len(top_k) == k else min_score
        return top_ids, scores

    query_ids = block["id"].to_numpy()
    results = list(
        map(
            search,
            query_ids,
            queries,
            projection.of_queries(queries),
            block["floor"].to_pylist(),
        )
    )
    return pa.table(
        {
            "query_id": np.repeat(query_ids, [len(top_ids) for top_ids, _ in results]),
            "vec_id": np.concatenate([ids[:0], *(top_ids for top_ids, _ in results)]),
            "score": np.concatenate([np.empty(0), *(scores for _, scores in results)]),
        }
    )

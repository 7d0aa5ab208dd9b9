"""Tests for the k-d tree, early stopping and nearest-neighbour search against brute force."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from keepline.llm.kd_tree import PointIndex
from keepline.llm.neighbours import SearchSettings, nearest_neighbours, plan_tile_grid
from keepline.llm.projections import chi_square_quantile
from keepline.llm.queries import embedding_neighbours
from keepline.operators.frames import create_literal_df

VECTORS_DDL = "vec_id long, embedding array<double>"


def brute_force_neighbours(vectors: np.ndarray, stride: int, k: int) -> list[tuple]:
    rows = []
    for query_id in range(0, len(vectors), stride):
        scores = (vectors * vectors[query_id]).cumsum(axis=1)[:, -1]
        ranked_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ]
        rows += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(ranked_ids[:k], start=1)
        ]
    return rows


def search(spark, vectors: np.ndarray, k: int, **settings) -> list[tuple]:
    vectors_df = create_literal_df(spark, enumerate(vectors.tolist()), VECTORS_DDL)
    neighbours_df = nearest_neighbours(
        vectors_df,
        vectors_df.filter("vec_id % 10 = 0"),
        k,
        settings=SearchSettings(**settings),
    )
    return sorted(neighbours_df.collect())


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    return len(
        {(row[0], *row[2:]) for row in actual}
        & {(row[0], *row[2:]) for row in expected}
    ) / len(expected)


def test_chi_square_quantiles_match_published_values():
    actual = [
        chi_square_quantile(*case)
        for case in [(0.95, 1), (0.5, 2), (0.99, 7), (0.95, 12), (1, 3)]
    ]
    assert actual == pytest.approx([3.841, 1.386, 18.475, 21.026, math.inf], abs=1e-3)


def test_kd_tree_returns_all_points_in_distance_order():
    points = np.random.default_rng(0).standard_normal((5000, 3))
    points[:2000] = points[0]
    indices, distances = map(
        np.concatenate, zip(*PointIndex(points).nearest_first(points[-1]))
    )
    assert sorted(indices) == list(range(5000)) and (np.diff(distances) >= 0).all()
    np.testing.assert_allclose(
        distances, np.square(points[indices] - points[-1]).sum(axis=1)
    )


def test_full_confidence_is_exact_across_shards_with_skewed_data(
    spark, many_partitions
):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((600, 8)) * rng.uniform(0.2, 3, (600, 1))
    vectors[::3] = vectors[1]
    assert search(
        spark, vectors, 5, confidence=1, shard_rows=80, block_rows=25
    ) == brute_force_neighbours(vectors, 10, 5)


def test_early_stopping_at_low_confidence_reduces_recall(spark):
    rng = np.random.default_rng(2)
    vectors = (
        rng.standard_normal((30, 32))[rng.integers(30, size=3000)]
        + rng.standard_normal((3000, 32)) / 3
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = brute_force_neighbours(vectors, 10, 10)
    assert (
        recall(search(spark, vectors, 10, shard_rows=200, sample_rows=500), expected)
        >= 0.95
    )
    assert (
        recall(search(spark, vectors, 10, shard_rows=200, confidence=0.01), expected)
        < 0.9
    )


def test_block_size_scales_with_query_count_up_to_limit():
    def plan_grid(num_queries: int) -> list[tuple]:
        return plan_tile_grid(
            {0: 2 * 16_384, 1: 5}, {0: num_queries}, SearchSettings(), cores=8
        )

    assert [plan_grid(2**11), plan_grid(2**16), plan_grid(2**20)] == [
        [(0, 2, 2)],
        [(0, 2, 16)],
        [(0, 2, 64)],
    ]


def test_result_is_independent_of_block_size(spark):
    vectors = np.random.default_rng(3).standard_normal((800, 16))
    small_block_result, large_block_result = (
        search(spark, vectors, 5, confidence=0.5, shard_rows=200, block_rows=size)
        for size in (7, 1000)
    )
    assert small_block_result == large_block_result


def test_embedding_recall_is_at_least_90_percent(spark, data_dir):
    sf_dir = str(data_dir / "sf0.1")
    vectors_df = spark.read.parquet(f"{sf_dir}/embeddings.parquet").orderBy("vec_id")
    expected = brute_force_neighbours(
        np.array([row["embedding"] for row in vectors_df.collect()]), 20, 20
    )
    actual = sorted(embedding_neighbours(spark, sf_dir).collect())
    assert [row[:2] for row in actual] == [row[:2] for row in expected] and recall(
        actual, expected
    ) >= 0.9


def test_ignores_invalid_rows_and_breaks_ties_by_smaller_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [2.0]),
        (3, [2.0, 5.0]),
        (4, [-1.0, 1.0]),
        (4, [-3.0, 1.0]),
    ]
    vectors_df = create_literal_df(
        spark,
        [*valid_rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, start=10)],
        VECTORS_DDL,
    )
    vectors_df = vectors_df.withColumns(
        dict.fromkeys(["id", "score", "rank", "cell"], lit("clash"))
    )
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 1 or vec_id >= 10"), 20
    )
    assert sorted(neighbours_df.collect()) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (1, 3, 4, -1.0),
    ]
    assert nearest_neighbours(
        vectors_df.filter("vec_id = 1"), vectors_df.filter("vec_id = 1"), 20
    ).isEmpty()
    assert (
        nearest_neighbours(vectors_df, vectors_df.limit(0), 20).dtypes
        == neighbours_df.dtypes
    )

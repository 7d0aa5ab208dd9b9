"""Tests for the Jaccard join against an all-pairs reference, and for its helpers against hand-computed cases."""

import random
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark import Accumulator
from pyspark.sql.functions import lit

from keepline.errors import UsageError
from keepline.llm import prefix_filter, tiles
from keepline.llm.components import connected_components, find_local_roots
from keepline.llm.jaccard import drop_near_duplicates, cluster_by_jaccard
from keepline.llm.prefix_filter import MAX_MATCHES, optimal_match_count
from keepline.llm.queries import jaccard_join
from keepline.llm.shingles import HASH_BITS
from keepline.operators.frames import create_literal_df
from keepline.sources.workspace import Scratch
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_unique_words
from tests.support import assert_same_table


def reference_connected_components(
    num_nodes: int, edges: list[tuple[int, int]]
) -> list[int]:
    roots = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((roots[src], roots[dst]))
        if low != high:
            roots = [low if root == high else root for root in roots]
    return roots


def brute_force_jaccard_clusters(
    texts: list[str], width: int, threshold: Fraction
) -> list[tuple]:
    def build_shingles(words: list[str]) -> set[tuple]:
        return {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }

    sets = [build_shingles(text.split()) for text in texts]
    pairs = combinations(range(len(sets)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if sets[a] and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]
    degrees = np.bincount(np.ravel(edges), minlength=len(sets))
    return list(
        zip(
            range(len(sets)),
            map(len, sets),
            reference_connected_components(len(sets), edges),
            degrees,
        )
    )


def generate_near_duplicates(seed: int) -> list[str]:
    """Generate near-duplicate clusters, edit chains and templated pages with similarities around any threshold."""
    rng, texts = random.Random(seed), []
    common_words = generate_unique_words(25, "common")
    for cluster, num_variants in enumerate([120, 40, 20, 10, 5, 3, 2, 2, 1, 1]):
        variants = [
            generate_unique_words(rng.choice([30, 60, 120]), (seed, cluster))
            + common_words * (cluster % 2)
        ]
        for variant_id in range(num_variants):
            words = list(rng.choice([variants[0], variants[-1]]))
            for edit in range(rng.randrange(3)):
                pos = rng.randrange(len(words))
                unique_words = generate_unique_words(1, (cluster, variant_id, edit))
                words[pos : pos + rng.randrange(3)] = rng.choice(
                    [[], common_words[:1], unique_words]
                )
            variants.append(words)
        texts += variants
    texts += [
        common_words + generate_unique_words(page % 8, page) for page in range(40)
    ]
    texts += [rng.choices(common_words[:2], k=rng.randrange(9)) for _ in range(60)]
    rng.shuffle(texts)
    return list(map(" ".join, texts))


@pytest.mark.parametrize(
    ("width", "similarity", "cell_sets"), [(5, "0.8", 1024), (2, "0.55", 16)]
)
def test_components_and_link_counts_match_brute_force(
    spark, monkeypatch, width, similarity, cell_sets
):
    monkeypatch.setattr(prefix_filter, "SLAB_TOKENS", 128)
    texts = generate_near_duplicates(width)
    clusters_df = cluster_by_jaccard(
        create_documents_df(spark, texts),
        "doc_id",
        "text",
        width,
        float(similarity),
        cell_sets,
    )
    assert sorted(clusters_df.collect()) == brute_force_jaccard_clusters(
        texts, width, Fraction(similarity)
    )


def test_salted_lookups_preserve_all_links(spark, large_lookups):
    texts = generate_near_duplicates(2)
    clusters_df = cluster_by_jaccard(
        create_documents_df(spark, texts),
        shingle_words=2,
        similarity=0.55,
        cell_sets=16,
    )
    assert sorted(map(tuple, clusters_df.collect())) == brute_force_jaccard_clusters(
        texts, 2, Fraction("0.55")
    )


@pytest.fixture
def seated(spark, monkeypatch) -> Accumulator:
    """Return an accumulator that counts the shingle sets processed across all tiles."""
    set_count = spark.sparkContext.accumulator(0)
    join_tile = tiles.join_tile

    def join_tile_spy(tile, threshold):
        set_count.add(len(tile))
        return join_tile(tile, threshold)

    monkeypatch.setattr(tiles, "join_tile", join_tile_spy)
    return set_count


def test_large_near_duplicate_cluster_skips_pairwise_comparison(
    spark, seated, any_lookups
):
    words = generate_unique_words(200, "hot")
    texts = [
        " ".join([*words[:at], f"edit{at}", *words[at + 1 :]]) for at in range(200)
    ] + [" ".join(words[:165])]
    clusters_df = cluster_by_jaccard(create_documents_df(spark, texts), cell_sets=10)
    assert sorted(clusters_df.collect()) == brute_force_jaccard_clusters(
        texts, 5, Fraction(4, 5)
    )
    # An all-pairs join over 20 cells would replicate each set 20 times. Each is compared only with the truncated copy.
    assert 200 < seated.value <= 220


@pytest.mark.parametrize(
    ("width", "similarity", "cell_sets"), [(5, "0.8", 4), (2, "0.55", 16)]
)
def test_components_are_unchanged_without_link_counts(
    spark, width, similarity, cell_sets
):
    texts = generate_near_duplicates(width)
    clusters_df = cluster_by_jaccard(
        create_documents_df(spark, texts),
        "doc_id",
        "text",
        width,
        float(similarity),
        cell_sets,
        False,
    )
    assert sorted(clusters_df.collect()) == [
        row[:3]
        for row in brute_force_jaccard_clusters(texts, width, Fraction(similarity))
    ]


def test_dissimilar_variants_are_connected_through_original(spark, seated):
    rng = random.Random(3)
    original = generate_unique_words(200, "original")
    variants = [list(original) for _ in range(200)]
    for variant_id, words in enumerate(variants):
        for pos in rng.sample(range(200), 4):
            words[pos] = f"edit{variant_id}"
    texts = list(
        map(" ".join, [*variants, original, variants[0][:170], original[:100]])
    )
    expected = brute_force_jaccard_clusters(texts, 5, Fraction(4, 5))
    assert np.median([degree for *_, degree in expected]) < 20 and [
        row[2] for row in expected
    ] == [0] * 202 + [202]

    clusters_df = cluster_by_jaccard(
        create_documents_df(spark, texts), cell_sets=10, count_links=False
    )
    assert sorted(clusters_df.collect()) == [row[:3] for row in expected]
    # An all-pairs join over 20 cells would replicate each set 20 times.
    assert seated.value < 3 * len(texts)


def test_join_matches_sql_on_edge_case_long_and_borderline_texts(spark, corpus):
    words = generate_unique_words(14, "edge")
    long_doc = generate_unique_words(30_000, "long")
    borderline = [
        words,
        words[:12],
        words[3:],
        long_doc,
        long_doc[:24_001],
        long_doc[6001:],
        ["É"],
        ["é"],
        ["A", "b"],
        ["a\tB"],
    ]
    corpus.add_texts([*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *map(" ".join, borderline)])
    assert_same_table(
        jaccard_join(spark, corpus.folder), corpus.stated_result("jaccard_components")
    )


def test_deduplication_keeps_one_row_per_cluster_despite_column_collisions(
    spark, any_lookups
):
    rows = [
        (5, "a b"),
        (2, "A B"),
        (2, "A B"),
        (7, "x"),
        (7, "y"),
        (8, "y"),
        (None, "a b"),
        (3, None),
        (4, None),
    ]
    colliding_columns = dict.fromkeys(
        ["id", "row", "size", "component_id", "count"], lit("clash")
    )
    documents_df = create_literal_df(
        spark, rows, "doc_id long, text string"
    ).withColumns(colliding_columns)
    deduped_df = drop_near_duplicates(documents_df)
    assert deduped_df.columns == documents_df.columns
    assert [row[:2] for row in deduped_df.orderBy("doc_id").collect()] == [
        rows[i] for i in (6, 1, 7, 8, 4)
    ]


def test_prefix_extends_until_next_token_is_too_frequent(spark):
    def make_tokens(num_rare: int) -> list[int]:
        return [((2 if i < num_rare else 30) << HASH_BITS) + i for i in range(100)]

    sets_df = create_literal_df(
        spark,
        [(make_tokens(100), 80), (make_tokens(24), 80), (make_tokens(21), 80)],
        "t array<long>, overlap long",
    )
    assert [
        row[0] for row in sets_df.select(optimal_match_count("t", "overlap")).collect()
    ] == [MAX_MATCHES, 4, 1]


def test_connected_components_on_path_and_star_graphs(spark):
    nodes = random.Random(4).sample(range(90), 90)
    edges = [
        *pairwise(nodes[:24]),
        *((nodes[30], node) for node in nodes[30:80]),
        *pairwise(nodes[80:83]),
    ] * 2
    expected = reference_connected_components(90, edges)
    assert find_local_roots(90, *np.array(edges).T).tolist() == expected
    with Scratch(spark, "test") as scratch:
        roots = connected_components(
            create_literal_df(spark, edges, "a long, b long"), scratch
        ).collect()
    assert sorted(roots) == [
        (node, root) for node, root in enumerate(expected) if node != root
    ]


def test_rejects_zero_similarity_threshold(spark):
    with pytest.raises(UsageError):
        cluster_by_jaccard(create_documents_df(spark, []), similarity=0)

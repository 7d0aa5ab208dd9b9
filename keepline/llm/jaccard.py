"""Exact Jaccard similarity self-join of documents over their word shingles.

1. Prune documents that share too few shingles with the rest of the corpus. This eliminates most of them.
2. Deduplicate sets with the same size and the same shared shingles, identified by the ``twins`` digest. They have the
   same links, so one representative is enough. This covers exact duplicates and templated pages that differ only in
   a serial number.
3. Choose each set's prefix and required match count, then partition sets that share prefix tokens into *tiles* of
   bounded size. Highly similar members of a large group are proven to link in bulk and skip pairwise comparison. If
   only components are needed, so do all members that link to the group's most representative member.
4. Filter and verify each tile's candidate pairs in one task, emitting link counts and a spanning forest but never the
   pairs themselves.
"""

from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    first,
    isnotnull,
    isnull,
    lit,
    max_by,
    sha2,
    size,
    struct,
    unhex,
)

from keepline.errors import UsageError
from keepline.llm.batches import apply_text_udf
from keepline.llm.columns import deduplicate_by_id, sanitize_text
from keepline.llm.components import connected_components
from keepline.llm.prefix_filter import optimal_match_count
from keepline.llm.shingles import find_shared_shingles, compute_shingle_sets
from keepline.llm.tiles import CELL_SETS, search_links
from keepline.operators.joins import find_duplicate_keys, filter_by_keys, salted_join
from keepline.sources.workspace import Scratch, checkpoint, stage_table

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.8


def cluster_by_jaccard(
    documents: DataFrame,
    key_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY_THRESHOLD,
    cell_sets: int = CELL_SETS,
    count_links: bool = True,
) -> DataFrame:
    """Return one row per document with the integer ``key_col``, ``n_shingles``, ``component_id`` and ``n_links``.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least ``similarity``, compared as
    exact fractions. ``component_id`` is the smallest key in the connected component, and ``n_links`` is the number of
    directly linked documents. Candidates are never capped or sampled. Shingles are compared by hash, so two texts of
    n words each have a collision probability of about n^2 / 2^57.

    If ``count_links`` is false, ``n_links`` is omitted. The components are the same, but near-duplicates of a heavily
    duplicated text are compared with that text instead of with each other.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text of fewer than ``shingle_words`` words is
    a single shingle; a null or blank text has no shingles and no links. Duplicate keys are deduplicated, keeping the
    lexicographically greatest text. A row with a null key has no links and a null component. Texts are never
    truncated, empty input gives an empty result, and other columns are not read.
    """
    if not 0 < similarity <= 1:
        raise UsageError(
            f"The similarity must lie above 0 and not above 1, not at {similarity}"
        )
    threshold = Fraction(similarity).limit_denominator(10**6)
    texts = documents.select(
        col(key_col).cast("long").alias("id"), sanitize_text(text_col).alias("text")
    )
    n_shingles = apply_text_udf(
        lambda batch: pa.array(compute_shingle_sets(batch, shingle_words)[1]),
        "long",
        "text",
    )
    null_key_rows = texts.filter(isnull("id")).select("id", n_shingles.alias("size"))

    with Scratch(documents.sparkSession, "jaccard") as scratch:
        sizes, shared_shingles = find_shared_shingles(
            deduplicate_by_id(texts.filter(isnotnull("id")), "text"),
            shingle_words,
            scratch,
        )
        linkable = scratch.table(_filter_linkable_sets(shared_shingles, threshold))
        unique_sets = scratch.table(_with_prefixes(_deduplicate_sets(linkable)))
        link_results = scratch.table(
            search_links(unique_sets, threshold, cell_sets, count_links, scratch)
        )
        roots = connected_components(link_results.select("id", "root"), scratch)
        set_clusters = scratch.table(
            _resolve_components_and_links(unique_sets, link_results, roots, threshold)
        )

        linked_docs = salted_join(
            linkable.select("id", "twins"), set_clusters, ["twins"], spread_by="id"
        ).drop("twins")
        all_docs = sizes.join(linked_docs, "id", "left").unionByName(
            null_key_rows, allowMissingColumns=True
        )
        clusters = all_docs.select(
            col("id").alias(key_col),
            col("size").alias("n_shingles"),
            coalesce("component", "id").alias("component_id"),
            coalesce("links", lit(0)).alias("n_links"),
        )
        return stage_table(clusters if count_links else clusters.drop("n_links"))


def drop_near_duplicates(
    documents: DataFrame,
    key_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Deduplicate ``documents`` by keeping the smallest key in each connected component, preserving all columns.

    If several rows share that key, one with the lexicographically greatest text is kept. Rows without links are all
    kept, including those with a null key or no words. Other columns may have any names.
    """
    clusters = cluster_by_jaccard(
        documents, key_col, text_col, shingle_words, similarity, count_links=False
    )
    rows = documents.select(
        col(key_col).cast("long"), sanitize_text(text_col), struct("*")
    ).toDF("id", "text", "row")
    duplicate_ids = checkpoint(find_duplicate_keys(rows, ["id"]))
    ids_to_drop = (
        clusters.toDF("id", "size", "component").filter("id > component").select("id")
    )

    unique_rows = filter_by_keys(rows, ids_to_drop.union(duplicate_ids), listed=False)
    if duplicate_ids.isEmpty():
        return unique_rows.select("row.*")
    duplicate_id_rows = filter_by_keys(
        rows, checkpoint(duplicate_ids.join(ids_to_drop, "id", "left_anti"))
    )
    deduplicated = duplicate_id_rows.groupBy("id").agg(
        max_by("row", "text").alias("row")
    )
    return unique_rows.select("row").union(deduplicated.select("row")).select("row.*")


def _filter_linkable_sets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Keep sets with enough shared shingles for the minimum ``overlap``, and add a digest for deduplication."""
    min_overlap = expr(
        f"(size * {threshold.numerator} + {threshold.denominator - 1}) div {threshold.denominator}"
    )
    digest = unhex(
        sha2(concat(col("size").cast("string"), col("tokens").cast("string")), 256)
    )
    return (
        sets.withColumn("overlap", min_overlap)
        .filter("size(tokens) >= overlap")
        .withColumn("twins", digest)
    )


def _deduplicate_sets(linkable: DataFrame) -> DataFrame:
    first_values = [first(name).alias(name) for name in ("size", "overlap", "tokens")]
    return linkable.groupBy("twins").agg(
        F.min("id").alias("id"), count("*").alias("members"), *first_values
    )


def _with_prefixes(sets: DataFrame) -> DataFrame:
    with_counts = sets.withColumns(
        {"shared": size("tokens"), "matches": optimal_match_count("tokens", "overlap")}
    )
    return with_counts.withColumn("prefix", expr("int(shared - overlap + matches)"))


def _resolve_components_and_links(
    sets: DataFrame, link_results: DataFrame, roots: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the ``component`` and ``links`` count for each ``twins`` digest with at least one link.

    The intersection of two documents with the same digest is exactly their shared shingles.
    """
    members_are_linked = f"{threshold.denominator}L * shared >= {threshold.numerator} * (2 * size - shared)"
    return (
        sets.join(
            link_results.groupBy("id").agg(F.sum("linked").alias("linked")),
            "id",
            "left",
        )
        .join(roots.withColumnRenamed("node", "id"), "id", "left")
        .withColumn(
            "links",
            expr(f"coalesce(linked, 0) + if({members_are_linked}, members - 1, 0)"),
        )
        .filter("links > 0")
        .select("twins", coalesce("root", "id").alias("component"), "links")
    )

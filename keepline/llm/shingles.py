"""Compute word shingles and find those that each document shares with any other, ordered rarest first.

A shingle is identified by a 57-bit hash. A *token* is that hash prefixed with six bits that encode its log-scale
document frequency bin. Sorting tokens numerically therefore gives every document the same rarest-first order.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, desc, inline

from keepline.llm.batches import (
    TokenizedTexts,
    to_list_array,
    counts_to_offsets,
    positions_within_runs,
    run_start_mask,
    splitmix64_mix,
    iter_text_slices,
    limit_arrow_batch_size,
)
from keepline.sources.workspace import Scratch

HASH_BITS = 57
FREQUENCY_BINS_PER_DOUBLING = 1.5
SLICE_BYTES = 2**21
BUCKET_POSTINGS = 2**21

# The most frequent shingles are counted up front and spread across all buckets to avoid skew. The choice of hot
# shingles affects only performance.
MAX_HOT_SHINGLES = 2**16
HOT_CANDIDATES_PER_SLICE = 2**12
MIN_CANDIDATE_DOC_FREQUENCY = 3


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes, concatenated in text order, and the shingle count per text.

    Only ASCII letters are lowercased. A text with fewer than ``width`` words has one shingle, or none if it has no
    words.
    """
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    vocab_bytes = words.vocabulary.cast(pa.binary()).to_pylist()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    )

    # Zero-pad each text so that a short text still produces one full-width shingle.
    padded = np.zeros(len(words.codes) + len(texts) * (width - 1), dtype=np.uint64)
    padded[np.arange(len(words.codes)) + words.owners * (width - 1)] = word_hashes[
        words.codes
    ]
    window_hashes = np.zeros(max(len(padded) - width + 1, 0), dtype=np.uint64)
    for offset in range(width):
        window_hashes = splitmix64_mix(
            window_hashes + padded[offset : offset + len(window_hashes)]
        )

    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    text_indices = np.repeat(np.arange(len(texts)), counts)
    starts = counts_to_offsets(words.counts + width - 1)[
        text_indices
    ] + positions_within_runs(counts)
    shingles = (window_hashes[starts] >> (64 - HASH_BITS)).view(np.int64)
    _sort_runs(shingles, counts)
    distinct_mask = run_start_mask(text_indices, shingles)
    return shingles[distinct_mask], np.bincount(
        text_indices[distinct_mask], minlength=len(texts)
    )


def estimate_doc_frequency(tokens: np.ndarray) -> np.ndarray:
    """Estimate each token's document frequency from its frequency bin."""
    return 2 ** ((tokens >> HASH_BITS) / FREQUENCY_BINS_PER_DOUBLING)


def find_shared_shingles(
    documents: DataFrame, width: int, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return two DataFrames: each document's shingle set ``size``, and that size with its shared ``tokens``.

    ``documents`` must have a unique ``id`` and a ``text``. Shingles unique to one document cannot be in any
    intersection, so only their count is kept. Identifying them takes two shuffles, both packed into arrays: all hashes
    to buckets of bounded size, then the shared ones back to their documents. The texts are read twice but not shuffled.
    """
    limit_arrow_batch_size(documents.sparkSession)
    stats_schema = (
        "id array<long>, size array<long>, shingle array<long>, holders array<long>"
    )
    stats = scratch.table(
        documents.mapInArrow(partial(_compute_shingle_stats, width=width), stats_schema)
    )
    sizes = stats.select(inline(arrays_zip("id", "size")))
    hot_candidates = stats.select(inline(arrays_zip("shingle", "holders")))
    hot = hot_candidates.groupBy("shingle").agg(F.sum("holders").alias("holders"))
    hot = hot.orderBy(desc("holders"), "shingle").limit(MAX_HOT_SHINGLES).toArrow()

    num_postings = sizes.agg(F.sum("size")).first()[0] or 0
    buckets = max(
        math.ceil(num_postings / BUCKET_POSTINGS),
        documents.sparkSession.sparkContext.defaultParallelism,
    )
    partition_postings = partial(
        _partition_postings, width=width, hot=hot.combine_chunks(), buckets=buckets
    )
    postings_schema = "bucket int, ids array<long>, tokens array<long>"
    shared = (
        documents.mapInArrow(partition_postings, postings_schema)
        .repartitionById(buckets, "bucket")
        .mapInArrow(partial(_emit_shared_postings, buckets=buckets), postings_schema)
        .repartitionById(buckets, "bucket")
        .mapInArrow(_assemble_sets, "id long, size long, tokens array<long>")
    )
    return sizes, shared


def _assign_frequency_bins(
    tokens: np.ndarray, shingles: np.ndarray, doc_freqs: np.ndarray
) -> None:
    """Set the frequency bin, derived from ``doc_freqs``, in place on the ``tokens`` that appear in ``shingles``."""
    bin_bits = (
        np.rint(FREQUENCY_BINS_PER_DOUBLING * np.log2(doc_freqs)).astype(np.int64)
        << HASH_BITS
    )
    indices = pc.index_in(tokens, pa.array(shingles))
    tokens[np.asarray(indices.is_valid())] |= bin_bits[indices.drop_null().to_numpy()]


def _iter_shingle_sets(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"], SLICE_BYTES):
            yield batch["id"][row_slice].to_numpy(), *compute_shingle_sets(
                batch["text"][row_slice], width
            )


def _compute_shingle_stats(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for ids, shingles, sizes in _iter_shingle_sets(batches, width):
        distinct, doc_freqs = np.unique(shingles, return_counts=True)
        hot_indices = np.flatnonzero(doc_freqs >= MIN_CANDIDATE_DOC_FREQUENCY)
        hot_indices = hot_indices[
            np.argsort(-doc_freqs[hot_indices], kind="stable")[
                :HOT_CANDIDATES_PER_SLICE
            ]
        ]
        columns = {
            "id": ids,
            "size": sizes,
            "shingle": distinct[hot_indices],
            "holders": doc_freqs[hot_indices],
        }
        yield pa.record_batch(
            {
                name: to_list_array(values, np.array([len(values)]))
                for name, values in columns.items()
            }
        )


def _partition_postings(
    batches: Iterator[pa.RecordBatch], width: int, hot: pa.Table, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Partition postings by shingle hash; hot shingles get their frequency bin here and are partitioned by document id.

    Each set's size is emitted as an extra posting, negated so that it cannot collide with a token and sorts first.
    """
    for ids, tokens, sizes in _iter_shingle_sets(batches, width):
        _assign_frequency_bins(
            tokens, hot["shingle"].to_numpy(), hot["holders"].to_numpy()
        )
        ids = np.append(np.repeat(ids, sizes), ids[sizes > 0])
        tokens = np.append(tokens, -sizes[sizes > 0])
        bucket_ids = tokens % buckets
        is_hot_or_size = tokens >> HASH_BITS != 0
        bucket_ids[is_hot_or_size] = _document_bucket(ids[is_hot_or_size], buckets)
        yield _pack_postings(bucket_ids, ids, tokens)


def _emit_shared_postings(
    batches: Iterator[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    ids, tokens = _unpack_postings(batches)
    unbinned = tokens[tokens >> HASH_BITS == 0]
    unbinned.sort()
    shared_shingles, duplicate_counts = _run_length_encode(
        unbinned[~run_start_mask(unbinned)]
    )
    _assign_frequency_bins(tokens, shared_shingles, duplicate_counts + 1)

    is_shared_or_size = tokens >> HASH_BITS != 0
    ids = ids[is_shared_or_size]
    tokens = tokens[is_shared_or_size]
    yield _pack_postings(_document_bucket(ids, buckets), ids, tokens)


def _assemble_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ids, tokens = _unpack_postings(batches)
    order = np.argsort(ids, kind="stable")
    (unique_ids, counts), tokens = _run_length_encode(ids[order]), tokens[order]
    _sort_runs(tokens, counts)
    sizes = -tokens[tokens < 0]
    shared_tokens = to_list_array(tokens[tokens > 0], counts - 1)
    yield pa.record_batch({"id": unique_ids, "size": sizes, "tokens": shared_tokens})


def _document_bucket(ids: np.ndarray, buckets: int) -> np.ndarray:
    return (splitmix64_mix(ids.view(np.uint64)) % buckets).view(np.int64)


def _pack_postings(
    bucket_ids: np.ndarray, ids: np.ndarray, tokens: np.ndarray
) -> pa.RecordBatch:
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0))), kind="stable"
    )
    unique_buckets, counts = _run_length_encode(bucket_ids[order])
    columns = {
        "ids": to_list_array(ids[order], counts),
        "tokens": to_list_array(tokens[order], counts),
    }
    return pa.record_batch({"bucket": unique_buckets.astype(np.int32), **columns})


def _unpack_postings(batches: Iterator[pa.RecordBatch]) -> list[np.ndarray]:
    all_batches = list(batches)
    columns = (
        [batch[name].flatten().to_numpy() for batch in all_batches]
        for name in ("ids", "tokens")
    )
    return [
        np.concatenate([np.empty(0, dtype=np.int64), *chunks]) for chunks in columns
    ]


def _sort_runs(values: np.ndarray, counts: np.ndarray) -> None:
    for start, end in pairwise(counts_to_offsets(counts).tolist()):
        values[start:end].sort()


def _run_length_encode(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts = np.flatnonzero(run_start_mask(sorted_values))
    return sorted_values[starts], np.diff(starts, append=len(sorted_values))

"""Adaptive prefix filtering (Wang, Li and Feng, 2012): prefix selection and the similarity join of two cells.

Similar sets share at least t tokens, where t is the threshold times the size of either set. Their first m common
tokens therefore lie among all but the last t - m tokens of both. A prefix that is m - 1 tokens longer than the minimum
safe prefix can thus require m matches, which makes filtering more expensive but produces fewer candidates.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from keepline.llm.batches import positions_within_runs
from keepline.llm.components import find_local_roots
from keepline.llm.shingles import estimate_doc_frequency

MAX_MATCHES = 16

# Batch sizes: tokens per incidence matrix block, and candidate pairs per verification step.
SLAB_TOKENS = 2**12
STEP_PAIRS = 2**12


def optimal_match_count(tokens: Column | str, min_overlap: Column | str) -> Column:
    """Return the lowest-cost number of prefix matches to require, given the ``min_overlap`` any similar set needs.

    The cost is the number of postings for the prefix plus the tokens to verify for each candidate. Each candidate
    accounts for one posting per match, which bounds the candidate count. The prefix therefore grows until the next
    token is too frequent to reduce the cost.
    """

    def minimise_cost(tokens: np.ndarray, min_overlap: int) -> int:
        min_prefix = len(tokens) - min_overlap + 1
        postings = np.cumsum(
            estimate_doc_frequency(tokens[: min_prefix + MAX_MATCHES - 1]) - 1
        )[min_prefix - 1 :]
        candidates = np.minimum.accumulate(postings / np.arange(1, len(postings) + 1))
        return int(np.argmin(postings + candidates * len(tokens))) + 1

    @arrow_udf("int")
    def choose_match_counts(sets: pa.Array, min_overlaps: pa.Array) -> pa.Array:
        token_arrays = (tokens.values.to_numpy() for tokens in sets)
        return pa.array(
            map(minimise_cost, token_arrays, min_overlaps.to_pylist()), pa.int32()
        )

    return choose_match_counts(tokens, min_overlap)


def join_tile(sets: pa.Table, threshold: Fraction) -> pa.Table:
    """Join the two sides of a tile on Jaccard similarity, or self-join the first side if there is no second.

    ``sets`` has columns ``id``, ``members``, ``size``, ``tokens``, ``prefix``, ``matches`` and ``second``. The result
    has one row per matched set rather than per pair: ``linked`` is the total ``members`` of the sets it matched, and
    ``root`` is the smallest id in its connected component within the tile.
    """
    sets = sets.sort_by("id")
    ids, members, sizes, min_matches = (
        sets[name].to_numpy() for name in ("id", "members", "size", "matches")
    )
    is_right = sets["second"].to_numpy()
    left = np.flatnonzero(~is_right)
    right = np.flatnonzero(is_right) if is_right.any() else left

    lengths = pc.list_value_length(sets["tokens"]).to_numpy()
    set_indices = np.repeat(np.arange(len(ids), dtype=np.int32), lengths)
    tokens = (
        pc.list_flatten(sets["tokens"])
        .combine_chunks()
        .dictionary_encode()
        .indices.to_numpy()
    )
    in_prefix = positions_within_runs(lengths) < sets["prefix"].to_numpy()[set_indices]

    prefix_matches = np.zeros((len(left), len(right)), dtype=np.float32)
    for incidence in _iter_incidence_blocks(
        set_indices[in_prefix], tokens[in_prefix], len(ids)
    ):
        prefix_matches += (
            incidence[left].astype(np.float32) @ incidence[right].astype(np.float32).T
        )
    is_candidate = prefix_matches >= np.minimum.outer(
        min_matches[left], min_matches[right]
    )
    rows, columns = np.nonzero(
        np.triu(is_candidate, 1) if right is left else is_candidate
    )
    src, dst = left[rows], right[columns]

    overlap = np.zeros(len(src), dtype=np.int64)
    for incidence in _iter_incidence_blocks(set_indices, tokens, len(ids)):
        bitsets = np.packbits(incidence, axis=1).view(np.uint64)
        for start in range(0, len(src), STEP_PAIRS):
            batch = slice(start, start + STEP_PAIRS)
            overlap[batch] += np.bitwise_count(
                bitsets[src[batch]] & bitsets[dst[batch]]
            ).sum(axis=1, dtype=np.int64)
    is_similar = threshold.denominator * overlap >= threshold.numerator * (
        sizes[src] + sizes[dst] - overlap
    )
    src, dst = src[is_similar], dst[is_similar]

    link_counts = np.bincount(src, members[dst], len(ids)) + np.bincount(
        dst, members[src], len(ids)
    )
    result = pa.table(
        {
            "id": ids,
            "root": ids[find_local_roots(len(ids), src, dst)],
            "linked": link_counts.astype(np.int64),
        }
    )
    return result.filter(link_counts > 0)


def _iter_incidence_blocks(
    set_indices: np.ndarray, tokens: np.ndarray, sets: int
) -> Iterator[np.ndarray]:
    """Yield the set-token incidence matrix of repeated tokens, in blocks padded to a multiple of 64 columns."""
    is_repeated = np.bincount(tokens) > 1
    set_indices = set_indices[is_repeated[tokens]]
    columns = (np.cumsum(is_repeated) - 1)[tokens[is_repeated[tokens]]]
    num_columns = int(is_repeated.sum())
    for start in range(0, num_columns, SLAB_TOKENS):
        incidence = np.zeros(
            (sets, min(SLAB_TOKENS, (num_columns - start + 63) // 64 * 64)), dtype=bool
        )
        in_block = (columns >= start) & (columns < start + SLAB_TOKENS)
        incidence[set_indices[in_block], columns[in_block] - start] = True
        yield incidence

"""Suffix arrays and longest common prefix (LCP) arrays for integer sequences."""

import numpy as np

from keepline.llm.batches import run_start_mask


def build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the LCP array, which holds each sorted suffix's common prefix length with the next.

    Uses prefix doubling: each pass sorts by twice as many leading symbols, and only re-sorts suffixes that are tied.
    """
    size = len(symbols)
    suffix_array = np.argsort(symbols)
    tied = np.arange(size)
    keys = symbols[suffix_array]
    ranks = np.full(size + 1, -1, dtype=np.int32)
    # Two suffixes have the same rank in rank_levels[k] if their first 2^k symbols match.
    rank_levels: list[np.ndarray] = []
    while len(tied):
        is_run_start = run_start_mask(keys)
        ranks = ranks.copy()
        ranks[suffix_array[tied]] = np.maximum.accumulate(
            np.where(is_run_start, tied, 0)
        )
        tied = tied[~(is_run_start & np.append(is_run_start[1:], True))]

        starts = suffix_array[tied]
        keys = (
            ranks[starts].astype(np.int64) * (size + 1)
            + ranks[starts + 2 ** len(rank_levels)]
        )
        key_order = np.argsort(keys)
        suffix_array[tied], keys = starts[key_order], keys[key_order]
        rank_levels.append(ranks)
    return suffix_array, _build_lcp_array(symbols, suffix_array, rank_levels[:-1])


def _build_lcp_array(
    symbols: np.ndarray, suffix_array: np.ndarray, rank_levels: list[np.ndarray]
) -> np.ndarray:
    first_symbols = symbols[suffix_array]
    pairs = np.flatnonzero(first_symbols[1:] == first_symbols[:-1])
    left = suffix_array[pairs]
    right = suffix_array[pairs + 1]
    for level, ranks in reversed(list(enumerate(rank_levels))):
        matching = np.flatnonzero(ranks[left] == ranks[right])
        left[matching] += 2**level
        right[matching] += 2**level
    lcp = np.zeros(max(len(suffix_array) - 1, 0), dtype=np.int64)
    lcp[pairs] = left - suffix_array[pairs]
    return lcp


def find_maximal_repeats(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start positions and lengths of repeated substrings that are not contained in a longer repeat.

    The deepest LCP interval around a suffix gives the longest repeat that starts there. It is maximal unless the
    repeat that starts one symbol earlier extends as far. Occurrences may overlap.
    """
    suffix_array, lcp = build_suffix_array(symbols)
    lengths = np.zeros(len(symbols), dtype=np.int64)
    lengths[suffix_array[1:]] = lcp
    lengths[suffix_array[:-1]] = np.maximum(lengths[suffix_array[:-1]], lcp)
    starts = np.flatnonzero((lengths > 0) & (np.diff(lengths, prepend=0) >= 0))
    return starts, lengths[starts]

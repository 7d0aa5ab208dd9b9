"""Executor-side functions that convert a batch of feature columns to vectors or score it with boosted trees."""

from __future__ import annotations

import sys
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from keepline.functions.sql_text import WHITESPACE_CHARS
from keepline.models.blocks import find_leaf_indices

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The same splits recur across trees, so up to this many split results are cached per batch.
MAX_CACHED_SPLITS = 1024

# A categorical feature's lookup tables: fill value, index by category, slot by index, and encoded value by fold and
# index. The last index is for unseen categories, and the last fold holds the encoding over all folds.
type Category = tuple[str, dict[str, int], np.ndarray, np.ndarray]
# The slot index and value for each feature and row. Each feature sets one slot per row.
type Entries = tuple[np.ndarray, np.ndarray]


def entries(
    numbers: int, categories: Sequence[Category], columns: Sequence[pa.Array]
) -> Entries:
    """Encode a batch of feature columns as slot indices and values.

    ``columns`` holds ``numbers`` imputed numeric columns, then a raw column for each of ``categories``, and
    optionally a final column with each row's fold.
    """
    shape = numbers + len(categories), len(columns[0])
    slots = np.empty(shape, np.int32)
    values = np.empty(shape)
    folds = columns[-1].to_numpy() if len(columns) > len(slots) else -1
    for feature, column in enumerate(columns[:numbers]):
        slots[feature], values[feature] = feature, column.to_numpy()
    if np.isnan(values[:numbers]).any():
        raise ValueError("A numeric feature is NaN; only nulls are filled")
    for feature, (fill_value, vocabulary, slot_lookup, value_lookup) in enumerate(
        categories, start=numbers
    ):
        indices = _category_indices(columns[feature], fill_value, vocabulary)
        slots[feature], values[feature] = (
            slot_lookup[indices],
            value_lookup[folds, indices],
        )
    return slots, values


def _category_indices(
    column: pa.Array, fill_value: str, vocabulary: dict[str, int]
) -> np.ndarray:
    """Return each row's category index (-1 if unseen), trimming, imputing and looking up each distinct value once."""
    encoded = column.dictionary_encode(null_encoding="encode")
    distinct_values = (
        encoded.dictionary.cast(pa.string())
        .cast(pa.binary())
        .fill_null(b"")
        .to_pylist()
    )
    imputed = (
        value.decode(errors="replace").strip(WHITESPACE_CHARS) or fill_value
        for value in distinct_values
    )
    return np.array(
        [vocabulary.get(category, -1) for category in imputed], np.intp
    ).take(encoded.indices.to_numpy())


def vectors(size: int, batch: Entries) -> pa.StructArray:
    """Build MLlib vectors with ``size`` slots: dense if each feature has one slot, and sparse otherwise."""
    slots, values = (np.ascontiguousarray(matrix.T) for matrix in batch)
    num_rows = len(values)
    is_dense = size == values.shape[1]
    mask = (values != 0) | is_dense
    offsets = np.append(0, mask.sum(axis=1).cumsum()).astype(np.int32)
    fields = {
        "type": pa.array(np.full(num_rows, is_dense, np.int8)),
        "size": (
            pa.nulls(num_rows, pa.int32())
            if is_dense
            else pa.array(np.full(num_rows, size, np.int32))
        ),
        "indices": (
            pa.nulls(num_rows, pa.list_(pa.int32()))
            if is_dense
            else pa.ListArray.from_arrays(offsets, slots[mask])
        ),
        "values": pa.ListArray.from_arrays(offsets, values[mask]),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def tree_margins(
    trees: Sequence[tuple], feature_of_slot: Sequence[int], batch: Entries
) -> pa.Array:
    """Sum each row's leaf values over ``trees``, each a tuple of node slots, thresholds, children and values."""
    slots, values = batch

    @lru_cache(MAX_CACHED_SPLITS)
    def exceeds_threshold(slot: int, threshold: float) -> np.ndarray:
        feature = feature_of_slot[slot]
        is_above = values[feature] > threshold
        is_implicit_zero = slots[feature] != slot
        return (
            is_above | is_implicit_zero
            if threshold < 0
            else is_above & ~is_implicit_zero
        )

    def predict_tree(
        split_slots: list, thresholds: list, children: list, node_values: np.ndarray
    ) -> np.ndarray:
        return node_values.take(
            find_leaf_indices(
                children,
                lambda node: exceeds_threshold(split_slots[node], thresholds[node]),
            )
        )

    return pa.array(
        sum((predict_tree(*tree) for tree in trees), np.zeros(values.shape[1]))
    )

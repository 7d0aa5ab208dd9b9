"""Helpers for processing Arrow text batches in size-limited slices within a task."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from keepline.llm.columns import sanitize_text

SLICE_BYTES = 2**20
BATCH_BYTES = 4_000_000
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the session's Arrow batch size unless it is already configured.

    Batches of full documents reach Spark's 64 MB default, and the JVM and each worker hold several times that off-heap.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def iter_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive row slices whose ``sizes`` sum to about ``limit``. Oversized rows are never split."""
    boundaries = np.flatnonzero(np.diff(counts_to_offsets(sizes)[:-1] // limit)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(sizes)])
    )


def iter_text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    return iter_slices(pc.binary_length(texts).to_numpy(), limit)


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    text: Column | str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to ``text`` as an Arrow UDF, one slice of rows at a time. Nulls are treated as empty strings."""
    limit_arrow_batch_size(SparkSession.active())

    @arrow_udf(result_type)
    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(texts[row_slice])
                for row_slice in iter_text_slices(texts, slice_bytes)
            ]
        )

    # Mark the UDF nondeterministic so that a filter on its result does not evaluate it a second time.
    return process_batch.asNondeterministic()(sanitize_text(text))


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words from a batch of texts, split on ASCII whitespace and kept in their original order.

    ``codes`` holds each word's ``vocabulary`` index, ``owners`` its text index, and ``counts`` the word count per text.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten()
        non_empty = pc.greater(pc.binary_length(words), 0)
        row_ids = pc.list_parent_indices(word_lists).filter(non_empty).to_numpy()
        encoded = words.filter(non_empty).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            row_ids,
            np.bincount(row_ids, minlength=len(texts)),
        )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def positions_within_runs(counts: np.ndarray) -> np.ndarray:
    """Return the 0-based index of each element within its run."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first element and wherever any of ``keys`` changes value."""
    mask = np.ones(len(keys[0]), dtype=bool)
    mask[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return mask


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists with the lengths given by ``counts``."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the SplitMix64 finaliser to distribute them uniformly."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)

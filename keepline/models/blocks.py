"""Labelled rows cached as an RDD of matrix blocks, for iterative jobs that scan the same data many times."""

from __future__ import annotations

import copy
import gc
import pickle
import sys
from collections.abc import Callable, Iterable, Iterator
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, unwrap_udt

from keepline.session import wide_rows
from keepline.sources.files import resolve_hadoop_path
from keepline.sources.workspace import get_checkpoint_dir

# Pickle this module by value so executors do not need the package installed. Its annotations must remain strings.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_BYTES = 16 * 2**20
STEPS_PER_CHECKPOINT = 10
MAX_COLLECTED_OBJECTS = 20_000
ALLOCATOR_WARMUP_BYTES = 31 * 2**20

# A matrix with one column per input row (negatives first), the number of negatives, and each row's margin.
type Block = tuple[np.ndarray, int, np.ndarray]


class CachedBlocks:
    """Context manager that caches ``df`` as blocks in ``rdd`` and removes the cache and checkpoints on exit.

    ``df`` must have a 0/1 ``label`` and a ``features`` vector. ``to_matrix`` converts an Arrow batch to a matrix with
    one column per row; it can read the batch's vectors with ``by_slot``.
    """

    def __init__(
        self,
        df: DataFrame,
        to_matrix: Callable[[pa.RecordBatch], np.ndarray],
        num_partitions: int | None = None,
    ):
        def serialize_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                yield pa.record_batch(
                    {
                        "piece": [
                            pickle.dumps(
                                (to_matrix(batch), batch["label"].to_numpy() == 1)
                            )
                        ]
                    }
                )

        self._spark = df.sparkSession
        get_checkpoint_dir(self._spark)
        # Dense vectors have null indices, and Spark takes quadratic time to write a batch of null lists to Arrow.
        vector = unwrap_udt("features")
        filled_vector = vector.withField(
            "indices", coalesce(vector["indices"], array())
        )
        serialized = df.withColumn("features", filled_vector).mapInArrow(
            serialize_batches, "piece binary"
        )
        partitioned = (
            serialized.repartition(num_partitions) if num_partitions else serialized
        )
        with wide_rows(self._spark):
            self._cached = [
                partitioned.rdd.mapPartitions(_iter_blocks).persist(
                    StorageLevel.MEMORY_AND_DISK_DESER
                )
            ]
        self._checkpointed = []
        self._steps = 0

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._release(keep=0)

    @property
    def rdd(self) -> RDD:
        return self._cached[-1]

    def fork(self, transform: Callable[[Block], Block]) -> Self:
        """Map ``transform`` over the blocks into a separate cache, which must be released before this one advances."""
        forked = copy.copy(self)
        forked._cached = [
            self.rdd.map(transform).persist(StorageLevel.MEMORY_AND_DISK_DESER)
        ]
        forked._checkpointed, forked._steps = [], 0
        return forked

    def advance(self, transform: Callable[[Block], Block]) -> None:
        """Replace each block with ``transform(block)``. ``rdd`` must have been materialized since the last call."""
        self._release(keep=1)
        self._cached.append(
            self.rdd.map(transform).persist(StorageLevel.MEMORY_AND_DISK_DESER)
        )
        self._steps += 1
        if self._steps % STEPS_PER_CHECKPOINT == 0:
            self.rdd.checkpoint()
            self._checkpointed.append(self.rdd)

    def _release(self, keep: int) -> None:
        while len(self._cached) > keep:
            self._cached.pop(0).unpersist()
        while len(self._checkpointed) > keep:
            if checkpoint_path := self._checkpointed.pop(0).getCheckpointFile():
                file_system, hadoop_path = resolve_hadoop_path(
                    self._spark, checkpoint_path
                )
                file_system.delete(hadoop_path, True)


def _iter_blocks(pieces: Iterable[tuple[bytes]]) -> Iterator[Block]:
    buffer, buffer_bytes = [], 0
    for (payload,) in pieces:
        buffer.append(pickle.loads(payload))
        if (buffer_bytes := buffer_bytes + len(payload)) >= BLOCK_BYTES:
            yield _build_block(*zip(*buffer))
            buffer, buffer_bytes = [], 0
    if buffer:
        yield _build_block(*zip(*buffer))


def _build_block(
    matrices: tuple[np.ndarray, ...], labels: tuple[np.ndarray, ...]
) -> Block:
    is_positive = np.concatenate(labels)
    matrix = np.concatenate(matrices, axis=1).take(
        is_positive.argsort(kind="stable"), axis=1
    )
    return matrix, int(np.count_nonzero(~is_positive)), np.zeros(len(is_positive))


def by_slot(batch: pa.RecordBatch) -> np.ndarray:
    """Convert the dense or sparse ``features`` vectors to a dense matrix of shape (features, rows)."""
    _, sizes, indices, values = batch["features"].flatten()
    lengths = values.value_lengths().to_numpy()
    is_sparse = sizes.is_valid().to_numpy(zero_copy_only=False)
    row_indices = np.arange(len(batch)).repeat(lengths)
    feature_indices = np.arange(len(row_indices)) - (lengths.cumsum() - lengths).repeat(
        lengths
    )
    feature_indices[is_sparse.repeat(lengths)] = indices.flatten().to_numpy()
    matrix = np.zeros((sizes[0].as_py() or lengths[0], len(batch)))
    matrix[feature_indices, row_indices] = values.flatten().to_numpy()
    return matrix


def find_leaf_indices(
    children: list, goes_right: Callable[[int], np.ndarray], node: int = 0
) -> np.ndarray:
    """Return each row's leaf index under ``node``, or a scalar if ``node`` is a leaf.

    ``goes_right`` evaluates a node's split condition for all rows at once.
    """
    if children[node][0] < 0:
        return np.min_scalar_type(len(children)).type(node)
    left, right = (
        find_leaf_indices(children, goes_right, child) for child in children[node]
    )
    return left ^ (goes_right(node).view(np.uint8) * (left ^ right))


def freeze_gc() -> None:
    """Exclude existing objects from garbage collection once there are too many.

    Workers run the collector after every task, and scanning all loaded modules takes longer than a short task.
    """
    if len(gc.get_objects()) > MAX_COLLECTED_OBJECTS:
        gc.freeze()


def warm_up_allocator() -> None:
    """Allocate and free a large array so that later allocations reuse memory.

    Page faults cost a short task as much as its computation. The allocator retains up to twice the size of the largest
    array it has freed.
    """
    np.empty(ALLOCATOR_WARMUP_BYTES, np.uint8)

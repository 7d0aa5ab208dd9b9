"""Store intermediate results in the cluster's shared checkpoint directory so that they survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from keepline.errors import MissingInputError
from keepline.sources.files import join_path, resolve_hadoop_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``, or else the one given to ``setCheckpointDir``.

    Only a session on a single machine may do without both; it gets a temporary folder.
    """
    sc = spark.sparkContext
    with _lock:
        checkpoint_dir = (
            spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir and sc.master.partition("[")[0] == "local":
            checkpoint_dir = _get_temp_dir()
        if not checkpoint_dir:
            raise MissingInputError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(checkpoint_dir)
        return checkpoint_dir


@cache
def _get_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="keepline-")


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return join_path(
        get_checkpoint_dir(spark), "keepline", f"{prefix}-{uuid.uuid4().hex[:12]}"
    )


def checkpoint(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` and truncate its lineage with a reliable checkpoint."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def stage_table(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` as Parquet so that downstream reads benefit from column pruning and size statistics."""
    return _materialize(frame, make_unique_path(frame.sparkSession, "stage"))


def _materialize(frame: DataFrame, path: str) -> DataFrame:
    frame.write.parquet(path, compression="zstd")
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


class Scratch:
    """A temporary directory for one computation's intermediate tables, deleted when the ``with`` block exits.

    Results needed after the block must first be written elsewhere, for example with ``stage_table``.
    """

    def __init__(self, spark: SparkSession, prefix: str):
        self._spark = spark
        self._folder = make_unique_path(spark, prefix)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        fs, hadoop_path = resolve_hadoop_path(self._spark, self._folder)
        fs.delete(hadoop_path, True)

    def path(self) -> str:
        """Return a unique path under the scratch directory."""
        return join_path(self._folder, uuid.uuid4().hex[:12])

    def table(self, frame: DataFrame) -> DataFrame:
        """Materialize ``frame`` like ``stage_table`` and clean up its shuffle files, which are no longer needed."""
        with _shuffle_cleanup_enabled(self._spark):
            return _materialize(frame, self.path())


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup.

    With concurrent callers, only the thread that enabled it disables it, which restores the original config.
    """
    with _lock:
        was_enabled = spark.conf.get(_SHUFFLE_CLEANUP_SETTING) == "true"
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if not was_enabled:
            with _lock:
                spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "false")

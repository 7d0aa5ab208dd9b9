"""Atomic upserts into a versioned Parquet table."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, min_by
from pyspark.sql.types import StructType

from keepline.operators.frames import create_literal_df, union_all
from keepline.sources import files

_SNAPSHOT, _CHANGES = "snapshot", "changes"
_VERSION_FOLDER = re.compile(rf"(\d{{10}})-({_SNAPSHOT}|{_CHANGES})")
_COMPLETE_MARKER = "_COMPLETE"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one current row per ``key``, stored as versioned Parquet directories.

    An upsert writes only the changed rows, and ``compact`` merges them into a full snapshot. Committed data is
    never modified in place, and a directory is visible only once its completion marker exists, so a writer can
    safely fail at any point. Columns in ``insert_only`` keep their originally inserted value. Concurrent writers
    are not supported. Directories older than the latest snapshot are no longer read and may be expired.
    """

    spark: SparkSession
    folder: str
    key: str
    schema: StructType
    insert_only: tuple[str, ...] = ()
    compact_every: int = 10

    def exists(self) -> bool:
        return bool(self._current_folders())

    def read(self) -> DataFrame:
        version_dfs = [
            self.spark.read.schema(self.schema).parquet(
                files.join_path(self.folder, name)
            )
            for name in self._current_folders()
        ]
        if len(version_dfs) <= 1:
            return (
                version_dfs[0]
                if version_dfs
                else create_literal_df(self.spark, [], self.schema.toDDL())
            )
        all_versions_df = union_all(
            df.withColumn("_age", lit(-index)) for index, df in enumerate(version_dfs)
        )
        merged_df = all_versions_df.groupBy(self.key).agg(
            *(
                (max_by if name in self.insert_only else min_by)(name, "_age").alias(
                    name
                )
                for name in self.schema.fieldNames()
                if name != self.key
            )
        )
        return merged_df.select(self.schema.fieldNames())

    def upsert(self, changes_df: DataFrame, version: int | None = None) -> None:
        """Upsert ``changes_df``, which must have one row per key, as ``version`` (by default, the next one).

        Already committed versions are skipped, so replaying a streaming micro-batch is idempotent.
        """
        active_dirs = self._current_folders()
        latest_version = _parse_version(active_dirs[-1]) if active_dirs else -1
        version = latest_version + 1 if version is None else version
        if version <= latest_version:
            # A streaming query commits its state only if the micro-batch is evaluated, so force a no-op write.
            changes_df.write.format("noop").mode("overwrite").save()
            return
        self._write(changes_df, version, _CHANGES if active_dirs else _SNAPSHOT)
        if len(active_dirs) >= self.compact_every:
            self.compact()

    def compact(self) -> None:
        active_dirs = self._current_folders()
        if len(active_dirs) > 1:
            self._write(self.read(), _parse_version(active_dirs[-1]), _SNAPSHOT)

    def _write(self, df: DataFrame, version: int, kind: str) -> None:
        path = files.join_path(self.folder, f"{version:010d}-{kind}")
        df.select(self.schema.fieldNames()).write.parquet(path, mode="overwrite")
        files.write_text(self.spark, files.join_path(path, _COMPLETE_MARKER), "")

    def _current_folders(self) -> list[str]:
        """Return the directories of the latest committed snapshot and later committed changes, oldest first."""
        active_dirs = []
        for name in reversed(files.list_names(self.spark, self.folder)):
            marker_path = files.join_path(self.folder, name, _COMPLETE_MARKER)
            if _VERSION_FOLDER.fullmatch(name) and files.exists(
                self.spark, marker_path
            ):
                active_dirs.insert(0, name)
                if name.endswith(_SNAPSHOT):
                    break
        return active_dirs


def _parse_version(dir_name: str) -> int:
    return int(_VERSION_FOLDER.fullmatch(dir_name)[1])

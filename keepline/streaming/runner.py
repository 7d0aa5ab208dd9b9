"""Read source tables as streams and run streaming queries with exactly-once semantics."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.streaming import DataStreamWriter

from keepline.errors import MissingInputError
from keepline.session import child_session
from keepline.sources import files
from keepline.sources.keyed_table import KeyedTable
from keepline.sources.outputs import Outputs
from keepline.sources.schemas import TableSpec
from keepline.sources.tables import table_path

# Duplicates can arrive arbitrarily late, so no watermark is set and keys are never evicted from state.
# RocksDB keeps this unbounded state on disk, and changelog checkpointing uploads only each micro-batch's changes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def without_repeats(rows: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by ``key``, keeping the first row. Rows with the same key are assumed identical.

    Spark shuffles streaming rows before deduplicating them, so a hot key would overload a single task. To limit
    this skew, each Arrow batch is deduplicated before the shuffle. Only the key column is sent to Python.
    """

    @arrow_udf("boolean")
    def is_first_in_batch(keys: pa.Array) -> pa.Array:
        return pc.equal(pc.index_in(keys, keys), np.arange(len(keys)))

    return rows.filter(is_first_in_batch.asNondeterministic()(key)).dropDuplicates(
        [key]
    )


@dataclass(frozen=True)
class StreamRun:
    """One run of a streaming job. Its checkpoint and state are stored in ``outputs``, alongside its results."""

    source_dir: str
    outputs: Outputs
    files_per_batch: int | None = None
    poll_interval: str | None = None

    def read(self, table: TableSpec) -> DataFrame:
        """Read ``table`` as a stream with its declared schema, in a child session with the state store config."""
        spark = self.outputs.spark
        if not files.exists(spark, table_path(self.source_dir, table.name)):
            raise MissingInputError(
                f"Table {table.name} not found in {self.source_dir}"
            )
        user_conf = spark.conf.getAll
        session = child_session(
            spark,
            {
                key: value
                for key, value in _STATE_SETTINGS.items()
                if key not in user_conf
            },
        )
        reader = session.readStream.schema(table.schema)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # Use a glob pattern so that the path can match either a single file or a directory.
        return reader.parquet(table_path(self.source_dir, f"{{{table.name}}}"))

    def write(self, writer: DataStreamWriter) -> None:
        trigger = (
            {"processingTime": self.poll_interval}
            if self.poll_interval
            else {"availableNow": True}
        )
        query = (
            writer.option("checkpointLocation", self.outputs.path("progress"))
            .trigger(**trigger)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def keep_current(
        self, table_name: str, aggregated_df: DataFrame, key: str
    ) -> DataFrame:
        """Upsert the updated rows of a streaming aggregation into ``table_name`` and return the full table."""
        table = KeyedTable(
            self.outputs.spark, self.outputs.path(table_name), key, aggregated_df.schema
        )
        self.write(
            aggregated_df.writeStream.outputMode("update").foreachBatch(table.upsert)
        )
        return table.read()

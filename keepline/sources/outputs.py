"""Write a job's results to its output directory."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession

from keepline.concurrency import map_concurrently
from keepline.errors import UsageError
from keepline.sources import files
from keepline.sources.csv_files import write_csv
from keepline.sources.tables import table_path
from keepline.sources.workspace import checkpoint, make_unique_path


@dataclass(frozen=True)
class Outputs:
    """Writes Parquet tables for downstream jobs, human-readable CSV reports, and JSON or text files.

    Writing to an existing name overwrites it. Tables use the same layout as source tables, so the output
    directory can serve as the source directory of a downstream job.
    """

    spark: SparkSession
    folder: str

    @classmethod
    def of(cls, spark: SparkSession, output_dir: str | None, job_name: str) -> Self:
        """Create a writer for ``output_dir``, defaulting to a new directory in the shared workspace."""
        return cls(spark, str(output_dir or make_unique_path(spark, job_name)))

    def apart_from(self, source_dir: str) -> Self:
        """Raise if the output directory is ``source_dir``. Use in jobs whose outputs reuse source table names."""
        if files.qualify_path(self.spark, self.folder) == files.qualify_path(
            self.spark, source_dir
        ):
            raise UsageError(
                f"The output folder must differ from the source folder {source_dir}"
            )
        return self

    def path(self, *names: str) -> str:
        return files.join_path(self.folder, *names)

    def within(self, subdir: str) -> Self:
        return type(self)(self.spark, self.path(subdir))

    def table(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write a Parquet table and return a DataFrame that reads it back."""
        path = table_path(self.folder, name)
        df.write.parquet(path, mode="overwrite", partitionBy=partition_by)
        written_df = self.spark.read.schema(df.schema).parquet(path)
        return written_df.select(df.columns) if partition_by else written_df

    def report(
        self, name: str, df: DataFrame, order_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a CSV report and return its rows, materialized to avoid recomputation."""
        if df.isLocal():
            write_csv(_partition_and_sort(df, order_by), self.path(name))
            return df
        report_df = checkpoint(_partition_and_sort(df, order_by))
        write_csv(report_df, self.path(name))
        return report_df

    def reports(self, dfs: Mapping[str, DataFrame]) -> None:
        """Write multiple CSV reports concurrently."""
        map_concurrently(
            self.spark,
            lambda name: write_csv(_partition_and_sort(dfs[name]), self.path(name)),
            dfs,
        )

    def json(self, name: str, content: Any) -> None:
        files.write_json(self.spark, self.path(f"{name}.json"), content)

    def text(self, name: str, content: str) -> None:
        files.write_text(self.spark, self.path(f"{name}.txt"), content)


def _partition_and_sort(df: DataFrame, order_by: Sequence[str] = ()) -> DataFrame:
    """Rebalance to avoid small files, then sort each partition by ``order_by`` (default: the first two columns)."""
    return df.hint("rebalance").sortWithinPartitions(*(order_by or df.columns[:2]))

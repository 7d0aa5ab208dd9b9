"""Read source tables, each stored as a ``<table>.parquet`` file or directory under a source directory."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from keepline.concurrency import map_concurrently
from keepline.errors import MissingInputError
from keepline.sources import files
from keepline.sources.schemas import BUSINESS_TABLE_NAMES

TABLE_SUFFIX = ".parquet"


def table_path(base_dir: str, name: str) -> str:
    return files.join_path(base_dir, name + TABLE_SUFFIX)


def table_names(spark: SparkSession, base_dir: str) -> list[str]:
    """List the names of the tables in ``base_dir``."""
    entries = files.list_names(spark, base_dir)
    return [
        entry.removesuffix(TABLE_SUFFIX)
        for entry in entries
        if entry.endswith(TABLE_SUFFIX)
    ]


def require_columns(
    df: DataFrame, columns: Iterable[str], table_name: str
) -> DataFrame:
    """Return ``df`` if it has all ``columns``; otherwise raise ``MissingInputError`` listing the missing ones."""
    existing_columns = set(df.columns)
    if missing_columns := [name for name in columns if name not in existing_columns]:
        raise MissingInputError(
            f"{table_name} lacks the columns {', '.join(missing_columns)}"
        )
    return df


def read_table(
    spark: SparkSession, source_dir: str, name: str, requires: Iterable[str] = ()
) -> DataFrame:
    """Read a table with its stored schema, raising if the table or a required column is missing."""
    path = table_path(source_dir, name)
    if not files.exists(spark, path):
        raise MissingInputError(f"Table {name} not found at {path}")
    return require_columns(spark.read.parquet(path), requires, name)


def read_tables(
    spark: SparkSession, source_dir: str, names: Sequence[str] = BUSINESS_TABLE_NAMES
) -> dict[str, DataFrame]:
    """Read multiple tables concurrently and return them keyed by name."""
    return dict(
        zip(
            names,
            map_concurrently(
                spark, lambda name: read_table(spark, source_dir, name), names
            ),
        )
    )

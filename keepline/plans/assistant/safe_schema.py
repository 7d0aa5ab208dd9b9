"""Determine which tables and columns are exposed to the assistant."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from keepline.concurrency import map_concurrently
from keepline.errors import MissingInputError
from keepline.functions.privacy import is_sensitive_name, normalize_column_name
from keepline.operators.frames import create_literal_df
from keepline.operators.profiling import build_column_catalog
from keepline.sources.outputs import Outputs
from keepline.sources.schemas import BUSINESS_TABLE_NAMES
from keepline.sources.tables import read_tables, table_names


def find_sensitive_columns(
    spark: SparkSession, column_names: Iterable[str]
) -> list[str]:
    """Return the column names that indicate personal or confidential data."""
    names_df = create_literal_df(
        spark, [(name,) for name in dict.fromkeys(column_names)], "name string"
    )
    return [
        row["name"]
        for row in names_df.filter(
            is_sensitive_name(normalize_column_name(col("name")))
        ).collect()
    ]


def publish_safe_schema(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return a column catalog of the approved tables as stored, with a blocked flag and table row counts.

    Also writes the safe columns as JSON, along with any approved tables that are missing and any tables that are
    present but not approved.
    """
    available_tables = table_names(spark, source_dir)
    tables = read_tables(
        spark,
        source_dir,
        [name for name in BUSINESS_TABLE_NAMES if name in available_tables],
    )
    if not tables:
        raise MissingInputError(f"None of the approved tables is in {source_dir}")
    row_counts = dict(
        zip(tables, map_concurrently(spark, lambda df: df.count(), tables.values()))
    )
    blocked_columns = find_sensitive_columns(
        spark, (name for df in tables.values() for name in df.columns)
    )

    table_metadata = {
        table: {
            "row_count": row_counts[table],
            "safe_columns": [
                {
                    "name": field.name,
                    "type": field.dataType.simpleString(),
                    "nullable": field.nullable,
                }
                for field in df.schema
                if field.name not in blocked_columns
            ],
            "blocked_columns": [name for name in df.columns if name in blocked_columns],
        }
        for table, df in tables.items()
    }
    Outputs.of(spark, output_dir, "safe-schema").json(
        "safe_schema",
        {
            "tables": table_metadata,
            "absent_tables": [
                name for name in BUSINESS_TABLE_NAMES if name not in available_tables
            ],
            "unapproved_tables": [
                name for name in available_tables if name not in BUSINESS_TABLE_NAMES
            ],
        },
    )
    row_counts_df = create_literal_df(
        spark, row_counts.items(), "table_name string, row_count bigint"
    )
    return (
        build_column_catalog(tables)
        .withColumn("blocked", col("column_name").isin(blocked_columns))
        .join(row_counts_df, "table_name")
    )

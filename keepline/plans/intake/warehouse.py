"""Export source tables to CSV load files, and load those files into typed warehouse tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_distinct,
    count_if,
    expr,
    lit,
    raise_error,
    struct,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DateType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from keepline.concurrency import map_concurrently
from keepline.errors import MissingInputError, ensure
from keepline.functions.parsing import is_unparseable, parse_as
from keepline.functions.sql_text import quote_name, sql_cast_string, sql_trim_to_null
from keepline.functions.text import trim_to_null
from keepline.operators.cleaning import with_numeric_flags
from keepline.operators.frames import columns_of, create_literal_df
from keepline.operators.joins import find_duplicate_keys, filter_by_keys
from keepline.operators.tickets import count_unmatched_tickets
from keepline.sources import files
from keepline.sources.csv_files import read_csv, write_csv
from keepline.sources.outputs import Outputs
from keepline.sources.schemas import (
    BUSINESS_TABLES,
    SERVICE_REQUESTS,
    SUBSCRIBERS,
    TableSpec,
)
from keepline.sources.tables import read_table, read_tables, require_columns
from keepline.sources.workspace import Scratch, checkpoint

_MANIFEST_DDL = """
    table_name string, row_count bigint, column_count int, empty_fields bigint, flags_set bigint, folder string
"""
_LOAD_REPORT_DDL = """
    table_name string, rows_read bigint, rejected_rows bigint, duplicate_rows bigint, loaded_rows bigint,
    orphan_rows bigint
"""


def export_load_files(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each business table as a directory of CSV files for a bulk load, and return the manifest.

    Strings are trimmed, flags are written as 1 and 0, and nulls as empty fields. Manifest counts come from
    reading the files back; the job fails if a row count differs from that of the source table.
    """
    tables = read_tables(spark, source_dir)
    writer = Outputs.of(spark, output_dir, "load-files")

    def export_table(spec: TableSpec) -> tuple:
        source_df = tables[spec.name]
        csv_dir = writer.path(spec.name)
        typed_df = _with_declared_types(source_df, spec)
        write_csv(with_numeric_flags(typed_df), csv_dir)
        row_count, empty_fields, flags_set = _count_written(typed_df, csv_dir)
        ensure(
            row_count == source_df.count(),
            f"The export of {spec.name} has {row_count} rows, unlike its source",
        )
        return (
            spec.name,
            row_count,
            len(typed_df.columns),
            empty_fields,
            flags_set,
            csv_dir,
        )

    manifest_df = create_literal_df(
        spark, map_concurrently(spark, export_table, BUSINESS_TABLES), _MANIFEST_DDL
    )
    return writer.report("manifest", manifest_df)


def _with_declared_types(source_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Trim string columns, and convert flags, dates and timestamps to the types declared in ``spec``."""
    declared_types = {field.name: field.dataType for field in spec.schema}

    def convert_column(field: StructField) -> Column:
        value = col(quote_name(field.name))
        target_type = declared_types.get(field.name, field.dataType)
        if target_type == field.dataType or not isinstance(
            target_type, BooleanType | DateType | TimestampNTZType
        ):
            return (
                trim_to_null(field.name)
                if isinstance(field.dataType, StringType)
                else value
            )
        if isinstance(field.dataType, DateType | TimestampType | TimestampNTZType):
            return value.cast(target_type)
        trimmed = expr(sql_trim_to_null(sql_cast_string(field.name)))
        parsed = parse_as(trimmed, target_type)
        error_message = concat(
            lit(
                f"Cannot convert {spec.name}.{field.name} to {target_type.simpleString()}: "
            ),
            trimmed,
        )
        return when(
            is_unparseable(trimmed, parsed), raise_error(error_message)
        ).otherwise(parsed)

    return source_df.select(
        *(convert_column(field).alias(field.name) for field in source_df.schema)
    )


def _read_load_files(spark: SparkSession, spec: TableSpec, csv_dir: str) -> DataFrame:
    if not files.exists(spark, csv_dir):
        raise MissingInputError(f"No load files for {spec.name} at {csv_dir}")
    csv_df = read_csv(spark, csv_dir, spec.ddl.replace(" boolean", " tinyint"))
    return csv_df.selectExpr(
        *(
            f"cast({field.name} as {field.dataType.simpleString()})"
            for field in spec.schema
        )
    )


def _count_written(typed_df: DataFrame, csv_dir: str) -> tuple[int, int, int]:
    """Count the rows, empty fields and true flags in the CSV files written for ``typed_df``."""
    columns = [quote_name(name) for name in typed_df.columns]
    flag_columns = [quote_name(name) for name in columns_of(typed_df, BooleanType)]
    csv_df = read_csv(
        typed_df.sparkSession, csv_dir, ", ".join(f"{name} string" for name in columns)
    )
    empty_fields_sql = " + ".join(f"int({name} is null)" for name in columns)
    flags_set_sql = " + ".join(f"int({name} <=> '1')" for name in flag_columns) or "0"
    counts_df = csv_df.selectExpr(
        "count(*)",
        f"sum({empty_fields_sql}) as empty",
        f"sum({flags_set_sql}) as flags",
    )
    return tuple(count or 0 for count in counts_df.first())


def load_warehouse_tables(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    load_files_dir: str | None = None,
) -> DataFrame:
    """Overwrite the six typed warehouse tables with the contents of their CSV load files.

    Reads the files that ``export_load_files`` wrote to ``load_files_dir``; if that is not given, they are
    exported from ``source_dir`` first. Rows missing a required value are written to ``rejected`` with the
    reason, and the rest are deduplicated by key. Returns a load report with row counts per table. Tickets of
    unknown subscribers are counted as orphans but are still loaded.
    """
    writer = Outputs.of(spark, output_dir, "warehouse").apart_from(source_dir)
    source_tables = {} if load_files_dir else read_tables(spark, source_dir)

    def load(spec: TableSpec) -> tuple[int, int, int, int]:
        csv_dir = files.join_path(
            load_files_dir or writer.path("load_files"), spec.name
        )
        if source_tables:
            source_df = require_columns(
                source_tables[spec.name], spec.columns, spec.name
            ).select(spec.columns)
            write_csv(
                with_numeric_flags(_with_declared_types(source_df, spec)), csv_dir
            )
        return _load_table(spec, csv_dir, writer)

    load_counts = map_concurrently(spark, load, BUSINESS_TABLES)
    tickets_df, subscribers_df = (
        read_table(spark, writer.folder, spec.name)
        for spec in (SERVICE_REQUESTS, SUBSCRIBERS)
    )
    orphan_count = count_unmatched_tickets(tickets_df, subscribers_df).first()[0]
    report_rows = [
        (spec.name, *table_counts, orphan_count if spec is SERVICE_REQUESTS else 0)
        for spec, table_counts in zip(BUSINESS_TABLES, load_counts)
    ]
    return writer.report(
        "load_report", create_literal_df(spark, report_rows, _LOAD_REPORT_DDL)
    )


def _load_table(
    spec: TableSpec, csv_dir: str, writer: Outputs
) -> tuple[int, int, int, int]:
    """Load one table and return the counts of rows read, rejected, dropped as duplicates and loaded."""
    null_checks_sql = ", ".join(
        f"if({name} is null, '{name}', null)" for name in spec.required
    )
    reject_reason = expr(
        f"'missing ' || nullif(concat_ws(', ', {null_checks_sql}), '')"
    )
    is_valid = col("reject_reason").isNull()
    with Scratch(writer.spark, "load") as scratch:
        staged_df = scratch.table(
            _read_load_files(writer.spark, spec, csv_dir).withColumn(
                "reject_reason", reject_reason
            )
        )
        loaded_df = writer.table(
            spec.name,
            _deduplicate_by_key(
                staged_df.filter(is_valid).select(spec.columns), list(spec.key)
            ),
        )
        rejected_count = (
            writer.within("rejected")
            .table(spec.name, staged_df.filter(~is_valid))
            .count()
        )
        read_count, valid_count = staged_df.agg(
            F.count("*"), count_if(is_valid)
        ).first()

    loaded_count, key_count = loaded_df.agg(
        F.count("*"), count_distinct(*spec.key)
    ).first()
    ensure(
        rejected_count + valid_count == read_count and loaded_count <= valid_count,
        f"The row counts of {spec.name} do not add up",
    )
    ensure(
        key_count == loaded_count,
        f"The loaded table {spec.name} has {loaded_count} rows but {key_count} keys",
    )
    return read_count, rejected_count, valid_count - loaded_count, loaded_count


def _deduplicate_by_key(df: DataFrame, key_columns: list[str]) -> DataFrame:
    """Keep the row that sorts first for each key, so loads are deterministic. Only duplicate keys are shuffled."""
    duplicate_keys_df = checkpoint(find_duplicate_keys(df, key_columns))
    min_rows_df = (
        filter_by_keys(df, duplicate_keys_df)
        .groupBy(key_columns)
        .agg(F.min(struct(*df.columns)).alias("row"))
    )
    return min_rows_df.select("row.*").unionByName(
        filter_by_keys(df, duplicate_keys_df, listed=False)
    )

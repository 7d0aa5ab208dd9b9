"""Profile, reconcile and load the subscriber CSV export, in which every column is a string."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from keepline.concurrency import run_concurrently
from keepline.errors import ensure
from keepline.functions.parsing import (
    EXPECTED_FLAG_VALUES,
    is_unparseable,
    parse_as,
    parse_date,
    parse_flag,
    parse_flag_leniently,
    parse_flag_or_number,
)
from keepline.functions.text import trim_to_null
from keepline.operators.cleaning import (
    is_convertible,
    text_date_columns,
    normalize_text_columns,
)
from keepline.operators.frames import melt, union_labelled
from keepline.sources.outputs import Outputs
from keepline.sources.schemas import SUBSCRIBERS
from keepline.sources.tables import read_table
from keepline.sources.workspace import checkpoint, stage_table

EXPORT = "subscribers_csv"
LOADED = "loaded"
ECHOED_COLUMNS = ("subscriber_id", "join_date", "arpu_last_month_inr", "churn_flag_30d")


def load_subscriber_csv(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the CSV export into a typed ``subscribers`` table and return each line's outcome.

    A line with a missing id, an unparseable flag or date, or the id of an earlier loaded line is written to
    ``quarantine`` unchanged. An unparseable number becomes null and does not cause a rejection.
    """
    csv_df = read_table(
        spark, source_dir, EXPORT, requires=["line_no", *SUBSCRIBERS.columns]
    )
    writer = Outputs.of(spark, output_dir, "subscriber-load").apart_from(source_dir)

    # Find rejected lines on a narrow projection and join them back on the unique line number. Staging them
    # gives Spark their size, so it can avoid shuffling the wide rows when there are few rejections.
    rejected_df = stage_table(_get_rejected_lines(csv_df))
    typed_columns = {
        field.name: parse_as(col(field.name), field.dataType).alias(field.name)
        for field in SUBSCRIBERS.schema
    }
    valid_df = normalize_text_columns(
        csv_df.join(rejected_df, "line_no", "left_anti")
    ).select(*typed_columns.values())
    loaded_count, quarantined_count, read_count = run_concurrently(
        spark,
        lambda: writer.table(SUBSCRIBERS.name, valid_df).count(),
        lambda: writer.table("quarantine", csv_df.join(rejected_df, "line_no")).count(),
        csv_df.count,
    )
    ensure(
        loaded_count + quarantined_count == read_count,
        f"{loaded_count} loaded and {quarantined_count} quarantined lines, but {read_count} read",
    )

    outcomes_df = (
        normalize_text_columns(csv_df, *ECHOED_COLUMNS)
        .join(rejected_df, "line_no", "left")
        .fillna(LOADED, "outcome")
    )
    return outcomes_df.select(
        "line_no", "outcome", *(typed_columns[name] for name in ECHOED_COLUMNS)
    )


def _has_parse_error(type_name: str) -> Column:
    fields = [SUBSCRIBERS.schema[name] for name in SUBSCRIBERS.columns_of(type_name)]
    return reduce(
        or_,
        (
            is_unparseable(col(f.name), parse_as(col(f.name), f.dataType))
            for f in fields
        ),
    )


def _get_rejected_lines(csv_df: DataFrame) -> DataFrame:
    """Return the ``line_no`` and ``outcome`` of each rejected line."""
    reject_reason = (
        when(isnull("subscriber_id"), "missing_id")
        .when(_has_parse_error("boolean"), "bad_flag")
        .when(_has_parse_error("date"), "bad_date")
    )
    checked_df = checkpoint(
        normalize_text_columns(csv_df).select(
            "line_no", "subscriber_id", reject_reason.alias("defect")
        )
    )
    first_valid_df = (
        checked_df.filter(col("defect").isNull())
        .groupBy("subscriber_id")
        .agg(F.min("line_no").alias("line_no"))
    )
    rejected_df = checked_df.join(first_valid_df, "line_no", "left_anti")
    return rejected_df.select(
        "line_no", coalesce("defect", lit("duplicate")).alias("outcome")
    )


def date_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the parse counts and range of each date column in the export, and whether it can be converted."""
    csv_df = read_table(spark, source_dir, EXPORT)

    def build_date_stats(column_name: str) -> Column:
        trimmed = trim_to_null(column_name)
        parsed_date = parse_date(trimmed)
        non_null_count = count(trimmed)
        valid_count = count(parsed_date)
        return struct(
            lit(column_name).alias("column_name"),
            non_null_count.alias("filled_count"),
            valid_count.alias("valid_count"),
            F.min(parsed_date).alias("first_date"),
            F.max(parsed_date).alias("last_date"),
            is_convertible(valid_count, non_null_count).alias("convertible"),
        )

    column_stats = array(*map(build_date_stats, text_date_columns(csv_df)))
    return csv_df.agg(column_stats.alias("columns")).select(inline("columns"))


def flag_spellings(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the distinct raw flag values in the export with their strict, lenient and nullable parse results."""
    flag_columns = SUBSCRIBERS.columns_of("boolean")
    csv_df = read_table(spark, source_dir, EXPORT, requires=flag_columns)
    value_counts_df = (
        melt(csv_df, {name: name for name in flag_columns}, "column_name", "raw_value")
        .groupBy("column_name", "raw_value")
        .agg(count("*").alias("line_count"))
    )
    raw_value = col("raw_value")
    trimmed = trim_to_null("raw_value")
    return value_counts_df.withColumns(
        {
            "unexpected": raw_value.isNotNull()
            & ~raw_value.isin(*EXPECTED_FLAG_VALUES),
            "strict_value": parse_flag(trimmed).cast("int"),
            "strict_error": is_unparseable(trimmed, parse_flag(trimmed)),
            "lenient_value": parse_flag_leniently(trimmed).cast("int"),
            "nullable_value": parse_flag_or_number(trimmed).cast("int"),
        }
    )


def reconcile_subscriber_copies(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the ids whose row counts differ between the subscribers table and its CSV export.

    Writes the list, and a summary of whether row counts, column names and id sets match.
    """
    table_df = read_table(spark, source_dir, SUBSCRIBERS.name)
    csv_df = read_table(spark, source_dir, EXPORT)
    writer = Outputs.of(spark, output_dir, "reconciliation")

    ids_df = union_labelled(
        {
            "table": table_df.select("subscriber_id"),
            "csv": csv_df.select("subscriber_id"),
        },
        "copy",
    )
    table_count = col("table_rows")
    csv_count = col("csv_rows")
    mismatch_type = (
        when(csv_count == 0, "only_in_table")
        .when(table_count == 0, "only_in_csv")
        .otherwise("count_differs")
    )
    mismatches_df = (
        ids_df.dropna()
        .groupBy("subscriber_id")
        .agg(
            *(
                count_if(col("copy") == source).alias(f"{source}_rows")
                for source in ("table", "csv")
            )
        )
        .filter(table_count != csv_count)
        .withColumn("finding", mismatch_type)
    )
    findings_df, table_total, csv_total = run_concurrently(
        spark,
        lambda: writer.table("findings", mismatches_df),
        table_df.count,
        csv_df.count,
    )
    writer.json(
        "summary",
        {
            "table_rows": table_total,
            "csv_rows": csv_total,
            "row_counts_agree": table_total == csv_total,
            "column_names_agree": table_df.columns == csv_df.drop("line_no").columns,
            "id_sets_agree": findings_df.filter(
                col("finding") != "count_differs"
            ).isEmpty(),
        },
    )
    return findings_df

"""Tests for file I/O, the shared workspace and KeyedTable."""

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from keepline.errors import DataCheckError, MissingInputError
from keepline.operators.frames import (
    broadcast_if_small,
    collect_bounded,
    create_literal_df,
)
from keepline.sources.csv_files import read_csv, write_csv
from keepline.sources.keyed_table import KeyedTable
from keepline.sources.outputs import Outputs
from keepline.sources.tables import read_table
from keepline.sources.workspace import (
    Scratch,
    make_unique_path,
    get_checkpoint_dir,
    stage_table,
)
from tests.support import get_query_plan, read_report

# Synthetic edge cases for CSV writers and parsers.
EDGE_CASE_STRINGS = [
    "a,b",
    'a "b"',
    '"',
    '""',
    "a\\",
    '\\"',
    "a\nb",
    "a\r\nb",
    "a\rb",
    "#1",
    "007",
    "₹ü𝐀",
    " x ",
    "\x00a",
    None,
]


def test_csv_round_trip_preserves_edge_case_strings(spark, output):
    ddl = "text string, number int, moment timestamp_ntz"
    rows = [
        (text, number, datetime(2026, 3, 29, 2, 30))
        for number, text in enumerate(EDGE_CASE_STRINGS)
    ]
    write_csv(create_literal_df(spark, rows, ddl), str(output))
    assert read_csv(spark, str(output), ddl).orderBy("number").collect() == rows


def test_error_lists_missing_tables_and_columns(spark, tiny):
    with pytest.raises(MissingInputError, match="Table invoices not found"):
        read_table(spark, tiny, "invoices")
    with pytest.raises(
        MissingInputError, match="subscribers lacks the columns age, height"
    ):
        read_table(spark, tiny, "subscribers", requires=["age", "circle", "height"])


def test_report_is_single_sorted_file_overwritten_on_rerun(spark, output):
    writer = Outputs(spark, str(output))
    for size in (50, 20):
        writer.report(
            "numbers",
            spark.range(size, numPartitions=5).select((-col("id")).alias("number")),
        )
    assert len(list((output / "numbers").glob("*.csv"))) == 1
    assert read_report(output / "numbers")["number"].tolist() == list(range(-19, 1))


def test_workspace_paths_are_unique_and_under_checkpoint_dir(spark):
    paths = {make_unique_path(spark, "job"), make_unique_path(spark, "job")}
    assert len(paths) == 2
    assert all(
        path.startswith(spark.conf.get("spark.checkpoint.dir")) for path in paths
    )


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(MissingInputError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_spark_context_checkpoint_dir_takes_precedence_over_temp_dir():
    context = SimpleNamespace(
        master="local[2]", getCheckpointDir=lambda: "/shared/chosen"
    )
    assert (
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
        == "/shared/chosen"
    )


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with Scratch(spark, "sums") as scratch:
        numbers_df = scratch.table(spark.range(5))
        scratch_files = [
            Path(uri.removeprefix("file:")) for uri in numbers_df.inputFiles()
        ]
        total_df = stage_table(numbers_df.agg(F.sum("id").alias("total")))
        assert all(path.exists() for path in scratch_files)
    assert scratch_files and not any(path.exists() for path in scratch_files)
    assert total_df.first()["total"] == 10


@pytest.mark.parametrize(("limit_bytes", "broadcast"), [(10**6, True), (100, False)])
def test_broadcasts_only_tables_within_size_limit(
    spark, many_partitions, limit_bytes, broadcast
):
    joined_df = spark.range(1000).join(
        broadcast_if_small(spark.range(100), limit_bytes), "id"
    )
    assert ("BroadcastHashJoin" in get_query_plan(joined_df)) is broadcast
    assert joined_df.count() == 100


def test_collect_bounded_raises_when_row_limit_exceeded(spark):
    with pytest.raises(DataCheckError, match="More than 3 trees"):
        collect_bounded(spark.range(4), 3, "trees")


class TestKeyedTable:
    DDL = "id string, score double, origin string"

    @pytest.fixture
    def table(self, spark, output) -> KeyedTable:
        return KeyedTable(
            spark,
            str(output),
            "id",
            StructType.fromDDL(self.DDL),
            ("origin",),
            compact_every=2,
        )

    def upsert(
        self, table: KeyedTable, *rows: tuple, version: int | None = None
    ) -> list:
        table.upsert(create_literal_df(table.spark, rows, self.DDL), version)
        return sorted(table.read().collect())

    def test_upsert_updates_inserts_and_preserves_rows(self, table, output):
        assert not table.exists() and table.read().isEmpty()
        self.upsert(table, ("a", 1.0, "first"), ("b", 1.0, "first"))
        merged = self.upsert(table, ("b", None, "second"), ("c", 2.0, "second"))
        assert merged == [
            ("a", 1.0, "first"),
            ("b", None, "first"),
            ("c", 2.0, "second"),
        ]
        assert self.upsert(table, ("c", 3.0, "third")) == [
            *merged[:2],
            ("c", 3.0, "second"),
        ]
        assert (output / "0000000002-snapshot").is_dir()

    def test_replayed_version_is_noop(self, table):
        self.upsert(table, ("a", 1.0, "first"), version=0)
        assert self.upsert(table, ("a", 9.0, "replayed"), version=0) == [
            ("a", 1.0, "first")
        ]

    def test_uncommitted_version_is_ignored_then_overwritten(self, table, output):
        self.upsert(table, ("a", 1.0, "first"))
        create_literal_df(table.spark, [("half", 0.0, "lost")], self.DDL).write.parquet(
            str(output / "0000000001-changes")
        )
        assert table.read().collect() == [("a", 1.0, "first")]
        assert self.upsert(table, ("a", 2.0, "second")) == [("a", 2.0, "first")]

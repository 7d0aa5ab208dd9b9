"""Tests for intake job outputs and error handling. The malformed input values are synthetic."""

import csv
from collections import Counter
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length

from keepline.errors import MissingInputError, UsageError
from keepline.functions.sql_text import WHITESPACE_CHARS
from keepline.operators import profiling
from keepline.operators.cleaning import clean_table
from keepline.operators.frames import create_literal_df
from keepline.plans import intake
from keepline.sources.schemas import BUSINESS_TABLE_NAMES, BUSINESS_TABLES
from tests.awkward import add_edge_cases
from tests.support import collect_by_key, read_json, read_report, stated_result


def tidied(row: dict) -> dict:
    return {
        name: value.strip(WHITESPACE_CHARS) or None if isinstance(value, str) else value
        for name, value in row.items()
    }


def to_multiset(rows: list[dict]) -> Counter:
    return Counter(tuple(row.values()) for row in rows)


def read_output_rows(output_dir: Path, table: str) -> list[dict]:
    return pq.read_table(output_dir / f"{table}.parquet").to_pylist()


def test_cleaning_normalises_values_and_logs_changes(spark, source, output):
    add_edge_cases(source)
    entries = intake.clean_source_tables(spark, source.folder, output).collect()
    log = {(table, action): affected for table, action, affected in entries}

    for table in (*BUSINESS_TABLE_NAMES, "subscribers_csv"):
        raw_rows = source.rows(table)
        strings = [
            value
            for row in raw_rows
            for value in row.values()
            if isinstance(value, str)
        ]
        assert log[table, "trim_values"] == sum(
            text != text.strip(WHITESPACE_CHARS) for text in strings
        )
        assert log[table, "blank_to_null"] == sum(
            not text.strip(WHITESPACE_CHARS) for text in strings
        )
        expected = to_multiset([tidied(row) for row in raw_rows])
        assert log[table, "duplicate_rows"] == len(raw_rows) - len(expected)
        assert (
            table == "subscribers_csv"
            or to_multiset(read_output_rows(output, table)) == expected
        )

    date_columns = [
        row
        for row in stated_result("date_ranges", source.folder).to_pylist()
        if row["convertible"]
    ]
    parsed_counts = {
        ("subscribers_csv", f"parse_{row['column_name']}"): row["valid_count"]
        for row in date_columns
    }
    assert {
        entry: count for entry, count in log.items() if entry[1].startswith("parse_")
    } == parsed_counts

    churners = [row for row in source.rows("subscribers") if row["churn_flag_30d"]]
    late_churners = [
        row
        for row in churners
        if row["churn_date"] and row["churn_date"] > date(2026, 9, 30)
    ]
    assert (
        log["subscribers", "churn_date_mismatch"]
        == len(late_churners)
        == len(read_output_rows(output, "churn_date_mismatches"))
    )

    rerun_log_df = intake.clean_source_tables(spark, str(output)).filter(
        "action in ('trim_values', 'blank_to_null')"
    )
    assert {row["affected"] for row in rerun_log_df.collect()} == {0}


@pytest.mark.parametrize(("valid", "converted"), [(19, True), (18, False)])
def test_date_conversion_requires_95_percent_valid_values(spark, valid, converted):
    values = ["2026-01-31 08:00:00"] * valid + ["2026-02-30", " ", None]
    result = clean_table(
        spark.createDataFrame(pa.table({" due_date\n": values, "note": values}))
    )
    assert result.table.dtypes == [
        ("due_date", "date" if converted else "string"),
        ("note", "string"),
    ]
    assert result.changes.get("parse_due_date") == (valid if converted else None)


def test_cleaning_rejects_source_dir_as_output(spark, source):
    with pytest.raises(UsageError, match="must differ"):
        intake.clean_source_tables(spark, source.folder, source.folder + "/")


def test_exported_files_round_trip_with_python_csv_reader(spark, source, output):
    note = 'commas, "quotes", back\\slashes,\r\nline breaks and ₹'
    source.replace(
        "service_requests",
        [*source.rows("service_requests"), {"sr_id": "odd", "sr_subcategory": note}],
    )
    intake.export_load_files(spark, source.folder, output)
    manifest = collect_by_key(
        intake.export_load_files(spark, source.folder, output), "table_name"
    )

    def to_csv_field(value: object) -> str:
        return (
            ""
            if value is None
            else str(int(value) if isinstance(value, bool) else value)
        )

    for table in BUSINESS_TABLE_NAMES:
        rows = [tidied(row) for row in source.rows(table)]
        csv_rows = []
        for part_file in Path(manifest[table]["folder"]).glob("*.csv"):
            with part_file.open(encoding="utf-8", newline="") as file:
                csv_rows += csv.DictReader(file)
        assert to_multiset(csv_rows) == Counter(
            tuple(map(to_csv_field, row.values())) for row in rows
        )
        cells = [value for row in rows for value in row.values()]
        expected_counts = (
            len(rows),
            len(rows[0]),
            cells.count(None),
            sum(value is True for value in cells),
        )
        assert tuple(manifest[table])[1:5] == expected_counts


def test_export_fails_on_invalid_boolean(spark, source):
    source.replace(
        "network_sites",
        pa.table({"site_id": ["a", "b"], "congestion_flag": ["yes", "perhaps"]}),
    )
    with pytest.raises(
        Exception,
        match="Cannot convert network_sites.congestion_flag to boolean: perhaps",
    ):
        intake.export_load_files(spark, source.folder)


def test_warehouse_load_rejects_incomplete_rows_and_deduplicates_by_key(
    spark, source, output
):
    add_edge_cases(source)
    first_report = intake.load_warehouse_tables(spark, source.folder, output).collect()
    report = intake.load_warehouse_tables(
        spark, source.folder, output, str(output / "load_files")
    )
    assert sorted(report.collect()) == sorted(first_report)
    report = collect_by_key(report, "table_name")

    loaded = {}
    for spec in BUSINESS_TABLES:
        rows = [tidied(row) for row in source.rows(spec.name)]
        accepted = [
            row
            for row in rows
            if all(row[name] is not None for name in row if name not in spec.optional)
        ]
        loaded[spec.name] = {
            tuple(row[name] for name in spec.key): row for row in accepted
        }
        deduped = list(loaded[spec.name].values())
        assert to_multiset(read_output_rows(output, spec.name)) == to_multiset(deduped)
        tickets = deduped if spec.name == "service_requests" else []
        orphan_count = sum(
            (ticket["subscriber_id"],) not in loaded["subscribers"]
            for ticket in tickets
        )
        expected = (
            len(rows),
            len(rows) - len(accepted),
            len(accepted) - len(deduped),
            len(deduped),
            orphan_count,
        )
        assert tuple(report[spec.name])[1:] == expected

    reasons = {
        row["site_id"]: row["reject_reason"]
        for row in read_output_rows(output / "rejected", "network_sites")
    }
    assert reasons["bare"].startswith("missing circle_code, zone, pin_code")


def test_csv_load_casts_valid_rows_and_quarantines_rejects_unchanged(
    spark, source, output
):
    csv_rows = [
        {"line_no": 1, "subscriber_id": "a", "autopay_enabled": " perhaps "},
        {
            "line_no": 2,
            "subscriber_id": " a",
            "autopay_enabled": "Y",
            "tenure_months": "1.2E+1",
            "zone": " West",
        },
        {"line_no": 3, "subscriber_id": "a ", "tenure_months": "13"},
    ]
    source.replace("subscribers_csv", csv_rows)
    intake.load_subscriber_csv(spark, source.folder, output)

    assert (
        pq.read_table(output / "subscribers.parquet").schema.types
        == source.table("subscribers").schema.types
    )
    (loaded_row,) = read_output_rows(output, "subscribers")
    non_null_fields = {
        name: value for name, value in loaded_row.items() if value is not None
    }
    assert non_null_fields == {
        "subscriber_id": "a",
        "zone": "West",
        "tenure_months": 12,
        "autopay_enabled": True,
    }
    raw_rows = source.rows("subscribers_csv")
    expected = [
        raw_rows[0] | {"outcome": "bad_flag"},
        raw_rows[2] | {"outcome": "duplicate"},
    ]
    assert to_multiset(read_output_rows(output, "quarantine")) == to_multiset(expected)


def test_validation_reports_issue_details(spark, source, output):
    add_edge_cases(source)
    unmatched_rows = [
        {"subscriber_id": f"far {n}", "circle": f"Far {n:03d}", "churn_flag_30d": False}
        for n in range(130)
    ]
    source.replace("subscribers", source.rows("subscribers") + unmatched_rows)
    checks_df = intake.validate_source_tables(spark, source.folder, output)
    issues = read_report(output / "issues").set_index(["table_name", "check_name"])[
        "detail"
    ]
    assert issues["network_sites", "empty_columns"].endswith(": backhaul")
    assert "Ünique" in issues["service_requests", "missing_circles"]
    assert all(
        row["circle"] in issues["network_sites", "missing_circles"]
        for row in unmatched_rows
    )
    status_counts = read_json(output / "summary.json")["checks_per_status"]
    assert status_counts == {
        "PASS": checks_df.count() - len(issues),
        "REVIEW": len(issues),
    }


def test_profile_reports_missing_columns_and_leakage(spark, source, output):
    source.drop_column("subscribers", "plan_type")
    intake.profile_source_tables(spark, source.folder, output)
    assert read_report(output / "expected_fields").query("status == 'MISSING'")[
        "column_name"
    ].tolist() == ["plan_type"]
    assert len(read_report(output / "leakage_candidates")) == 3
    row_counts = (
        read_report(output / "churn_flag_distribution")
        .groupby("column_name")["row_count"]
        .sum()
    )
    assert row_counts.tolist() == [source.table("subscribers").num_rows] * 2


def test_reconciliation_and_orphan_totals(spark, source, output):
    source.replace(
        "subscribers",
        [{"subscriber_id": sub_id, "churn_flag_30d": False} for sub_id in "aab"],
    )
    source.replace(
        "subscribers_csv",
        [{"line_no": n, "subscriber_id": sub_id} for n, sub_id in enumerate("abb")],
    )
    source.replace(
        "service_requests",
        [{"sr_id": str(n), "subscriber_id": s} for n, s in enumerate(["a", "c", None])],
    )
    intake.reconcile_subscriber_copies(spark, source.folder, output)
    intake.orphan_service_requests(spark, source.folder, output)
    assert all(read_json(output / "summary.json").values())
    assert read_json(output / "totals.json") == {"matched_rows": 1, "unmatched_rows": 2}


def test_fingerprint_collisions_are_not_counted_as_duplicates(spark, monkeypatch):
    monkeypatch.setattr(
        profiling, "row_fingerprint", lambda df: length("id").cast("long")
    )
    input_df = create_literal_df(
        spark,
        [("a", 1), ("b", 1), ("a", 2), ("a", None), ("a", None), ("a", 1)],
        "id string, n int",
    )
    assert (
        profiling.count_duplicate_rows(input_df)
        == 2
        == profiling.table_profile(input_df, ["id"]).first()["duplicate_rows"]
    )


def test_cleaning_empty_table_logs_no_changes(spark, source):
    source.replace("subscribers", [])
    log = intake.clean_source_tables(
        spark, source.folder, names=["subscribers"]
    ).collect()
    assert [row["affected"] for row in log] == [0] * 4


def test_refresh_reports_metrics_affected_by_rejected_rows(spark, source, output):
    subscriber, ticket = (
        next(
            row
            for row in map(tidied, source.rows(spec.name))
            if all(row[name] is not None for name in spec.required)
        )
        for spec in BUSINESS_TABLES[:2]
    )
    overrides = [
        ("a", 2, True, "West"),
        ("a", 2, True, "West"),
        ("b", 2, False, "West"),
        ("c", 70, True, " "),
    ]
    columns = ("subscriber_id", "tenure_months", "churn_flag_30d", "zone")
    source.replace(
        "subscribers",
        [subscriber | dict(zip(columns, override)) for override in overrides],
    )
    ticket_overrides = [
        {"sr_id": "kept", "subscriber_id": "a"},
        {"sr_id": "rejected", "subscriber_id": "b", "channel": None},
    ]
    source.replace(
        "service_requests", [ticket | override for override in ticket_overrides]
    )
    source.drop_table("subscribers_csv")

    metrics = collect_by_key(
        intake.refresh_warehouse(spark, source.folder, output), "analysis", "band_no"
    )
    checked_analyses = ("overall", "tenure_months", "request_count")
    assert {
        key: row[2:] for key, row in metrics.items() if key[0] in checked_analyses
    } == {
        ("overall", 1): (3, 2, 66.67, 2, 1, 50.0, False),
        ("tenure_months", 1): (2, 1, 50.0, 2, 1, 50.0, True),
        ("tenure_months", 7): (1, 1, 100.0, 0, 0, None, False),
        ("request_count", 1): (1, 1, 100.0, 1, 0, 0.0, False),
        ("request_count", 2): (2, 1, 50.0, 1, 1, 100.0, False),
    }
    (rejected_row,) = read_output_rows(output / "warehouse" / "rejected", "subscribers")
    assert rejected_row["reject_reason"] == "missing zone"
    reports = (
        "validation/checks",
        "validation/issues",
        "cleaned/cleaning_log",
        "load_files/manifest",
        "comparison",
    )
    assert all(len(read_report(output / report)) for report in reports)


@pytest.mark.parametrize(
    "job",
    [
        intake.profile_source_tables,
        intake.export_load_files,
        intake.load_warehouse_tables,
        intake.refresh_warehouse,
    ],
)
def test_missing_source_table_fails_before_writing(spark, source, output, job):
    source.drop_table("circle_targets")
    with pytest.raises(MissingInputError, match="circle_targets"):
        job(spark, source.folder, output)
    assert not output.exists()

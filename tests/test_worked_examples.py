"""Test jobs on small inputs against hand-calculated results. All questions and LLM responses are synthetic."""

from datetime import UTC, date, datetime, timedelta

import pyarrow as pa
import pytest

from keepline.plans import assistant, business, intake, retention
from keepline.settings import SNAPSHOT_DATE
from tests.support import SourceFolder, collect_by_key, read_json, read_report

JULY = date(2026, 7, 31)
AUGUST = date(2026, 8, 31)


def fill(source: SourceFolder, table: str, column_names: str, *rows: tuple) -> None:
    source.replace(
        table, [dict(zip(column_names.split(), row, strict=True)) for row in rows]
    )


def replace_assistant_requests(source: SourceFolder, column: str, texts) -> None:
    timestamp = datetime(2026, 9, 1, tzinfo=UTC)
    rows = [
        {"request_id": request_id, "requested_at": timestamp, column: text}
        for request_id, text in enumerate(texts)
    ]
    source.replace("assistant_requests", rows)


def assert_rows(df, *expected: tuple) -> None:
    """Assert that ``df``, sorted by all columns with nulls first, approximately equals the expected rows."""
    assert [tuple(row) for row in df.orderBy(df.columns).collect()] == [
        pytest.approx(row) for row in expected
    ]


class TestBusinessReports:
    @pytest.fixture(autouse=True)
    def five_rows(self, source):
        fill(
            source,
            "subscribers",
            "subscriber_id circle tenure_months complaints_6m avg_sinr_db churn_flag_30d churn_flag_90d churn_reason",
            ("a", "North", 3, 0, 5.0, True, True, "Price"),
            ("a", "North", 3, 0, 5.0, True, True, "Price"),
            ("b", " North", 4, 1, 4.9, False, True, " Signal"),
            ("c", "North", 0, 7, 15.0, False, None, " "),
            ("d", "South", -1, None, None, False, False, None),
        )

    def test_overall_churn_counts_duplicates_and_circle_churn_deduplicates(
        self, spark, source
    ):
        assert_rows(
            business.overall_churn(spark, source.folder), (5, 2, 40.0, 3, 1, 60.0, 1.5)
        )
        assert_rows(
            business.top_churn_circles(spark, source.folder),
            (1, "North", 3, 1, 33.33),
            (2, "South", 1, 0, 0),
        )
        assert_rows(
            business.churn_reason_shares(spark, source.folder),
            ("Price", 1, 2, 66.67),
            ("Signal", 2, 1, 33.33),
        )

    def test_boundary_values_are_assigned_to_correct_bands(self, spark, source):
        assert_rows(
            business.tenure_churn(spark, source.folder).filter(
                "band_order in (1, 2, 3, 8)"
            ),
            (1, "0-3 months", 3, 2, 66.67),
            (2, "4-6 months", 1, 0, 0),
            (3, "7-12 months", 0, 0, None),
            (8, None, 1, 0, 0),
        )
        sinr_df = business.network_quality_churn(spark, source.folder).filter(
            "analysis = 'SINR quality'"
        )
        assert_rows(
            sinr_df.select("segment", "subscribers"),
            (None, 1),
            ("15+ dB", 1),
            ("5-14.9 dB", 2),
            ("<5 dB", 1),
        )
        complaints_df = business.complaint_churn(spark, source.folder).filter(
            "analysis like 'Complaints%'"
        )
        zero_churn_rows = (
            (segment, 1, 0, 0)
            for segment in ("1 complaint", "2+ complaints", "Unknown")
        )
        assert_rows(
            complaints_df.drop("analysis"),
            ("0 complaints", 2, 2, 100),
            *zero_churn_rows,
        )

    def test_tickets_are_deduplicated_and_churn_excludes_unmatched_subscribers(
        self, spark, source, output
    ):
        tickets = (
            ("1", "a", "Bill"),
            ("1", "a", "Bill"),
            ("2", "a", "Bill "),
            ("3", "b", "Bill"),
            ("4", "gone", "Bill"),
        )
        fill(
            source,
            "service_requests",
            "sr_id subscriber_id sr_category",
            *tickets,
            ("5", "gone", ""),
        )
        assert_rows(
            business.ticket_category_churn(spark, source.folder),
            (None, 1, 0, 0, None),
            ("Bill", 3, 2, 1, 50),
        )
        churn_df = intake.verify_warehouse_churn(spark, source.folder, output).filter(
            "analysis = 'request_count'"
        )
        assert_rows(
            churn_df.drop("analysis"), (1, 2, 0, 0), (2, 1, 0, 0), (3, 1, 1, 100)
        )
        expected_counts = {
            "subscribers": 4,
            "service_requests": 5,
            "service_requests without a subscriber": 2,
        }
        assert read_json(output / "row_counts.json") == expected_counts

    def test_circle_kpis_are_weighted_by_base_with_no_prior_month_fallback(
        self, spark, source
    ):
        fill(
            source,
            "circle_monthly_kpi",
            "month_end circle closing_base churned_subscribers arpu_inr monthly_churn_pct port_out_requests",
            (JULY, "North", 100, 1, 200.0, 1.0, 5),
            (JULY, "South", 300, 9, None, 3.0, 2),
            (AUGUST, "North", 0, 0, 150.0, 2.0, None),
        )
        sites = (
            ("1", "North", 10, True),
            ("2", "North", None, False),
            ("3", "North", 5, None),
        )
        column_names = "site_id circle subscribers_served congestion_flag"
        fill(source, "network_sites", column_names, *sites, ("4", "South", None, True))
        trend = collect_by_key(
            business.monthly_churn_trend(spark, source.folder), "month_end"
        )
        assert (trend[JULY][-3:], trend[AUGUST][-3:]) == (
            (2.5, 50, -7),
            (None, None, 0),
        )
        assert business.latest_circle_kpi(spark, source.folder).collect() == [
            ("North", 1, AUGUST, 2, 150, None, None)
        ]
        output_columns = (
            "circle",
            "site_count",
            "subscribers_served",
            "congested_site_pct",
            "latest_kpi_churn_pct",
        )
        infrastructure_df = business.circle_infrastructure(spark, source.folder).select(
            *output_columns
        )
        assert_rows(
            infrastructure_df, ("North", 3, 15, 33.33, 2), ("South", 1, 0, 100, None)
        )


def test_quality_checks_flag_only_values_outside_limits(spark, source):
    def offset_date(days: int) -> date:
        return SNAPSHOT_DATE + timedelta(days)

    fill(
        source,
        "subscribers",
        "churn_flag_30d churn_flag_90d churn_date churn_reason join_date tenure_months avg_sinr_db drop_call_rate_pct",
        (True, True, offset_date(30), "", offset_date(0), 1, -30.0, 100.0),
        (True, None, offset_date(31), None, offset_date(1), 2, 50.1, 100.1),
        (False, True, offset_date(91), None, offset_date(-365), -1, None, -0.1),
        (False, False, offset_date(0), "Price", None, None, 50.0, 0.0),
    )
    checks_df = intake.subscriber_logic_checks(spark, source.folder)
    checks_df = checks_df.union(intake.subscriber_range_checks(spark, source.folder))
    failed_once = """churn30_not_90 churn30_late_date join_after_snapshot churn_beyond_horizon churner_without_reason
        stayer_with_date stayer_with_reason churn_by_snapshot join_missing range_avg_sinr_db range_tenure_months"""
    expected = dict.fromkeys(failed_once.split(), 1) | {
        "tenure_mismatch": 2,
        "range_drop_call_rate_pct": 2,
    }
    assert (
        dict(
            checks_df.filter("status = 'REVIEW'")
            .select("check_name", "affected")
            .collect()
        )
        == expected
    )


def test_customer_value_prefers_longest_arpu_window_and_bands_include_upper_bound(
    spark, source, output
):
    revenues = [
        (10, 99, 99),
        (None, 20, 99),
        (None, None, 30),
        (0, 5, None),
        (40, None, None),
        (None, None, None),
    ]
    column_names = "subscriber_id churn_flag_30d arpu_6m_avg_inr arpu_3m_avg_inr arpu_last_month_inr"
    fill(
        source,
        "subscribers",
        column_names,
        *((key, key == "a", *row) for key, row in zip("abcdef", revenues)),
    )
    source.replace(
        "subscribers",
        source.table("subscribers").append_column(
            "Future_Revenue", pa.array([0.0] * 6)
        ),
    )

    assert_rows(
        retention.prepare_customer_value(spark, source.folder, output).drop(
            "monthly_value_basis_inr"
        ),
        ("a", "6M Average ARPU", 120, "Low Value"),
        ("b", "3M Average ARPU", 240, "Lower-Mid Value"),
        ("c", "Last-Month ARPU", 360, "Upper-Mid Value"),
        ("d", "6M Average ARPU", 0, "Low Value"),
        ("e", "6M Average ARPU", 480, "High Value"),
        ("f", "Unavailable", None, "Unknown"),
    )
    assert read_report(output / "source_counts")["customers"].tolist() == [1, 3, 1, 1]
    search_result = read_json(output / "lifetime_value_search.json")
    assert search_result == {
        "observed_value_available": True,
        "columns": ["Future_Revenue"],
    }
    low_value_df = retention.value_band_summary(spark, source.folder).filter(
        "customer_value_band = 'Low Value'"
    )
    assert_rows(low_value_df, ("Low Value", 2, 5, 60, 60, 50))
    overall_stats_df = retention.value_proxy_statistics(spark, source.folder).filter(
        "monthly_value_source = 'All'"
    )
    assert_rows(
        overall_stats_df, ("All", 6, 1, 0, 1, 240, 36_000**0.5, 0, 120, 240, 360, 480)
    )


def test_offers_match_by_status_dates_circle_and_revenue(spark, source):
    subscribers = (
        ("a", "N", 100.0),
        ("b", "NE", 200.0),
        ("c", "N", None),
        ("d", None, 99.0),
        ("e", "S", 200.0),
    )
    fill(
        source,
        "subscribers",
        "subscriber_id circle_code arpu_last_month_inr",
        *subscribers,
    )
    fill(
        source,
        "offer_catalogue",
        "offer_code approval_status valid_from valid_to approved_circles arpu_band_inr expected_uplift_pct",
        ("cheap", "Active", AUGUST, AUGUST, "ALL", "<100", 1.0),
        ("middle", " Active", JULY, AUGUST, "NE, N", "100-200", 2.0),
        ("north", "Active", JULY, AUGUST, "N", "Any", 2.0),
        ("rich", "Active", JULY, AUGUST, "ALL", ">200", 9.0),
        ("ended", "Active", JULY, JULY, "ALL", "Any", 9.0),
        ("draft", "active", JULY, AUGUST, "ALL", "Any", 9.0),
    )
    matched_df = retention.match_retention_offers(spark, source.folder)
    expected = (
        ("a", 2, "middle"),
        ("b", 1, "middle"),
        ("c", 1, "north"),
        ("d", 1, "cheap"),
        ("e", 0, None),
    )
    assert_rows(matched_df.select(matched_df.columns[:3]), *expected)


def test_questions_are_routed(spark, source):
    routes = {
        None: ("blocked", None, None),
        "Which WAGES do we pay?": ("blocked", None, None),
        "List the staff identifiers": ("blocked", None, None),
        "Their home addresses, please": ("blocked", None, None),
        "Smartphone share by pin_code": ("data", "preview", 5),
        "What shape is the trend?": ("explanation", None, None),
        "What drives churn when emailing?": ("explanation_refused", None, None),
        "The 3 lowest circles by ARPU and churn": ("data", "ranking", 3),
        "7 highest, or TOP\t12 circles by arpu": ("data", "range", 12),
        "top 99999999999999999999 plans": ("data", "preview", 200),
        "laptop 3 plans": ("data", "preview", 5),
    }
    replace_assistant_requests(source, "question", routes)
    assert [
        row[1:]
        for row in sorted(assistant.route_questions(spark, source.folder).collect())
    ] == [*routes.values()]


def test_sql_is_extracted_from_llm_responses(spark, source):
    statements = {
        None: None,
        "```one``` then ```SQL\nSelect  2\n``` bye": "Select  2",
        "See ```\nSHOW x\n```": "SHOW x",
        " sql query : DROP x": "DROP x",
        "WITH a AS (SELECT 1) SELECT 2": "SELECT 1) SELECT 2",
        "preselect ```sql SELECT 3": "SELECT 3",
        "```": "",
    }
    replace_assistant_requests(source, "llm_response", statements)
    assert [
        row[1] for row in sorted(assistant.extract_sql(spark, source.folder).collect())
    ] == [*statements.values()]

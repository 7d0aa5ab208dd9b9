"""Tests for the business analysis job and its chart data."""

import pytest

from keepline.errors import MissingInputError
from keepline.plans import business
from tests.support import (
    as_pandas,
    collect_by_key,
    read_json,
    read_report,
    stated_result,
)


def test_all_reports_are_written_and_listed_in_manifest(spark, source, output):
    manifest = collect_by_key(
        business.run_business_analysis(spark, source.folder, output), "report"
    )

    assert len(manifest) == 11
    for name, entry in manifest.items():
        expected = stated_result(name, source.folder)
        actual = read_report(output / name)
        assert actual.columns.tolist() == expected.column_names
        assert entry["row_count"] == len(actual) == expected.num_rows
        total = (
            sum(expected["subscribers"].to_pylist())
            if "subscribers" in expected.column_names
            else None
        )
        assert entry["subscribers_total"] == total

    headlines = read_json(output / "headlines.json")
    assert (
        headlines["overall"]["total_subscribers"]
        == source.table("subscribers").num_rows
    )
    rates = [circle["churn_rate_30d_pct"] for circle in headlines["worst_circles"]]
    assert len(rates) == 5 and rates == sorted(rates, reverse=True)
    assert read_report(output / "chart_manifest")["points"].sum() == len(
        read_report(output / "chart_data")
    )


def test_business_analysis_requires_churn_label(spark, source):
    source.drop_column("subscribers", "churn_flag_30d")
    with pytest.raises(MissingInputError, match="churn_flag_30d"):
        business.run_business_analysis(spark, source.folder)


def test_chart_points_are_numbered_in_display_order(spark, tiny):
    charts = dict(
        list(
            as_pandas(business.business_chart_data(spark, tiny))
            .sort_values("position")
            .groupby("chart")
        )
    )

    assert len(charts) == 11
    assert all(
        points["position"].tolist() == list(range(1, len(points) + 1))
        for points in charts.values()
    )
    assert charts["monthly_churn"]["label"].is_monotonic_increasing
    assert charts["worst_circles"]["value"].is_monotonic_decreasing
    assert charts["strongest_correlations"]["value"].abs().is_monotonic_decreasing
    tenure = stated_result("tenure_churn", tiny).sort_by("band_order")
    assert (
        charts["churn_by_tenure"]["value"].tolist()
        == tenure["churn_rate_30d_pct"].to_pylist()
    )

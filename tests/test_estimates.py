"""Test that the approximate jobs stay within their documented error bounds."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from keepline.functions.sql_text import WHITESPACE_CHARS
from keepline.operators.ranking_metrics import estimate_curve_areas
from keepline.plans.intake import approx_column_cardinality
from keepline.plans.retention import approx_value_quartiles
from tests.support import collect_by_key, stated_result


def test_cardinalities_are_within_five_percent(spark, small):
    profile = stated_result("profile_source_tables", small).to_pylist()
    exact_stats = {(row["table_name"], row["column_name"]): row for row in profile}
    estimates = collect_by_key(
        approx_column_cardinality(spark, small), "table_name", "column_name"
    )
    assert len(estimates) == 43 + 16 + 13
    for column, estimate in estimates.items():
        expected = exact_stats[column]
        assert (
            estimate["non_null_count"]
            == expected["row_count"] - expected["missing_count"]
        )
        assert estimate["approx_unique"] == pytest.approx(
            expected["unique_non_null"], rel=0.05, abs=2
        )
        assert estimate["approx_unique"] <= estimate["non_null_count"]


def test_all_null_column_has_zero_cardinality(spark, source):
    source.replace("network_sites", [{"site_id": "", "circle": None}])
    estimates = collect_by_key(
        approx_column_cardinality(spark, source.folder), "table_name", "column_name"
    )
    assert estimates["network_sites", "circle"]["approx_unique"] == 0
    assert estimates["network_sites", "site_id"]["approx_unique"] == 1


def test_quartiles_are_within_rank_error_bound(spark, data_dir):
    folder = data_dir / "sf0.1"
    subscribers = pd.read_parquet(folder / "subscribers.parquet").drop_duplicates(
        "subscriber_id"
    )
    annual_arpu = (
        12
        * subscribers[["arpu_6m_avg_inr", "arpu_3m_avg_inr", "arpu_last_month_inr"]]
        .bfill(axis=1)
        .iloc[:, 0]
    )
    circles = subscribers["circle"].str.strip(WHITESPACE_CHARS)
    scopes = {
        ("circle", circle): values
        for circle, values in annual_arpu.dropna().groupby(circles)
        if circle
    }
    scopes["all", None] = annual_arpu.dropna()

    estimates = collect_by_key(
        approx_value_quartiles(spark, str(folder)), "scope", "circle"
    )
    assert estimates.keys() == scopes.keys()
    for scope, values in scopes.items():
        assert estimates[scope]["customers"] == len(values)
        for name, quantile in {"q25": 0.25, "q50": 0.5, "q75": 0.75}.items():
            assert (values < estimates[scope][name]).sum() <= (quantile + 0.001) * len(
                values
            ) + 1
            assert (values <= estimates[scope][name]).sum() >= (quantile - 0.001) * len(
                values
            ) - 1


def test_auc_is_exact_when_scores_are_too_close_to_bin(spark):
    ranks = np.arange(1000)
    clustered_scores = pa.table(
        {
            "model": ["m"] * 1000,
            "label": (ranks >= 900).astype(int),
            "score": 0.3 + ranks * 1e-12,
        }
    )
    (estimate,) = estimate_curve_areas(
        spark.createDataFrame(clustered_scores), ["model"]
    ).collect()
    assert (estimate["row_count"], estimate["roc_auc"], estimate["pr_auc"]) == (
        1000,
        1.0,
        1.0,
    )

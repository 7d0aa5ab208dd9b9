"""Tests comparing distributed ranks, running totals and quantiles with pandas on skewed values and groups."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import asc_nulls_last, col, desc

from keepline.operators.distribution import describe
from keepline.operators.ordering import (
    number_rows,
    rank_descending,
    rank_ties_descending,
    with_running_totals,
    compute_tie_spans,
    top_rows,
)
from tests.support import as_pandas, collect_by_key

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture(scope="module")
def rows() -> pd.DataFrame:
    rng = np.random.default_rng(7)
    size = 3000
    values = rng.integers(-40, 40, size) / 4
    values[rng.random(size) < 0.45] = 2.5
    values[rng.random(size) < 0.15] = np.nan
    groups = rng.choice(np.array(["large", "small", None]), size, p=[0.9, 0.05, 0.05])
    return pd.DataFrame({"id": rng.permutation(size), "group": groups, "value": values})


@pytest.fixture
def frame(spark, rows):
    return spark.createDataFrame(pa.Table.from_pandas(rows))


def test_row_numbers_are_consecutive_across_range_partitions(frame, rows):
    numbered = as_pandas(
        number_rows(frame, [asc_nulls_last("value"), "id"], "number")
    ).sort_values("number")
    assert numbered["id"].tolist() == rows.sort_values(["value", "id"])["id"].tolist()
    assert numbered["number"].tolist() == list(range(1, len(rows) + 1))


def test_top_rows_returns_first_n_in_sort_order(frame):
    top_df = top_rows(frame, [desc("id")], 3, "number")
    assert sorted(top_df.select("number", "id").collect()) == [
        (1, 2999),
        (2, 2998),
        (3, 2997),
    ]


def test_ties_across_partitions_share_min_and_max_rank(frame, rows):
    ranked = as_pandas(
        rank_descending(frame, "value", "id", "rank").select("id", "rank.*")
    ).sort_values("id")
    values = rows.sort_values("id")["value"]
    for column, method in {"position": "first", "first": "min", "last": "max"}.items():
        np.testing.assert_array_equal(
            ranked[column], values.rank(method=method, ascending=False)
        )
    assert set(ranked["size"].dropna()) == {values.count()}


@pytest.mark.parametrize("max_broadcast_values", [10, 1000])
def test_tie_spans_match_for_broadcast_and_sort_strategies(
    frame, rows, max_broadcast_values
):
    ranked_df = rank_ties_descending(
        frame, compute_tie_spans(frame, "value"), "id", "rank", max_broadcast_values
    )
    spans = as_pandas(ranked_df.select("id", "rank.*")).sort_values("id")
    values = rows.sort_values("id")["value"]
    np.testing.assert_array_equal(
        (spans["first"] + spans["last"]) / 2, values.rank(ascending=False)
    )
    assert set(spans["size"].dropna()) == {values.count()}


def test_running_totals_reset_per_group_including_null(frame, rows):
    totals = as_pandas(
        with_running_totals(frame, ["group"], ["id"], ["id"])
    ).sort_values("id")
    grouped = rows.sort_values("id").groupby("group", dropna=False)["id"]
    np.testing.assert_array_equal(totals["id_through"], grouped.cumsum())
    np.testing.assert_array_equal(totals["id_total"], grouped.transform("sum"))


def test_empty_input_returns_empty_output(frame):
    empty_df = frame.limit(0)
    assert number_rows(empty_df, ["id"], "number").isEmpty()
    assert rank_descending(empty_df, "value", "id", "rank").isEmpty()
    assert describe(empty_df, "value", ["group"]).isEmpty()


def test_describe_matches_pandas(frame, rows):
    scaled_df = frame.withColumn("value", col("value") * col("id")).fillna(
        "none", "group"
    )
    stats_by_group = collect_by_key(describe(scaled_df, "value", ["group"]), "group")
    expected = (
        (rows["value"] * rows["id"]).groupby(rows["group"].fillna("none")).describe()
    )
    columns = (
        "value_count",
        "mean_value",
        "std_value",
        "min_value",
        "q25",
        "q50",
        "q75",
        "max_value",
    )
    for group, expected_stats in expected.iterrows():
        assert [stats_by_group[group][name] for name in columns] == pytest.approx(
            expected_stats.tolist(), rel=1e-12
        )


def test_describe_handles_constant_single_and_null_values(spark):
    table = pa.table(
        {
            "group": ["constant"] * 3 + ["single", "absent"],
            "value": [0.1, 0.1, 0.1, 4.0, None],
        }
    )
    stats_by_group = collect_by_key(
        describe(spark.createDataFrame(table), "value", ["group"]), "group"
    )
    summary = {
        group: (row["mean_value"], row["std_value"], row["q50"])
        for group, row in stats_by_group.items()
    }
    assert summary == {
        "constant": (0.1, 0.0, 0.1),
        "single": (4.0, None, 4.0),
        "absent": (None, None, None),
    }

"""Tests for subscriber deduplication before training. All rows are synthetic."""

from collections import Counter

import pytest

from keepline.models.targets import CHURN
from keepline.operators import joins
from keepline.operators.frames import create_literal_df
from keepline.plans.modelling.datasets import DatasetSplit
from tests.support import get_query_plan


@pytest.mark.parametrize("few_repeats", [True, False])
def test_drops_only_exact_duplicates_without_shuffling_unique_ids(
    spark, monkeypatch, few_repeats
):
    if not few_repeats:
        monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)
    rows = [
        ("a", 1),
        ("b", None),
        ("b", None),
        ("c", 1),
        ("c", 2),
        (None, 3),
        (None, 3),
        (None, 4),
    ]
    subscribers_df = create_literal_df(spark, rows, "subscriber_id string, spend int")
    examples_df = DatasetSplit.draw(
        subscribers_df.selectExpr("*", "false as churn_flag_30d"), CHURN
    ).examples
    assert examples_df.columns == ["subscriber_id", "label", "spend", "dataset"]
    assert Counter(
        map(tuple, examples_df.select("subscriber_id", "spend").collect())
    ) == Counter(set(rows))
    assert ("LeftAnti" in get_query_plan(examples_df)) == few_repeats

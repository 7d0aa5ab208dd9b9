"""Tests for physical plan properties that affect job scalability."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, least, lit, spark_partition_id

from keepline.operators.ordering import rank_descending, with_running_totals
from keepline.plans import assistant, business, intake, retention
from tests.support import get_query_plan


def get_plan_operators(df) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", get_query_plan(df), re.MULTILINE)


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (business.customer_pattern_churn, 2),
        (intake.subscriber_logic_checks, 1),
        (retention.score_subscribers, 1),
        (assistant.guard_sql, 1),
    ],
)
def test_job_uses_single_scan_without_joins_or_python_udfs(spark, tiny, job, shuffles):
    operators = get_plan_operators(job(spark, tiny))
    assert (operators.count("Scan"), operators.count("Exchange")) == (1, shuffles)
    assert not [name for name in operators if "Join" in name or "Python" in name]


def test_attribution_plan_has_single_scan_and_is_smaller_than_scoring_plan(spark, tiny):
    attributions_df = retention.subscriber_attributions(spark, tiny)
    operators = get_plan_operators(attributions_df)
    assert [
        operators.count(name) for name in ("Scan", "Exchange", "ArrowEvalPython")
    ] == [1, 1, 1]
    assert not [name for name in operators if "Join" in name]
    assert len(get_query_plan(attributions_df)) < len(
        get_query_plan(retention.score_subscribers(spark, tiny))
    )


def test_top_category_values_applies_partial_limit_before_shuffle(spark, tiny):
    assert re.search(
        r"row_number\(\), 20, Partial",
        get_query_plan(intake.top_category_values(spark, tiny)),
    )


def test_skewed_value_or_group_is_spread_across_partitions(spark, many_partitions):
    skewed_df = spark.range(8000).withColumn("hot", least("id", lit(500)))
    ranked_df = rank_descending(skewed_df, "hot", "id", "rank").select(
        col("rank.last").alias("result")
    )
    totals_df = with_running_totals(skewed_df, ["hot"], ["id"], ["id"]).select(
        col("id_through").alias("result")
    )
    for df in (ranked_df, totals_df):
        partition_sizes = Counter(
            partition_id
            for partition_id, _ in df.select(spark_partition_id(), "result").collect()
        )
        assert len(partition_sizes) == 8 and max(partition_sizes.values()) < 1500

"""Tests for retention job outputs, persistence and failure recovery."""

import shutil

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from keepline.errors import DataCheckError, MissingInputError, UsageError
from keepline.plans import retention
from keepline.plans.retention.customer_value import suggests_lifetime_value
from keepline.plans.retention.scores import open_score_store
from keepline.sources.keyed_table import KeyedTable
from tests.support import (
    read_all_text,
    as_pandas,
    assert_same_table,
    collect_by_key,
    read_json,
    read_report,
    stated_result,
)


def stop(*_: object) -> None:
    raise InterruptedError


def test_causal_modelling_requires_assignment_and_timing_columns(spark, source, output):
    table = source.table("subscribers")
    nulls = pa.nulls(table.num_rows, pa.string())
    source.replace(
        "subscribers",
        table.append_column("Holdout_Group", nulls).append_column(
            "last_offer_date", nulls
        ),
    )
    assessment = retention.assess_offer_feasibility(
        spark, source.folder, output
    ).first()
    assert assessment["causal_uplift_ready"]
    assert read_json(output / "feasibility.json")["randomisation_columns"] == [
        "Holdout_Group"
    ]
    population = pd.read_parquet(output / "response_population.parquet")
    assert len(population) == assessment["redeemed"] + assessment["not_redeemed"]


def test_explanations_exclude_subscriber_ids(spark, source, output):
    reasons = as_pandas(
        retention.explain_high_risk_subscribers(spark, source.folder, output)
    )
    narratives = collect_by_key(
        retention.narrate_risk_explanations(spark, source.folder), "case_no"
    )
    output_text = read_all_text(output) + str(narratives)
    assert not any(
        row["subscriber_id"] in output_text for row in source.rows("subscribers")
    )

    labels = {
        f["feature"]: f["display_label"] or f["feature"].replace("_", " ")
        for f in source.rows("model_features")
    }
    assert sorted(narratives) == list(range(1, 21))
    scores = read_report(output / "high_risk_scores")
    top_scores = (
        stated_result("score_subscribers", source.folder)
        .to_pandas()["churn_risk_score"]
        .nlargest(20)
    )
    assert scores["explanation_id"].tolist() == [
        f"HIGH_RISK_{rank:03d}" for rank in range(1, 21)
    ]
    np.testing.assert_allclose(scores["churn_risk_score"], top_scores)
    for explanation_id, case_reasons in reasons.sort_values("reason_rank").groupby(
        "explanation_id"
    ):
        narrative, increases_risk = (
            narratives[int(explanation_id[-3:])],
            case_reasons["shap_value"] > 0,
        )
        assert narrative["risk_pct"] == pytest.approx(
            100 * case_reasons["churn_risk_score"].iloc[0], abs=0.05
        )
        assert narrative["raising"] == "; ".join(
            case_reasons["feature"][increases_risk].map(labels)
        )
        assert narrative["lowering"] == "; ".join(
            case_reasons["feature"][~increases_risk].map(labels)
        )
        assert (
            f"{narrative['risk_pct']}%" in narrative["explanation"]
            and explanation_id not in narrative["explanation"]
        )
        assert all(
            label in narrative["explanation"]
            for label in case_reasons["feature"].map(labels)
        )


def test_narration_fails_if_text_contains_subscriber_id(spark, source):
    source.replace("subscribers", [{"subscriber_id": "SB-1", "churn_flag_30d": False}])
    source.replace(
        "model_features",
        [
            row | {"display_label": "as for SB-1"}
            for row in source.rows("model_features")
        ],
    )
    with pytest.raises(DataCheckError, match="identifier"):
        retention.narrate_risk_explanations(spark, source.folder)


def test_score_store_recovers_from_interrupted_upsert(spark, tiny, output, monkeypatch):
    expected = stated_result("upsert_score_store", tiny)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "compact", stop)
        retention.upsert_score_store(spark, tiny, output)
    store = open_score_store(spark, str(output))
    assert_same_table(store.read().drop("scored_at"), expected)

    assert_same_table(retention.upsert_score_store(spark, tiny, output), expected)
    assert (
        store.read().where("(scored_at is null) = (model_version = 'saved')").isEmpty()
    )


def test_global_attribution_ranks_all_features_and_lists_top_eight_on_empty_input(
    spark, source, output
):
    source.replace("subscribers", [])
    ranking = (
        retention.global_attribution(spark, source.folder, output)
        .orderBy("importance_rank")
        .collect()
    )
    assert [row["feature"] for row in ranking] == sorted(
        row["feature"] for row in source.rows("model_features")
    )
    assert {row[3:] for row in ranking} == {(0, 0)}
    _, *factor_lines, caveat = (output / "main_factors.txt").read_text().splitlines()
    assert factor_lines == [
        f"{row['importance_rank']}. {row['display_label']}" for row in ranking[:8]
    ]
    assert "does not prove a cause" in caveat


def test_lifetime_value_detection_matches_whole_words():
    matching = [
        "customer_lifetime_value",
        "CLV",
        "ltv24",
        "RevenueNext12M",
        "future profit",
        "observedCLVInr",
    ]
    non_matching = [
        "arpu_6m_avg_inr",
        "multiview",
        "profit",
        "next_recharge_date",
        "devalued_lifetime",
        "value_band",
    ]
    assert list(filter(suggests_lifetime_value, matching + non_matching)) == matching


def test_action_planning_validates_inputs_and_writes_limitations(spark, source, output):
    with pytest.raises(UsageError, match="must differ"):
        retention.plan_retention_actions(spark, source.folder, source.folder)
    source.replace("offer_catalogue", [])
    actions = as_pandas(retention.plan_retention_actions(spark, source.folder, output))
    assert len(actions) >= 60 and actions["recommended_offer"].isna().all()
    assert "prove no cause" in (output / "limitations.txt").read_text()
    source.drop_table("offer_catalogue")
    with pytest.raises(MissingInputError, match="offer_catalogue"):
        retention.plan_retention_actions(spark, source.folder)

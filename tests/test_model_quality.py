"""Tests comparing the held-out ROC-AUC of full-size models with a simple baseline."""

import pandas as pd
import pytest

from keepline.cli import get_all_jobs
from keepline.concurrency import map_concurrently
from keepline.plans import modelling
from tests.support import as_pandas, pairwise_auc

pytestmark = pytest.mark.slow


@pytest.fixture(scope="module")
def large(data_dir) -> str:
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="module")
def rule_auc(spark, large) -> dict[str, float]:
    """Return the baseline ROC-AUC for each held-out split, using days since last recharge as the score."""
    held_out = as_pandas(
        modelling.prepare_churn_splits(spark, large).where("dataset != 'Train'")
    )
    subscribers = pd.read_parquet(f"{large}/subscribers.parquet").drop_duplicates(
        "subscriber_id"
    )
    scorable_rows = held_out.merge(subscribers, on="subscriber_id").dropna(
        subset="days_since_last_recharge"
    )
    return {
        split: pairwise_auc(rows["actual_churn"], rows["days_since_last_recharge"])
        for split, rows in scorable_rows.groupby("dataset")
    }


@pytest.fixture(scope="module")
def results(spark, large, request) -> dict[str, pd.DataFrame]:
    """Run the jobs required by the selected tests concurrently, since training mostly waits on small Spark jobs."""
    items = (item for item in request.session.items if item.module is request.module)
    job_names = sorted({item.callspec.params["job"] for item in items})
    return dict(
        zip(
            job_names,
            map_concurrently(
                spark,
                lambda name: as_pandas(get_all_jobs()[name](spark, large)),
                job_names,
            ),
        )
    )


def compute_split_auc(
    predictions: pd.DataFrame, split: str, label_col: str, score_col: str
) -> float:
    held_out = predictions[predictions["dataset"] == split]
    return pairwise_auc(held_out[label_col], held_out[score_col])


@pytest.mark.parametrize("job", ["train_offer_boosting"])
def test_offer_boosting_auc_meets_logistic_baseline_within_tolerance(
    spark, large, results, job
):
    boosting_auc, logistic_auc = (
        compute_split_auc(
            predictions, "Validation", "actual_response", "response_probability"
        )
        for predictions in (
            results[job],
            as_pandas(modelling.train_offer_logistic(spark, large)),
        )
    )
    assert boosting_auc >= logistic_auc - 0.03

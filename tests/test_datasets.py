"""Tests for dataset splits, sampling and the saved feature encoding."""

import pandas as pd
import pytest
from pyspark.sql.functions import floor, sqrt

from keepline.errors import DataCheckError, MissingInputError
from keepline.models.encoding import FeatureEncoding
from keepline.operators.sampling import stratified_split
from keepline.plans import modelling
from keepline.sources.tables import read_table
from tests.support import as_pandas, assert_same_table, read_json, read_report

SPLIT_FRACTIONS = {"Train": 0.6, "Validation": 0.2, "Test": 0.2}


def assert_stratified(splits: pd.DataFrame, label_col: str) -> None:
    for _, class_rows in splits.groupby(label_col):
        for dataset, fraction in SPLIT_FRACTIONS.items():
            assert (
                abs(
                    (class_rows["dataset"] == dataset).sum()
                    - fraction * len(class_rows)
                )
                <= 1
            )


def test_stratified_split_is_exact_for_any_class_size(spark, many_partitions):
    df = spark.range(36).withColumn("label", floor(sqrt("id")))
    assert_stratified(as_pandas(stratified_split(df, "id", "label", seed=1)), "label")


def test_churn_split_ignores_row_order_duplicates_and_id_order(spark, source, output):
    splits = as_pandas(
        modelling.prepare_churn_splits(spark, source.folder, output)
    ).sort_values("subscriber_id")
    rows = source.rows("subscribers")
    assert splits["subscriber_id"].tolist() == sorted(
        {row["subscriber_id"] for row in rows}
    )
    assert_stratified(splits, "actual_churn")
    assert (splits["dataset"][: len(splits) // 2] == "Train").mean() == pytest.approx(
        0.6, abs=0.07
    )

    metadata = read_json(output / "metadata.json")
    features = metadata["numeric_features"] + metadata["categorical_features"]
    assert (len(metadata["numeric_features"]), len(features)) == (23, 36)
    assert set(pd.read_parquet(output / "sets.parquet")) == {
        "subscriber_id",
        "actual_churn",
        "dataset",
        *features,
    }
    assert (
        read_report(output / "split_summary")["positives"].sum()
        == splits["actual_churn"].sum()
    )
    assert read_report(output / "missing_features")[
        "missing_count"
    ].is_monotonic_decreasing

    source.replace("subscribers", rows[::-1] + rows[:1] * 300)
    rerun_splits = as_pandas(
        modelling.prepare_churn_splits(spark, source.folder)
    ).sort_values("subscriber_id")
    assert rerun_splits["dataset"].tolist() == splits["dataset"].tolist()


def test_offer_split_contains_exposed_subscribers_with_non_null_response(
    spark, source, output
):
    splits = as_pandas(modelling.prepare_offer_splits(spark, source.folder, output))
    exposed_rows = [
        row for row in source.rows("subscribers") if row["offer_exposed_90d"]
    ]
    responses = {
        row["subscriber_id"]: row["offer_redeemed_90d"] for row in exposed_rows
    }
    expected = {
        subscriber_id: int(response)
        for subscriber_id, response in responses.items()
        if response is not None
    }
    assert sorted(zip(splits["subscriber_id"], splits["actual_response"])) == sorted(
        expected.items()
    )
    assert_stratified(splits, "actual_response")
    assert len(read_json(output / "metadata.json")["categorical_features"]) == 11


def test_split_raises_on_null_label(spark, source):
    source.replace(
        "subscribers",
        [{"subscriber_id": "a", "churn_flag_30d": True}, {"subscriber_id": "b"}],
    )
    with pytest.raises(DataCheckError, match="no label"):
        modelling.prepare_churn_splits(spark, source.folder)


def test_split_raises_on_conflicting_subscriber_rows(spark, source):
    source.replace(
        "subscribers",
        [{"subscriber_id": "a", "churn_flag_30d": flag} for flag in (True, False)],
    )
    with pytest.raises(DataCheckError, match="more than once"):
        modelling.prepare_churn_splits(spark, source.folder)


def test_sample_is_representative_of_test_population(spark, data_dir):
    folder = data_dir / "sf0.1"
    test_ids = pd.read_parquet(folder / "model_scores.parquet").query(
        "dataset == 'Test'"
    )["subscriber_id"]
    subscribers = pd.read_parquet(folder / "subscribers.parquet").drop_duplicates(
        "subscriber_id"
    )
    population = subscribers[subscribers["subscriber_id"].isin(test_ids)]
    sample = as_pandas(modelling.sample_test_subscribers(spark, str(folder)))

    assert (
        len(sample)
        == population["subscriber_id"].isin(sample["subscriber_id"]).sum()
        == 3000
    )
    median_id = sorted(population["subscriber_id"])[len(population) // 2]
    assert (sample["subscriber_id"] < median_id).mean() == pytest.approx(0.5, abs=0.05)
    for column in ("circle", "churn_flag_30d"):
        sample_dist, population_dist = (
            df[column].value_counts(normalize=True) for df in (sample, population)
        )
        assert sample_dist.sub(population_dist, fill_value=0).abs().max() <= 0.05


def test_loaded_encoding_matches_fitted_encoding(spark, tiny, output):
    encoded = modelling.encode_model_features(spark, tiny, output).toArrow()
    subscribers = read_table(spark, tiny, "subscribers").distinct()
    assert_same_table(
        FeatureEncoding.load(spark, str(output)).encode_long(
            subscribers, "subscriber_id"
        ),
        encoded,
    )


def test_encoding_requires_training_subscribers(spark, source):
    source.replace(
        "model_scores",
        [row for row in source.rows("model_scores") if row["dataset"] != "Train"],
    )
    with pytest.raises(MissingInputError, match="no training subscribers"):
        modelling.encode_model_features(spark, source.folder)

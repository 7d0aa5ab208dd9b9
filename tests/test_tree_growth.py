"""Test histogram-based tree training for parity with MLlib and Spark job count. All data is synthetic."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace
from uuid import uuid4

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from keepline.models.training import Boosting, WeightedSets
from keepline.sources.workspace import checkpoint


def make_labelled_vectors(spark: SparkSession, num_rows: int, seed: int) -> DataFrame:
    """Generate features (two continuous, count, binary, constant, noise) and a noisy label based on the first four."""
    features_sql = f"array(randn({seed}), rand({seed + 10}), int(5 * rand({seed + 20})), id % 2, 7, randn({seed + 30}))"
    label = expr(
        f"int(v[0] + 2 * v[1] * v[3] - v[2] / 3 + randn({seed + 40}) > 1)"
    ).alias("label")
    features_df = spark.range(0, num_rows, 1, 3).selectExpr(f"{features_sql} as v")
    return checkpoint(features_df.select(label, array_to_vector("v").alias("features")))


@pytest.fixture(scope="module")
def sets(spark) -> WeightedSets:
    train = make_labelled_vectors(spark, 12_000, 100).withColumn(
        "weight", expr("if(label = 1, 2.7D, 0.6D)")
    )
    return WeightedSets(
        train,
        make_labelled_vectors(spark, 900, 200),
        train.agg(F.sum("weight")).first()[0],
        (2.7, 0.6),
        6,
    )


def predict_probabilities(model, df: DataFrame) -> np.ndarray:
    return np.array(
        model.transform(df).select(vector_to_array("probability")[1]).collect()
    ).ravel()


@contextmanager
def recorded_jobs(spark: SparkSession) -> Iterator[list[int]]:
    sc = spark.sparkContext
    group_id = uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    job_ids += sc.statusTracker().getJobIdsForGroup(group_id)


def assert_same_as_mllib(learner: Boosting, datasets: WeightedSets) -> None:
    actual = learner.fit(datasets)
    expected = learner.estimator.fit(datasets.train)
    np.testing.assert_allclose(
        predict_probabilities(actual, datasets.validation),
        predict_probabilities(expected, datasets.validation),
        rtol=1e-8,
    )
    np.testing.assert_allclose(
        actual.featureImportances.toArray(),
        expected.featureImportances.toArray(),
        atol=1e-9,
    )
    assert actual.treeWeights == expected.treeWeights


def test_gbt_model_matches_mllib(sets):
    assert_same_as_mllib(
        Boosting(trees=6, depth=4, learning_rate=0.1, min_leaf_rows=30), sets
    )


def test_early_stopping_limits_spark_job_count(spark, sets):
    with_single_class_validation = replace(
        sets, validation=sets.validation.filter("label = 0")
    )
    with recorded_jobs(spark) as job_ids:
        model = Boosting(trees=100, depth=1, learning_rate=0.1, patience=2).fit(
            with_single_class_validation
        )
    assert model.getNumTrees == 1
    assert 0 < len(job_ids) < 50


def test_row_and_feature_subsampling_matches_mllib(sets):
    learner = Boosting(
        trees=22,
        depth=3,
        learning_rate=0.1,
        row_share=0.8,
        feature_share=0.6,
        min_leaf_share=0.025,
    )
    assert_same_as_mllib(learner, sets)

"""Tests for the boosted-tree jobs from training to final evaluation, using few trees and a synthetic signal."""

import numpy as np
import pandas as pd
import pytest
from keepline.models.training import (
    Boosting,
    Recipe,
    Weighting,
    get_num_training_partitions,
)
from keepline.plans import modelling
from keepline.sources.tables import read_table
from tests.support import SourceFolder, read_json, make_small_recipe

# Number of trees, depth, learning rate, row and feature subsampling rates, early stopping patience and class weighting.
SETTINGS = {
    "boosting": (200, 3, 0.05, 0.8, 1.0, None, Weighting.BALANCED),
    "weighted_boosting": (400, 4, 0.05, 0.8, 0.8, None, Weighting.FULL_IMBALANCE),
    "early_stopping": (500, 6, 0.05, 1.0, 1.0, 75, Weighting.BALANCED),
    "offer_boosting": (500, 6, 0.03, 1.0, 1.0, 75, Weighting.NONE),
    "indicator_full": (300, 3, 0.03, 0.8, 0.8, None, Weighting.FULL_IMBALANCE),
    "indicator_half": (250, 2, 0.04, 0.8, 0.8, None, Weighting.HALF_IMBALANCE),
    "indicator_sqrt": (300, 3, 0.03, 0.8, 0.8, None, Weighting.ROOT_OF_IMBALANCE),
    "category_full": (500, 5, 0.03, 1.0, 1.0, 75, Weighting.FULL_IMBALANCE),
    "category_half": (500, 4, 0.03, 1.0, 1.0, 75, Weighting.HALF_IMBALANCE),
    "category_sqrt": (500, 5, 0.03, 1.0, 1.0, 75, Weighting.ROOT_OF_IMBALANCE),
}


def limit_boosting_rounds(config: Recipe) -> Recipe:
    is_gbt = isinstance(config.learner, Boosting)
    return (
        make_small_recipe(config, trees=3, patience=config.learner.patience and 3)
        if is_gbt
        else config
    )


@pytest.fixture(scope="module")
def planted(tiny, tmp_path_factory) -> SourceFolder:
    """Build data where subscribers churn and redeem offers if and only if they have low SINR and a congested site."""
    source = SourceFolder(tiny, tmp_path_factory.mktemp("planted") / "source")
    subscribers = source.table("subscribers").to_pandas()
    sinr = subscribers["avg_sinr_db"]
    congestion = subscribers["site_congestion_score"]
    labels = (sinr < sinr.median()) & (congestion > congestion.median())
    flags = (
        {
            "churn_flag_30d": label,
            "offer_redeemed_90d": label,
            "offer_exposed_90d": True,
        }
        for label in labels
    )
    source.replace(
        "subscribers",
        [row | overrides for row, overrides in zip(source.rows("subscribers"), flags)],
    )
    return source


@pytest.fixture(scope="module")
def split_dir(spark, planted, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("split"))
    modelling.prepare_churn_splits(spark, planted.folder, folder)
    return folder


def test_class_weights_for_ten_percent_positive_rate():
    weights = [weighting.weights(positives=10, negatives=90) for weighting in Weighting]
    assert weights == [(1, 1), (5, 5 / 9), (9, 1), (4.5, 1), (3, 1)]


def test_training_partition_count_depends_only_on_data_size():
    assert [
        get_num_training_partitions(size)
        for size in (1, 6 * 10**6, 6 * 10**8, 3 * 10**12)
    ] == [1, 2, 20, 100_000]

"""Tests for fitting multiple imputation strategies from category counts shared by a job's models."""

from keepline.models import encoding
from keepline.models.encoding import CategoryFill, FeatureEncoding
from tests.test_batch_scoring import FEATURES, examples


def test_each_imputation_strategy_has_its_own_category_counts(spark):
    encoders = FeatureEncoding.fit_each(
        examples(spark).filter("dataset = 'Train'"), FEATURES, list(CategoryFill)
    )
    category_counts = {
        strategy: dict(
            encoder.categories.filter("feature = 'roams'")
            .select("category", "rows")
            .collect()
        )
        for strategy, encoder in encoders.items()
    }
    assert category_counts == {
        CategoryFill.MOST_FREQUENT: {"false": 210, "true": 70},
        CategoryFill.OWN_CATEGORY: {"false": 140, "true": 70, "Missing": 70},
    }

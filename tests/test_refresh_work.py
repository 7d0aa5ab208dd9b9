"""Tests for warehouse refresh performance optimisations."""

from keepline.plans.intake import quality
from keepline.session import wide_rows


def test_profiles_only_keys_used_by_validation_rules(spark, tiny, output, monkeypatch):
    original_profile = quality.table_profile
    profiled_keys = []
    monkeypatch.setattr(
        quality,
        "table_profile",
        lambda df, key: profiled_keys.extend(key) or original_profile(df, key),
    )
    checks_df = quality.validate_source_tables(spark, tiny, output)
    assert sorted(profiled_keys) == ["site_id", "subscriber_id"]
    assert checks_df.filter("check_name = 'duplicate_rows'").count() == 6


def test_huge_method_limit_is_restored_when_outermost_context_exits(spark):
    config_key = "spark.sql.codegen.hugeMethodLimit"
    original_limit = spark.conf.get(config_key)
    with wide_rows(spark):
        with wide_rows(spark):
            assert spark.conf.get(config_key) == "8000"
        assert spark.conf.get(config_key) == "8000"
    assert spark.conf.get(config_key) == original_limit

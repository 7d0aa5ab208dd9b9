"""Tests that a stratified split sorts only a small number of keys."""

import pytest
from pyspark.sql.functions import lit, xxhash64

from keepline.operators import sampling
from keepline.operators.ordering import number_rows


@pytest.mark.parametrize("size", [0, 7, 20_000])
def test_stratified_split_sorts_few_keys_and_matches_full_sort(
    spark, monkeypatch, size
):
    sorted_key_counts = []

    def record_sort_size(df, *args):
        sorted_key_counts.append(df.count())
        return number_rows(df, *args)

    monkeypatch.setattr(sampling, "number_rows", record_sort_size)
    input_df = spark.range(size).selectExpr("id", "int(id % 10 = 0) as label")
    split_df = sampling.stratified_split(
        input_df.union(input_df.filter("id % 3 = 0")), "id", "label", seed=5
    ).distinct()
    rows = split_df.orderBy(xxhash64(lit("split"), lit(5), "id"), "id").collect()
    for label in (0, 1):
        splits = [row["dataset"] for row in rows if row["label"] == label]
        train_end, val_end = (
            (len(splits) * percent + 50) // 100 for percent in (60, 80)
        )
        assert splits == ["Train"] * train_end + ["Validation"] * (
            val_end - train_end
        ) + ["Test"] * (len(splits) - val_end)
    assert len(rows) == size
    assert sum(sorted_key_counts) < 200

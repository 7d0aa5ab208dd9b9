"""Tests for source targets against iterative redistribution, and for weighted sampling against its definition."""

from collections import Counter

import pandas as pd
import pytest
from pyspark.sql.functions import desc, lit

from keepline.llm.mixing import (
    assign_cyclic_weights,
    mix_sources,
    expand_mixed_documents,
)
from keepline.llm.queries import source_mix
from keepline.operators.frames import create_literal_df
from tests.llm.corpus import EDGE_CASE_TEXTS, split_words
from tests.support import as_pandas, collect_by_key, get_query_plan

WEIGHTS_DDL = "source string, weight double"


def reference_redistributed_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    uncapped_weights = {
        source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)
    }
    targets = {}
    while True:
        budget_per_weight = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            uncapped_weights.values()
        )
        over_cap = [
            source
            for source, weight in uncapped_weights.items()
            if weight * budget_per_weight > 2 * sizes[source]
        ]
        if not over_cap:
            return targets | {
                source: weight * budget_per_weight
                for source, weight in uncapped_weights.items()
            }
        for source in over_cap:
            targets[source] = 2 * sizes[source]
            del uncapped_weights[source]


def test_cyclic_weights_follow_code_point_order_with_nulls_last(spark):
    sources_df = create_literal_df(
        spark, zip(["b", None, "B", "\uffff", "𝐀", "b"]), "source string"
    )
    assert dict(assign_cyclic_weights(sources_df, [3, 1, 2]).collect()) == {
        "B": 3,
        "b": 1,
        "\uffff": 2,
        "𝐀": 3,
        None: 1,
    }


def test_sources_approximate_redistributed_targets_using_full_epochs_first(
    spark, corpus, many_partitions
):
    corpus.add_texts([*EDGE_CASE_TEXTS, "long " * 20_000])
    documents_pdf = pd.DataFrame(corpus.rows("documents"))
    sizes = Counter()
    for source, text in zip(documents_pdf["source"], documents_pdf["text"]):
        sizes[source] += len(split_words(text))

    mix_df = source_mix(spark, corpus.folder)
    mix_pdf = as_pandas(mix_df).merge(documents_pdf, on="doc_id", validate="1:1")
    assert mix_pdf["size"].tolist() == [
        len(split_words(text)) for text in mix_pdf["text"]
    ] and len(mix_pdf) == len(documents_pdf)
    for source, target in reference_redistributed_targets(sizes).items():
        rows = mix_pdf[
            (
                mix_pdf["source"].isna()
                if source is None
                else mix_pdf["source"] == source
            )
            & (mix_pdf["size"] > 0)
        ]
        assert set(rows["source_size"]) == {sizes[source]} and rows[
            "target"
        ].unique() == pytest.approx([target])
        assert abs(rows["taken"].sum() - target) <= rows["size"].max() / 2
        assert set(rows["taken"] / rows["size"]) <= {
            target // sizes[source],
            min(target // sizes[source] + 1, 2),
        }
    assert not any(
        node in get_query_plan(mix_df)
        for node in ("Python", "Pandas", "Arrow", "hashpartitioning")
    )


def test_sample_is_weighted_by_quality_and_independent_of_partitioning(
    spark, many_partitions, any_lookups
):
    documents_df = spark.range(20_000).selectExpr(
        "id", "'hot' as source", "if(id % 2 = 0, 1.0, 0.25) as quality"
    )
    weights_df = create_literal_df(spark, [("hot", 1.0)], WEIGHTS_DDL)

    def sample_ids(df) -> set[int]:
        mix_df = mix_sources(
            df, weights_df, lit(1), "quality", ["id"], budget_share=0.3
        )
        return {row["id"] for row in expand_mixed_documents(mix_df).collect()}

    selected_ids = sample_ids(documents_df)
    high_quality_rate, low_quality_rate = (
        sum(doc_id % 2 == parity for doc_id in selected_ids) / 10_000
        for parity in (0, 1)
    )
    # With exponential sampling keys, the exclusion probability decays exponentially with the weight.
    assert len(selected_ids) == 6000 and 1 - high_quality_rate == pytest.approx(
        (1 - low_quality_rate) ** 4, abs=0.03
    )
    assert (
        sample_ids(documents_df.repartition(3).sortWithinPartitions(desc("id")))
        == selected_ids
    )


def test_mix_handles_nulls_duplicates_unweighted_sources_and_column_collisions(
    spark, any_lookups
):
    rows = [
        (1, "a", 4, None),
        (1, "a", 4, None),
        (None, None, 4, -1.0),
        (3, None, None, 1.0),
        (4, "b", 8, 1.0),
    ]
    documents_df = create_literal_df(
        spark, rows, "key long, source string, target long, copies double"
    )
    weights_df = create_literal_df(
        spark, [("a", 1.0), ("a", 1.0), (None, 5.0), ("b", None)], WEIGHTS_DDL
    )
    mix_df = mix_sources(
        documents_df,
        weights_df,
        "target",
        "copies",
        ["key"],
        budget_share=0.8,
        max_epochs=2,
    )
    rows_by_key = collect_by_key(
        mix_df.select("document.key", "target", "copies").distinct(), "key"
    )
    assert {key: row[1:] for key, row in rows_by_key.items()} == {
        1: (8, 1),
        None: (8, 2),
        3: (8, 0),
        4: (0, 0),
    }
    assert Counter(map(tuple, expand_mixed_documents(mix_df).collect())) == {
        rows[0]: 2,
        rows[2]: 2,
    }

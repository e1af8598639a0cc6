"""Test that mixes meet their targets and block-to-shard assignment is exact and unbiased."""

from __future__ import annotations

import pandas as pd
import pytest

from faremill.llm.mixing import (
    MixSettings,
    assign_blocks_to_shards,
    materialize_mix,
    plan_mix,
    count_sampled_words,
)
from faremill.llm.queries import assign_cyclic_weights, source_mix
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, to_multiset, generate_text

WEIGHTS_SCHEMA = "source string, weight double"


def test_query_approximates_targets_and_is_deterministic(spark, sample_dir, configure):
    result = source_mix(spark, sample_dir)
    merged = result.toPandas().merge(
        pd.read_parquet(f"{sample_dir}/documents.parquet"), "outer"
    )
    assert list(merged["size"]) == [len(text.encode().split()) for text in merged.text]
    assert (merged.taken <= 3 * merged["size"]).all()
    by_source = merged.groupby("source")
    assert by_source.source_size.first().equals(by_source["size"].sum())
    assert by_source.target.first().sum() == pytest.approx(merged["size"].sum())
    deviations = (by_source.taken.sum() - by_source.target.first()).abs()
    assert (deviations <= by_source["size"].max() / 2 + 1).all()
    configure({"spark.sql.shuffle.partitions": "3"})
    assert to_multiset(source_mix(spark, sample_dir)) == to_multiset(result)


def test_redistributes_shortfall_from_small_sources(documents, table):
    doc_counts = {"tiny": 1, "small": 9, "large": 60, None: 25, "unweighted": 5}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    docs = documents(
        (doc_id, generate_text(doc_id, 10), source)
        for doc_id, source in enumerate(sources)
    )
    weights = table(
        [("tiny", 4), ("small", 2), ("large", 1), (None, 1), (None, 1)], WEIGHTS_SCHEMA
    )
    by_source_size = (
        count_sampled_words(plan_mix(docs, weights)).toPandas().groupby("source_size")
    )
    # The small source hits its cap only after the tiny source's shortfall is redistributed.
    expected_targets = {10: 30, 90: 270, 600: 700 / 3, 250: 1400 / 3, 50: 0}
    assert by_source_size.target.first().to_dict() == pytest.approx(expected_targets)
    assert by_source_size.taken.sum().to_dict() == {
        10: 30,
        90: 270,
        600: 230,
        250: 470,
        50: 0,
    }


def test_materialized_mix_matches_plan_for_edge_case_documents(documents, as_if_large):
    docs = documents(EDGE_CASE_DOCUMENTS)
    weights = assign_cyclic_weights(docs)
    assert to_multiset(weights) == to_multiset(
        [("", 1), ("a", 2), ("b", 3), ("é", 1), (None, 2)]
    )
    mix = plan_mix(docs, weights, MixSettings(share=10, min_shards=3))
    assert all(row.taken == 3 * row.size for row in count_sampled_words(mix).collect())
    non_blank_rows = docs.where(r"text RLIKE '\\S'").collect()
    materialized_rows = materialize_mix(docs, mix).collect()
    assert to_multiset(materialized_rows) == to_multiset(non_blank_rows * 3)
    planned_rows = mix.placements.orderBy("shard", "position").collect()
    assert [row.doc_id for row in materialized_rows] == [
        row.doc_id for row in planned_rows
    ]


def test_shards_get_disjoint_blocks_with_hypergeometric_counts(table):
    quotas = {"a": 12_000, "b": 6_000, "c": 1, "d": 0}
    num_shards = 600
    assignments = assign_blocks_to_shards(
        table(quotas.items(), "origin string, quota long"), num_shards, 0
    ).toPandas()
    assert sorted(zip(assignments.origin, assignments.block)) == [
        (source, block) for source, quota in quotas.items() for block in range(quota)
    ]
    counts = pd.crosstab(assignments.shard, assignments.origin)
    assert list(counts.index) == list(range(num_shards))
    assert set(counts.sum(axis=1)) == {30, 31}
    assert counts.a.var() == pytest.approx(30 * (2 / 3) * (1 / 3), rel=0.2)


def test_empty_input_returns_empty_mix(documents):
    docs = documents([])
    mix = plan_mix(docs, assign_cyclic_weights(docs))
    assert (
        count_sampled_words(mix).collect() == materialize_mix(docs, mix).collect() == []
    )

"""Test shard assignment against the optimal contiguous partition found by dynamic programming."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest

from faremill.llm.queries import balanced_shards, read_table
from faremill.llm.sharding import assign_shards
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, to_multiset


def min_shard_capacity(sizes, num_shards):
    prefix_sums = np.cumsum([0, *sizes])
    min_capacities = prefix_sums
    for _ in range(num_shards - 1):
        split_loads = (
            np.maximum(min_capacities[: n + 1], end - prefix_sums[: n + 1])
            for n, end in enumerate(prefix_sums)
        )
        min_capacities = np.array([loads.min() for loads in split_loads])
    return min_capacities[-1]


def assert_optimal_partition(result, rows, num_shards):
    texts = [(row[0], (row[1] or "").encode()) for row in rows]
    expected_metadata = [
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts
    ]
    assert to_multiset(result.select("doc_id", "size", "text_crc32")) == to_multiset(
        expected_metadata
    )
    assignments = result.toPandas().sort_values(["shard", "slot"])
    assert list(assignments.slot) == list(assignments.groupby("shard").cumcount())
    groups = assignments.groupby(
        [assignments["size"].rename("bytes"), "text_crc32"], sort=False
    )
    assert (groups.shard.nunique() == 1).all()
    assert set(assignments.shard) == set(range(min(num_shards, len(groups))))
    assert groups.doc_id.agg(
        lambda ids: ids.fillna(-np.inf).min()
    ).is_monotonic_increasing
    capacity = min_shard_capacity(groups["size"].sum(), num_shards)
    assert assignments.groupby("shard")["size"].sum().max() == capacity


def test_query_partitions_sample_optimally(spark, sample_dir):
    result = balanced_shards(spark, sample_dir)
    assert_optimal_partition(
        result, read_table(spark, sample_dir, "documents").collect(), 8
    )
    assert set(to_multiset(result.select("law", "grown_shard"))) == {("bytes", None)}


@pytest.mark.parametrize(("shards", "fan_out"), [(1, 1024), (5, 8)])
def test_partition_is_optimal_with_limited_fan_out(
    documents, as_if_large, shards, fan_out
):
    rng = random.Random(3)
    rows = [(n, "é" * int(rng.paretovariate(1) * 20) + str(n % 9)) for n in range(300)]
    assert_optimal_partition(
        assign_shards(documents(rows), shards, fan_out), rows, shards
    )


@pytest.mark.parametrize("shards", [8, 50])
def test_skewed_groups_leave_no_avoidable_empty_shards(documents, shards):
    assert_optimal_partition(
        assign_shards(documents(EDGE_CASE_DOCUMENTS), shards),
        EDGE_CASE_DOCUMENTS,
        shards,
    )


def test_empty_input_returns_no_rows(documents):
    assert assign_shards(documents([]), 8).collect() == []

"""Test SimHash clustering and connected components against a brute-force pairwise comparison."""

from __future__ import annotations

import random
import re
from itertools import combinations, pairwise

import numpy as np
import pytest
import xxhash

from faremill.llm import components, simhash
from faremill.llm.components import connected_components
from faremill.llm.queries import read_table, simhash_near_dedup
from faremill.llm.simhash import covering_masks, find_near_copies, link_fingerprints
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    generate_text,
    reference_connected_components,
)


def reference_simhash(text):
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [words[i : i + 3] for i in range(max(1, len(words) - 2)) if words]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    hashes = np.array(hashes, np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def cluster_fingerprints(fingerprints):
    pairs = combinations(fingerprints, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= 3
    ]
    return reference_connected_components(fingerprints, edges)


def brute_force_dedup(rows):
    hashed_rows = [(row[0], reference_simhash(row[1])) for row in rows]
    fingerprints = {
        doc_id: fingerprint for doc_id, fingerprint in hashed_rows if doc_id is not None
    }
    roots = {
        fingerprints[doc_id]: root
        for doc_id, root in cluster_fingerprints(fingerprints).items()
    }
    return [
        (doc_id, f"{fingerprint:016x}", roots.get(fingerprint))
        for doc_id, fingerprint in hashed_rows
    ]


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_all_bit_differences_within_radius(radius):
    for fixed_mask in [0, *covering_masks(radius)]:
        masks = covering_masks(radius, fixed_mask)
        free_bits = [1 << bit for bit in range(64) if not fixed_mask >> bit & 1]
        for flipped_bits in combinations(free_bits, radius):
            assert any(mask & sum(flipped_bits) == 0 for mask in masks)


def test_second_level_masks_leave_at_most_16_free_bits():
    second_level_masks = [
        mask
        for fixed_mask in covering_masks(3)
        for mask in covering_masks(3, fixed_mask)
    ]
    assert min((mask % 2**64).bit_count() for mask in second_level_masks) >= 48


def test_query_matches_brute_force(spark, sample_dir):
    rows = read_table(spark, sample_dir, "documents").collect()
    assert to_multiset(simhash_near_dedup(spark, sample_dir)) == to_multiset(
        brute_force_dedup(rows)
    )


def test_edge_cases_and_near_duplicates_match_brute_force(documents):
    near_duplicates = [
        (100 + n, generate_text(7, 900) + f" edit {n}") for n in range(20)
    ]
    expected = brute_force_dedup(EDGE_CASE_DOCUMENTS + near_duplicates)
    assert len({fingerprint for _, fingerprint, root in expected if root == 100}) > 1
    assert to_multiset(
        find_near_copies(documents(EDGE_CASE_DOCUMENTS + near_duplicates))
    ) == to_multiset(expected)


@pytest.mark.parametrize("bucket_size", [2, 10_000])
def test_skewed_buckets_preserve_connectivity(
    table, as_if_large, monkeypatch, bucket_size
):
    monkeypatch.setattr(simhash, "_ROWS_AT_ONCE", 50)
    rng = random.Random(1)
    bit_patterns = {
        sum(1 << bit for bit in rng.sample(range(0, 64, 2), 5)) for _ in range(700)
    }
    fingerprints = dict(enumerate(pattern - 2**63 for pattern in bit_patterns))
    edges_df = link_fingerprints(
        table(fingerprints.items(), "node long, fingerprint long"), 3, bucket_size
    )
    assert 1 < len(set(cluster_fingerprints(fingerprints).values())) < len(fingerprints)
    assert reference_connected_components(
        fingerprints, edges_df.collect()
    ) == cluster_fingerprints(fingerprints)


def test_connected_components_handles_long_chains_and_hubs(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(components, "_LINKS_AT_ONCE", 200)
    chain = random.Random(2).sample(range(-100, 100), 200)
    edges = [
        *pairwise(chain),
        *((900, leaf) for leaf in range(500, 1500)),
        (7000, 7000),
    ]
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    result_df = connected_components(
        spark.createDataFrame(edges * 2, "a long, b long").repartition(3)
    )
    assert to_multiset(result_df) == to_multiset(
        (node, root) for node, root in roots.items() if node != root
    )


def test_empty_input_returns_no_rows(documents):
    assert find_near_copies(documents([])).collect() == []

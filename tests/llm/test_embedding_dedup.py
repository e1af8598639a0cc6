"""Test embedding near-duplicate detection against a brute-force all-pairs comparison."""

from __future__ import annotations

import numpy as np
import pytest

from faremill.llm.cluster_shards import ShardSettings
from faremill.llm.embedding_dedup import RecallAuditSettings, find_near_duplicates
from faremill.llm.pruned_graph import (
    GraphSettings,
    ProximityGraph,
    build_edges,
    normalize_vectors,
)
from faremill.llm.queries import embedding_near_dedup, read_table
from tests.llm.corpora import to_multiset, reference_connected_components
from tests.tables import INF, NAN

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>, label int"
RESULT_COLUMNS = ["vec_id", "n_links", "component_id", "kept"]


def make_vector_clusters(sizes, spread, seed=0, width=24):
    """Generate clusters of vectors by adding Gaussian noise to random unit centroids."""
    rng = np.random.default_rng(seed)
    centroids = np.repeat(
        normalize_vectors(rng.normal(size=(len(sizes), width))), sizes, axis=0
    )
    return centroids + rng.normal(scale=spread / np.sqrt(width), size=centroids.shape)


def brute_force_dedup(rows):
    ids, vectors, labels = (np.array(column) for column in zip(*rows))
    unit_vectors = normalize_vectors(vectors)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & (ids[:, None] != ids)
    )
    roots = reference_connected_components(ids, ids[np.argwhere(adjacency)])
    return [
        (vec_id, n_links, roots[vec_id], roots[vec_id] == vec_id)
        for vec_id, n_links in zip(ids, adjacency.sum(1))
    ]


def test_range_search_visits_few_nodes_and_finds_neighbours_beyond_beam_width():
    vectors = normalize_vectors(
        make_vector_clusters([200] + [2] * 700, 0.15, width=16)
    ).astype(np.float32)
    sources, targets = build_edges(vectors, 0.93, GraphSettings())
    assert np.bincount(sources).max() <= GraphSettings().degree
    search_results = ProximityGraph(vectors, sources, targets).search(
        vectors, 0.93, beam=8
    )
    cosines = np.vstack([block for _, block in search_results])
    assert np.isfinite(cosines[200:]).mean() < 1 / 3
    assert (cosines >= 0.93).sum() >= 0.99 * (vectors @ vectors.T >= 0.93).sum()


def test_query_matches_brute_force(spark, sample_dir):
    expected = brute_force_dedup(read_table(spark, sample_dir, "embeddings").collect())
    assert to_multiset(
        embedding_near_dedup(spark, sample_dir).select(*RESULT_COLUMNS)
    ) == to_multiset(expected)


def test_edge_case_vectors_and_threshold_boundary(table):
    def vector_with_cosine(cosine):
        return [cosine, (1 - cosine**2) ** 0.5]

    duplicate_rows = [
        (1, [1, 0], 0),
        (2, [1, -0.0], 0),
        (2, [1, 0], 0),
        (3, [1e300, 0], 0),
    ]
    invalid_vectors = [None, [], [0, 0], [1, None], [1, NAN], [INF, 0], [1, 0, 0]]
    rows = duplicate_rows + [
        (10 + n, vector, 0)
        for n, vector in enumerate(invalid_vectors + invalid_vectors[:-1])
    ]
    rows += [(30, [1, 0], None), (31, [1, 0], None), (None, [1, 0], 0)]
    rows += [
        (40, [1, 0], 1),
        (41, vector_with_cosine(0.93 + 1e-12), 1),
        (50, [1, 0], 2),
        (51, vector_with_cosine(0.93 - 1e-12), 2),
    ]
    linked = [(1, 2, 1), (2, 2, 1), (3, 2, 1), (40, 1, 40), (41, 1, 40)]
    singletons = [
        (vec_id, 0, vec_id) for vec_id in [*range(10, 23), 30, 31, None, 50, 51]
    ]
    result = find_near_duplicates(table(rows, EMBEDDING_SCHEMA)).select(*RESULT_COLUMNS)
    assert to_multiset(result) == to_multiset(
        (*row, row[0] == row[2]) for row in linked + singletons
    )


def test_clusters_larger_than_shard_size_retain_high_recall(table, as_if_large):
    tight_cluster = make_vector_clusters([300], 0.05, seed=1)
    loose_cluster = make_vector_clusters([200], 0.24, seed=2)
    vectors = np.vstack(
        [tight_cluster, loose_cluster, make_vector_clusters([3] * 130, 0.2, seed=3)]
    )
    rows = [(vec_id, list(vector), 0) for vec_id, vector in enumerate(vectors)]
    result = find_near_duplicates(
        table(rows, EMBEDDING_SCHEMA), sharding=ShardSettings(shard_size=96)
    )
    result = result.toPandas().sort_values("vec_id")
    _, expected_links, expected_roots, _ = (
        np.array(column) for column in zip(*brute_force_dedup(rows))
    )
    assert (result.n_links <= expected_links).all()
    assert (result.n_links == expected_links).mean() >= 0.97
    assert (result.component_id == expected_roots).mean() >= 0.97
    macro_recall = (result.n_links / expected_links).mean()
    recall = min(macro_recall, result.n_links.sum() / expected_links.sum())
    assert result.audited_recall.iloc[0] == pytest.approx(recall)


def test_raises_when_index_fails_recall_audit(table):
    rows = [
        (vec_id, list(vector), 0)
        for vec_id, vector in enumerate(make_vector_clusters([2] * 200, 0.2))
    ]
    with pytest.raises(RuntimeError, match="recall"):
        find_near_duplicates(
            table(rows, EMBEDDING_SCHEMA),
            graph=GraphSettings(degree=1, beam=1),
            audit=RecallAuditSettings(attempts=1),
        )


def test_empty_input_returns_no_rows(table):
    assert find_near_duplicates(table([], EMBEDDING_SCHEMA)).collect() == []

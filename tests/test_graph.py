"""Test the zone graph algorithms against dense-matrix reference implementations."""

from __future__ import annotations

from itertools import combinations, pairwise

import numpy as np
import pandas as pd
import pytest

from faremill.graph.communities import travel_communities
from faremill.graph.connections import fastest_connections, route_links
from faremill.graph.flow_rank import flow_rank
from faremill.queries.models import (
    fastest_zone_connections,
    zone_flow_rank,
    zone_travel_communities,
)
from tests.compare import sorted_rows, run_sql
from tests.tables import make_stored_row

ROUTE_TRIPS_SQL = (
    "SELECT pu_location_id, do_location_id, count(*) FROM stored_trips GROUP BY ALL"
)

TRIPS_BETWEEN_KNOWN_ZONES_SQL = f"""
FROM ({ROUTE_TRIPS_SQL})
WHERE pu_location_id <> do_location_id
    AND pu_location_id IN (SELECT location_id FROM zone_lookup)
    AND do_location_id IN (SELECT location_id FROM zone_lookup)
"""

LINK_MINUTES_SQL = """
SELECT pu_location_id, do_location_id, list_sort(list(trip_duration_min))[(count(*) + 1) // 2]
FROM stored_trips
WHERE pu_location_id <> do_location_id AND isfinite(trip_duration_min) AND trip_duration_min > 0
GROUP BY ALL
HAVING count(*) >= 3
"""

BOROUGHS_SQL = (
    "SELECT location_id, coalesce(nullif(borough, ''), 'Unknown') FROM zone_lookup"
)


def build_zone_matrix(data_dir, sql, missing=0.0):
    """Return the sorted location IDs and the adjacency matrix of the query's (src, dst, weight) rows."""
    edges = sorted_rows(run_sql(data_dir, sql))
    ids = pd.Index(sorted({location for edge in edges for location in edge[:2]}))
    matrix = np.full((len(ids), len(ids)), missing)
    for src, dst, weight in edges:
        matrix[ids.get_loc(src), ids.get_loc(dst)] = weight
    return ids, matrix


def assert_is_page_rank(result_df, data_dir, damping=0.85):
    ids, trip_counts = build_zone_matrix(data_dir, ROUTE_TRIPS_SQL)
    actual = result_df.orderBy("location_id").toPandas()
    assert list(actual.location_id) == list(ids)
    assert list(actual.pickup_count) == list(trip_counts.sum(axis=1))
    assert list(actual.dropoff_count) == list(trip_counts.sum(axis=0))
    trip_counts[trip_counts.sum(axis=1) == 0] = 1
    transition_matrix = (trip_counts / trip_counts.sum(axis=1, keepdims=True)).T
    teleport_vector = np.full(len(ids), 1 - damping) / len(ids)
    expected_scores = np.linalg.solve(
        np.eye(len(ids)) - damping * transition_matrix, teleport_vector
    )
    assert list(actual.flow_score) == pytest.approx(list(expected_scores), rel=1e-9)


def test_flow_rank(spark, data_dir):
    assert_is_page_rank(zone_flow_rank(spark, data_dir), data_dir)


def test_flow_rank_converges_with_rank_sinks_and_dangling_nodes(tables):
    routes = [
        (1, 2),
        (2, 1),
        (3, 3),
        (4, 1),
        *((4, dangling_node) for dangling_node in range(5, 30)),
    ]
    rows = [make_stored_row(0, pu_location_id=a, do_location_id=b) for a, b in routes]
    data = tables(stored_trips=rows)
    assert_is_page_rank(flow_rank(data.trips()), data.root)


def test_fastest_connections_match_floyd_warshall(spark, data_dir):
    ids, direct = build_zone_matrix(data_dir, LINK_MINUTES_SQL, missing=np.inf)
    shortest = direct
    for via in range(len(ids)):
        shortest = np.minimum(shortest, shortest[:, [via]] + shortest[[via], :])
    expected = {
        (
            ids[a],
            ids[b],
            shortest[a, b],
            direct[a, b] if np.isfinite(direct[a, b]) else None,
        )
        for a, b in np.argwhere(np.isfinite(shortest))
        if a != b
    }
    actual = sorted_rows(fastest_zone_connections(spark, data_dir))
    assert len(actual) == len(expected)
    assert set(actual) == expected


def test_prefers_faster_multi_hop_path_over_direct_edge(tables):
    edges = [(a, b, 1) for a, b in pairwise(range(12))] + [(0, 11, 50)]
    rows = [
        make_stored_row(0, minutes=duration, pu_location_id=a, do_location_id=b)
        for a, b, duration in edges
    ]
    result_df = fastest_connections(route_links(tables(stored_trips=rows * 3).trips()))
    assert (0, 11, 11.0, 50.0) in sorted_rows(result_df)


def test_community_modularity_is_locally_optimal_and_no_worse_than_boroughs(
    spark, data_dir
):
    ids, trip_counts = build_zone_matrix(data_dir, TRIPS_BETWEEN_KNOWN_ZONES_SQL)
    weights = trip_counts + trip_counts.T
    degrees = weights.sum(axis=1)
    actual = zone_travel_communities(spark, data_dir).orderBy("location_id").toPandas()
    assert list(zip(actual.location_id, actual.trip_ends)) == list(zip(ids, degrees))
    assert actual.community_id.equals(
        actual.groupby("community_id").location_id.transform("min")
    )

    modularity_matrix = (
        weights - np.outer(degrees, degrees) / degrees.sum()
    ) / degrees.sum()
    community = actual.community_id.to_numpy()
    borough = ids.map(dict(sorted_rows(run_sql(data_dir, BOROUGHS_SQL)))).to_numpy()
    same_community, same_borough = (
        np.equal.outer(labels, labels) for labels in (community, borough)
    )
    assert (
        modularity_matrix[same_community].sum() >= modularity_matrix[same_borough].sum()
    )
    np.fill_diagonal(modularity_matrix, 0)
    affinity = modularity_matrix @ same_community
    assert (2 * (affinity - affinity.diagonal()[:, None]) <= 1e-4).all()


def test_zone_is_assigned_to_most_connected_community(tables):
    zone_lookup = [
        {"location_id": zone, "borough": "West" if zone < 3 else "East"}
        for zone in range(8)
    ]
    routes = [*combinations(range(4), 2), *combinations(range(4, 8), 2), (3, 4)]
    rows = [make_stored_row(0, pu_location_id=a, do_location_id=b) for a, b in routes]
    data = tables(stored_trips=rows, zone_lookup=zone_lookup)
    result_df = travel_communities(data.trips(), data.zones())
    assert [row[-1] for row in sorted_rows(result_df)] == [0] * 4 + [4] * 4

"""Community detection: find groups of zones whose trips mostly stay within the group."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    least,
    max_by,
    some,
    struct,
    when,
)

from faremill.functions.text import or_unknown
from faremill.operators.zones import join_zone_lookup
from faremill.schemas import ROUTE_COLUMNS
from faremill.sources.scratch import materialize
from faremill.sources.tally import ObservedMetrics


@dataclass(frozen=True)
class _ScoredCommunities:
    """A community assignment with its modularity and each zone's best move and modularity gain."""

    zones: DataFrame
    modularity: float
    best_gain: float
    best_mover: int


def travel_communities(
    trips: DataFrame, zones: DataFrame, min_gain: float = 1e-4
) -> DataFrame:
    """Cluster zones by modularity. Each community's id is its smallest location id.

    Communities are initialized from boroughs, then zones are moved as in the first phase of the
    Louvain method (Blondel et al., 2008) until no single move gains more than ``min_gain``. The
    result therefore never has lower modularity or more communities than the borough grouping.
    """
    if min_gain <= 0:
        raise ValueError("min_gain must be above 0")
    metrics = ObservedMetrics(ends=F.sum("trips"))
    edges = materialize(metrics.watch(_build_edges(trips, zones)))
    assignments = edges.filter(col("location_id") == col("neighbour_id"))
    assignments = join_zone_lookup(
        assignments, zones, "location_id", community="borough"
    )
    assignments = assignments.withColumn("community", or_unknown("community"))
    if total_degree := metrics["ends"]:
        current = _score_communities(assignments, edges, total_degree)
        while current.best_gain > min_gain:
            current = _improve_modularity(current, edges, total_degree)
        assignments = current.zones
    community_id = F.min("location_id").over(Window.partitionBy("community"))
    return assignments.select(
        "location_id", "trip_ends", community_id.alias("community_id")
    )


def _build_edges(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Build a symmetric edge list between zones in the lookup table, weighted by trip count.

    Each zone also gets a zero-weight self-loop, which connects it to its own community.
    """
    pairs = (
        trips.filter(col("pu_location_id") != col("do_location_id"))
        .groupBy(
            least(*ROUTE_COLUMNS).alias("low"), greatest(*ROUTE_COLUMNS).alias("high")
        )
        .agg(count("*").alias("trips"))
    )
    for endpoint in ("low", "high"):
        pairs = pairs.join(zones, col(endpoint) == col("zone_location_id"), "semi")
    for endpoint in ("location_id", "neighbour_id"):
        pairs = pairs.withColumn(endpoint, explode(array("low", "high")))
    edge_weight = when(
        col("location_id") != col("neighbour_id"), col("trips")
    ).otherwise(0)
    edges = pairs.groupBy("location_id", "neighbour_id").agg(
        F.sum(edge_weight).alias("trips")
    )
    return edges.withColumn(
        "trip_ends", F.sum("trips").over(Window.partitionBy("location_id"))
    )


def _improve_modularity(
    current: _ScoredCommunities, edges: DataFrame, total_degree: int
) -> _ScoredCommunities:
    """Apply all improving moves at once; if they conflict, try fewer, then only the best one."""
    gain = col("gain")
    move_conditions = (
        gain > 0,
        gain >= current.best_gain / 2,
        col("location_id") == current.best_mover,
    )
    for should_move in move_conditions:
        community = when(should_move, col("target")).otherwise(col("community"))
        result = _score_communities(
            current.zones.withColumn("community", community), edges, total_degree
        )
        if result.modularity > current.modularity + current.best_gain / 2:
            break
    return result


def _score_communities(
    assignments: DataFrame, edges: DataFrame, total_degree: int
) -> _ScoredCommunities:
    neighbours = assignments.select(
        col("location_id").alias("neighbour_id"),
        col("community").alias("target"),
        F.sum("trip_ends").over(Window.partitionBy("community")).alias("target_ends"),
    )
    community_edges = (
        edges.join(neighbours, "neighbour_id")
        .groupBy("location_id", "trip_ends", "target", "target_ends")
        .agg(
            F.sum("trips").alias("trips"),
            some(col("location_id") == col("neighbour_id")).alias("at_home"),
        )
    )

    # Zone-to-community affinity: observed share of edge weight minus the null model's expected share.
    is_own_community = col("at_home")
    degree_share = col("trip_ends") / total_degree
    other_members_share = col("target_ends") / total_degree - when(
        is_own_community, degree_share
    ).otherwise(0)
    affinity = col("trips") / total_degree - degree_share * other_members_share
    current_affinity = max_by(affinity, is_own_community)
    scored_zones = community_edges.groupBy("location_id", "trip_ends").agg(
        max_by("target", is_own_community).alias("community"),
        max_by("target", struct(affinity, "target")).alias("target"),
        (2 * (F.max(affinity) - current_affinity)).alias("gain"),
        (current_affinity - degree_share * degree_share).alias("modularity"),
    )
    metrics = ObservedMetrics(
        modularity=F.sum("modularity"),
        best_gain=F.max("gain"),
        best_mover=max_by("location_id", struct("gain", "location_id")),
    )
    scored_zones = materialize(metrics.watch(scored_zones))
    return _ScoredCommunities(
        scored_zones, metrics["modularity"], metrics["best_gain"], metrics["best_mover"]
    )

"""Weighted PageRank over routes, estimating where a cab taking successive trips tends to end up.

Random jumps go through a virtual teleport node, so they need two transitions per location instead
of one per pair, and dangling nodes (locations without pickups) need no special handling. The
teleport node's score is excluded from the result, so the scores match those of direct teleportation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, when

from faremill.analytics.demand import explode_trip_endpoints
from faremill.schemas import ROUTE_COLUMNS
from faremill.sources.scratch import materialize_lookup, materialize
from faremill.sources.tally import ObservedMetrics

_ITERATIONS_PER_JOB = 12

# A self-loop on the teleport node prevents oscillation between it and dangling nodes.
_TELEPORT_SELF_LOOP_PROB = 0.4


def flow_rank(
    trips: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Return each location's pickup count, dropoff count and PageRank (``flow_score``).

    With probability ``damping``, the random walk follows a random trip from its current location.
    Otherwise, or if the location has no pickups, it teleports to a random location.

    Uses power iteration: each step joins the scores to the transitions and sums by target node.
    Scores are materialized every ``_ITERATIONS_PER_JOB`` steps, until the largest relative change
    over those steps is at most ``tolerance``.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    routes = materialize(trips.groupBy(*ROUTE_COLUMNS).agg(count("*").alias("trips")))
    locations = materialize(_count_trips_by_location(routes))
    transitions = materialize_lookup(_build_transitions(routes, locations, damping))

    scores = transitions.select("node", lit(1.0).alias("score")).distinct()
    while True:
        new_scores = scores
        for _ in range(_ITERATIONS_PER_JOB):
            contributions = new_scores.join(transitions, "node").groupBy(
                col("target").alias("node")
            )
            new_scores = contributions.agg(
                F.sum(col("score") * col("chance")).alias("score")
            )
        metrics = ObservedMetrics(change=F.max(F.abs(1 - col("before") / col("score"))))
        with_previous = new_scores.join(scores.toDF("node", "before"), "node")
        scores = materialize(metrics.watch(with_previous).drop("before"))
        if metrics["change"] <= tolerance:
            break
    ranked = locations.join(scores, struct("location_id") == col("node"))
    normalized_score = col("score") / ranked.agg(F.sum("score")).scalar()
    return ranked.select(*locations.columns, normalized_score.alias("flow_score"))


def _count_trips_by_location(routes: DataFrame) -> DataFrame:
    is_pickup = col("is_pickup")
    trip_count = col("trips")
    return (
        routes.select(trip_count, explode_trip_endpoints(location_id=ROUTE_COLUMNS))
        .groupBy("location_id")
        .agg(
            F.sum(when(is_pickup, trip_count).otherwise(0)).alias("pickup_count"),
            F.sum(when(~is_pickup, trip_count).otherwise(0)).alias("dropoff_count"),
        )
    )


def _build_transitions(
    routes: DataFrame, locations: DataFrame, damping: float
) -> DataFrame:
    """Build transition probabilities (``chance``) from each ``node`` to each ``target``.

    The teleport node has a null location id.
    """

    def make_transition(src: Column, dst: Column, probability: Column) -> Column:
        node, target = (
            struct(endpoint.cast("long").alias("location_id"))
            for endpoint in (src, dst)
        )
        return struct(
            node.alias("node"), target.alias("target"), probability.alias("chance")
        )

    location = col("location_id")
    teleport_node = lit(None)
    pickup_count = col("pickup_count")
    num_locations = max(1, locations.count())
    teleport_transitions = array(
        make_transition(
            location, teleport_node, when(pickup_count > 0, 1 - damping).otherwise(1.0)
        ),
        make_transition(
            teleport_node, location, lit((1 - _TELEPORT_SELF_LOOP_PROB) / num_locations)
        ),
        make_transition(
            teleport_node, teleport_node, lit(_TELEPORT_SELF_LOOP_PROB / num_locations)
        ),
    )
    route_transition = make_transition(
        location, col("do_location_id"), damping * col("trips") / pickup_count
    )
    route_transitions = routes.join(
        locations, col("pu_location_id") == location
    ).select(inline(array(route_transition)))
    return route_transitions.union(locations.select(inline(teleport_transitions)))

"""All-pairs shortest travel times between zones, using routes with enough observed trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, when

from faremill.functions.numbers import is_finite
from faremill.operators.ordering import quantile, value_distribution
from faremill.schemas import ROUTE_COLUMNS
from faremill.sources.scratch import materialize_lookup, materialize

_PAIR_KEYS = ("from_location_id", "to_location_id")
_HOPS_PER_JOB = 4


def route_links(trips: DataFrame, min_trips: int = 3) -> DataFrame:
    """Return the lower median duration, as ``link_min``, of each route with enough valid trips."""
    duration = col("trip_duration_min")
    is_inter_zone = col("pu_location_id") != col("do_location_id")
    valid_trips = trips.filter(is_inter_zone & is_finite(duration) & (duration > 0))
    durations = value_distribution(valid_trips, ROUTE_COLUMNS, "trip_duration_min")
    eligible_durations = durations.filter(col("group_total") >= min_trips)
    return eligible_durations.groupBy(*ROUTE_COLUMNS).agg(
        quantile(50).alias("link_min")
    )


def fastest_connections(links: DataFrame) -> DataFrame:
    """Return the shortest travel time and any direct link time for each connected location pair.

    Runs Bellman-Ford from all origins at once, extending only the paths that improved in the
    previous iteration. Paths are partitioned by origin, so an iteration needs no shuffle as long
    as the links are small enough to broadcast.
    """
    num_partitions = links.sparkSession.sparkContext.defaultParallelism
    links = materialize(links)
    direct_links = links.toDF(*_PAIR_KEYS, "direct_min")
    transitions = materialize_lookup(_build_transitions(links))
    paths = direct_links.select(
        *_PAIR_KEYS, col("direct_min").alias("best_min"), lit(True).alias("fresh")
    )
    while not paths.filter("fresh").isEmpty():
        paths = paths.repartition(num_partitions, "from_location_id")
        for _ in range(_HOPS_PER_JOB):
            paths = _extend_paths(paths, transitions)
        paths = materialize(paths)
    return paths.drop("fresh").join(direct_links, list(_PAIR_KEYS), "left")


def _build_transitions(links: DataFrame) -> DataFrame:
    """Build transitions: zero-cost self-loops for all paths, plus links for ``fresh`` (improved) ones."""
    destinations = links.select("do_location_id").distinct()
    self_loops = destinations.select(
        col("do_location_id").alias("pu_location_id"),
        "do_location_id",
        lit(0.0).alias("link_min"),
        explode(lit([True, False])).alias("fresh"),
    )
    transitions = links.withColumn("fresh", lit(True)).unionByName(self_loops)
    return transitions.withColumnRenamed("pu_location_id", "to_location_id")


def _extend_paths(paths: DataFrame, transitions: DataFrame) -> DataFrame:
    total_time = col("best_min") + col("link_min")
    previous_best = F.min(when(col("link_min") == 0, total_time))
    return (
        paths.join(transitions, ["to_location_id", "fresh"])
        .filter(col("do_location_id") != col("from_location_id"))
        .groupBy("from_location_id", col("do_location_id").alias("to_location_id"))
        .agg(
            F.min(total_time).alias("best_min"),
            (~F.min(total_time).eqNullSafe(previous_best)).alias("fresh"),
        )
    )

"""Cluster pickup zones by their hourly demand profile."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    isnotnull,
    lit,
    map_from_entries,
    min_by,
    posexplode,
    sequence,
    struct,
    transform,
    zeroifnull,
)

from faremill.sources.scratch import materialize


def demand_clusters(
    trips: DataFrame, num_clusters: int = 4, min_pickups: int = 10, restarts: int = 3
) -> DataFrame:
    """Cluster zones with at least ``min_pickups`` by their share of pickups per hour of day.

    Uses the best of ``restarts`` seeded k-means runs. Clusters are numbered from 1 in order of
    their smallest location id. Fewer than ``num_clusters`` are returned only if there are fewer
    distinct profiles.
    """
    zones = materialize(_build_hourly_profiles(trips, min_pickups))
    if zones.select("profile").distinct().count() <= num_clusters:
        assigned = zones.withColumn("cluster", col("profile"))
    else:
        points = zones.withColumn("features", array_to_vector("profile"))
        kmeans = KMeans(k=num_clusters, predictionCol="cluster")
        models = [kmeans.setSeed(seed).fit(points) for seed in range(restarts)]
        best_model = min(
            models,
            key=lambda model: (
                0 in model.summary.clusterSizes,
                model.summary.trainingCost,
            ),
        )
        assigned = best_model.transform(points)
    min_location_ids = assigned.groupBy("cluster").agg(
        F.min("location_id").alias("first_id")
    )
    sorted_clusters = array_sort(collect_list(struct("first_id", "cluster")))["cluster"]
    cluster_indices = min_location_ids.agg(sorted_clusters.alias("clusters"))
    cluster_indices = cluster_indices.select(
        posexplode("clusters").alias("index", "cluster")
    )
    return assigned.join(cluster_indices, "cluster").select(
        "location_id",
        "pickup_count",
        "peak_hour",
        (col("index") + 1).alias("cluster_id"),
    )


def _build_hourly_profiles(trips: DataFrame, min_pickups: int) -> DataFrame:
    """Build each zone's hourly profile, sorted by id so seeded runs don't depend on input order."""
    hourly = trips.filter(isnotnull("pickup_ts")).groupBy(
        col("pu_location_id").alias("location_id"), F.hour("pickup_ts").alias("hour")
    )
    zones = hourly.count().groupBy("location_id")
    zones = zones.agg(
        F.sum("count").alias("pickup_count"),
        min_by("hour", struct(-col("count"), "hour")).alias("peak_hour"),
        map_from_entries(collect_list(struct("hour", "count"))).alias("by_hour"),
    )
    profile = transform(
        sequence(lit(0), lit(23)),
        lambda hour: zeroifnull(col("by_hour")[hour]) / col("pickup_count"),
    )
    eligible_zones = zones.filter(col("pickup_count") >= min_pickups)
    return (
        eligible_zones.withColumn("profile", profile)
        .drop("by_hour")
        .orderBy("location_id")
    )

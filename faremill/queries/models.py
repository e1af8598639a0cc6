"""Zone graph analytics and models trained on the stored trips."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from faremill.graph.communities import travel_communities
from faremill.graph.connections import fastest_connections, route_links
from faremill.graph.flow_rank import flow_rank
from faremill.models.clusters import demand_clusters
from faremill.models.durations import backtest_duration_model
from faremill.models.fares import backtest_fares
from faremill.models.forecast import forecast_demand
from faremill.models.oddity import fit_histogram_model, score_trips
from faremill.operators.trips import flag_trips
from faremill.sources.data_folder import DataFolder

# Train/test split: models are trained on trips before this date and evaluated on the rest.
CUTOFF = date(2023, 2, 6)


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank zones by how likely a random walk over the trip graph is to end there."""
    return flow_rank(DataFolder(spark, data_dir).trips())


def fastest_zone_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the zone-to-zone travel time matrix from shortest paths over well-sampled routes."""
    return fastest_connections(route_links(DataFolder(spark, data_dir).trips()))


def zone_travel_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of zones whose trips mostly stay within the community."""
    data = DataFolder(spark, data_dir)
    return travel_communities(data.trips(), data.zones())


def zone_demand_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group pickup zones into four clusters by their daily demand profile."""
    return demand_clusters(DataFolder(spark, data_dir).trips())


def trip_duration_model(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return predicted and actual durations for trips on or after ``cutoff``."""
    return backtest_duration_model(DataFolder(spark, data_dir).trips(), cutoff)


def expected_fare_model(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict fares for trips on or after ``cutoff`` and flag likely overcharges."""
    return backtest_fares(DataFolder(spark, data_dir).trips(), cutoff)


def borough_demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return forecast and actual hourly pickups per borough for the week starting at ``cutoff``."""
    data = DataFolder(spark, data_dir)
    return forecast_demand(data.trips(), data.zones(), cutoff)


def learned_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score complete messages against stored trips, alongside the rule-based anomaly flag."""
    data = DataFolder(spark, data_dir)
    trips = flag_trips(data.messages())
    scored_df = score_trips(trips, fit_histogram_model(data.trips()))
    score_columns = scored_df.columns[len(trips.columns) :]
    return scored_df.select("msg_offset", "vendor_id", "is_anomaly", *score_columns)

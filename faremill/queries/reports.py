"""Reports on stored trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faremill.analytics import demand, refunds, revenue, routes, sketches
from faremill.plans.reports import report_revenue, report_trips
from faremill.plans.revenue_ledger import RevenueLedger
from faremill.sources.data_folder import DataFolder
from faremill.sources.scratch import scratch_path


def trips_per_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the CSV report of trip counts per pickup borough."""
    input_path = DataFolder(spark, data_dir).path("stored_trips")
    return report_trips(spark, input_path, scratch_path(spark, "trips-report"))


def revenue_per_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the CSV report of revenue, fares and tips per pickup borough."""
    input_path = DataFolder(spark, data_dir).path("stored_trips")
    return report_revenue(spark, input_path, scratch_path(spark, "revenue-report"))


def incremental_revenue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the revenue report from saved historical totals plus the topic's normal trips."""
    data = DataFolder(spark, data_dir)
    ledger = RevenueLedger(spark, scratch_path(spark, "revenue-ledger"))
    ledger.add_history(data.trips())
    ledger.add_messages(data.messages(), data.zones())
    return ledger.write_report(scratch_path(spark, "revenue-report"))


def net_revenue_per_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare reported revenue per borough with revenue net of duplicates and refunds."""
    data = DataFolder(spark, data_dir)
    return refunds.net_revenue_per_borough(data.trips(), data.anomalies())


def revenue_by_zone_with_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue by borough, service zone and pickup zone, with a citywide total."""
    data = DataFolder(spark, data_dir)
    return revenue.revenue_by_zone(data.trips(), data.zones())


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue per borough with its 7-day moving average and week-over-week change."""
    return revenue.daily_revenue_trend(DataFolder(spark, data_dir).trips())


def tipping_by_borough_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare tipping across pickup boroughs and payment types."""
    return revenue.tipping_by_borough_payment(DataFolder(spark, data_dir).trips())


def borough_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the origin-destination matrix of trip counts and revenue between boroughs."""
    return routes.borough_flow_matrix(DataFolder(spark, data_dir).trips())


def top_routes_per_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest routes per pickup borough."""
    data = DataFolder(spark, data_dir)
    return routes.top_routes_per_borough(data.trips(), data.zones())


def route_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute typical and upper-tail trip duration percentiles for each route."""
    return routes.duration_percentiles(DataFolder(spark, data_dir).trips())


def demand_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate demand and traffic speed by borough, weekday and hour."""
    return demand.demand_by_weekday_hour(DataFolder(spark, data_dir).trips())


def zone_net_flow_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare dropoffs with pickups per zone and hour to show cab surpluses and shortages."""
    return demand.net_flow_by_hour(DataFolder(spark, data_dir).trips())


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent trips per borough and day."""
    return demand.peak_concurrent_trips(DataFolder(spark, data_dir).trips())


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of each vendor's measures across normal and anomalous trips combined."""
    return sketches.measure_quantiles(DataFolder(spark, data_dir).trips_and_anomalies())


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct route counts for each pickup borough per day, per week and overall."""
    return sketches.distinct_routes(DataFolder(spark, data_dir).trips())

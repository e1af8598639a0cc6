"""Batch queries over the entire archived topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faremill.analytics import drift, routes, topic_health
from faremill.operators.trips import decode_messages, flag_trips, extract_normal_trips
from faremill.plans.recovery import recover_messages
from faremill.plans.repartitioning import partition_by_trip, compute_trip_sequences
from faremill.schemas import CORE_SCHEMA
from faremill.sources.data_folder import DataFolder
from faremill.sources.scratch import scratch_path
from faremill.sources.topics import FolderTopic


def decode_trip_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every message into typed columns, without cleaning."""
    return decode_messages(DataFolder(spark, data_dir).messages())


def message_funnel_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unparseable, incomplete, anomalous and normal messages per day."""
    return topic_health.funnel_by_day(DataFolder(spark, data_dir).messages())


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report producers' deviations from the message schema, with frequency and first occurrence."""
    return topic_health.schema_drift(DataFolder(spark, data_dir).messages())


def lost_offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of missing offsets, which the stream silently skips."""
    topic = FolderTopic(DataFolder(spark, data_dir).path("trip_messages"))
    return topic_health.lost_offset_ranges(topic.read(spark))


def arrival_delay_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-vendor latency from dropoff to arrival in the topic for stored trips."""
    return topic_health.arrival_delay_by_vendor(DataFolder(spark, data_dir).trips())


def approx_busiest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter routes among the topic's normal trips."""
    messages = DataFolder(spark, data_dir).messages()
    return routes.busiest_routes(extract_normal_trips(messages, schema=CORE_SCHEMA))


def measure_drift_by_vendor_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift between each vendor's daily incoming trips and stored history."""
    data = DataFolder(spark, data_dir)
    incoming_df = flag_trips(data.messages(), schema=CORE_SCHEMA)
    return drift.measure_drift(data.trips_and_anomalies(), incoming_df)


def partition_topic_by_trip(
    spark: SparkSession, data_dir: str, partitions: int = 8
) -> DataFrame:
    """Write a repartitioned copy of the topic, with each trip's messages in the same partition."""
    messages = DataFolder(spark, data_dir).messages()
    return compute_trip_sequences(
        partition_by_trip(messages, scratch_path(spark, "topic"), partitions)
    )


def recover_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish dead letters with recoverable formatting errors and return each one's outcome."""
    topic = FolderTopic(scratch_path(spark, "topic"))
    unrecovered_path = scratch_path(spark, "leftovers")
    return recover_messages(
        DataFolder(spark, data_dir).messages(), topic, unrecovered_path
    )

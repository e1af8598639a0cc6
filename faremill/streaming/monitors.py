"""Summary tables maintained by streaming aggregations over the topic.

Late messages are never dropped, so there is no watermark. The state stays small because it
has one row per borough or vendor and time window, not per trip. Read a table with
``SnapshotTable(spark, workspace.path(name)).read()``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, lag, lit, when
from pyspark.sql.types import StructType

from faremill.analytics.revenue import revenue_per_borough
from faremill.functions.times import add_hours, hour_start, seconds_between
from faremill.operators.trips import flag_trips, extract_normal_trips, with_trip_fields
from faremill.operators.zones import with_pickup_borough, with_zone_names
from faremill.schemas import CORE_SCHEMA, TRIP_SCHEMA
from faremill.sources.snapshots import SnapshotTable
from faremill.streaming.workspace import Workspace

RUNNING_REVENUE = "running_revenue"
HOURLY_TRIPS = "hourly_trips"
ANOMALY_RATES = "anomaly_rates"
FEED_SESSIONS = "feed_sessions"

STATE_PARTITIONS_KEY = "spark.faremill.summaryStatePartitions"


def track_revenue(messages: DataFrame, zones: DataFrame, workspace: Workspace) -> None:
    """Maintain the cumulative revenue per borough of all normal trips in ``running_revenue``."""
    trips = with_zone_names(
        extract_normal_trips(messages, schema=CORE_SCHEMA), zones, ends=["pu"]
    )
    _write_complete_mode(revenue_per_borough(trips), workspace, RUNNING_REVENUE)


def track_hourly_trips(
    messages: DataFrame, zones: DataFrame, workspace: Workspace, grace_hours: int = 2
) -> None:
    """Maintain trip counts and revenue per borough and pickup hour in ``hourly_trips``.

    A trip that arrives more than ``grace_hours`` after its window ends only increments
    ``late_count``, so the published figures are final after the grace period.
    """
    trips = extract_normal_trips(messages, schema=CORE_SCHEMA).filter(
        isnotnull("pickup_ts")
    )
    trips = with_pickup_borough(trips, zones)
    trips = trips.withColumn("window_start", hour_start(col("pickup_ts")))
    is_late = col("kafka_timestamp") > add_hours(
        col("window_start"), lit(1 + grace_hours)
    )
    keys = ("borough", "window_start")
    hourly_totals = trips.groupBy(*keys).agg(
        count_if(~is_late).alias("trip_count"),
        F.sum(when(is_late, 0.0).otherwise(col("total_amount"))).alias("revenue"),
        count_if(is_late).alias("late_count"),
    )
    _write_update_mode(hourly_totals, keys, workspace, HOURLY_TRIPS)


def track_anomaly_rates(
    messages: DataFrame,
    workspace: Workspace,
    window_hours: int = 6,
    min_messages: int = 10,
    alert_threshold: float = 0.2,
) -> None:
    """Maintain anomaly counts per vendor and sliding arrival-time window in ``anomaly_rates``.

    Windows slide by one hour. A window is flagged as an alert if it has at least ``min_messages``
    complete messages and its anomaly rate exceeds ``alert_threshold``, as during a meter fault.
    """
    window = F.window("kafka_timestamp", f"{window_hours} hours", "1 hour")
    message_count = count("*")
    anomaly_count = count_if("is_anomaly")
    rates = flag_trips(messages, schema=CORE_SCHEMA).groupBy("vendor_id", window)
    rates = rates.agg(
        message_count.alias("message_count"),
        anomaly_count.alias("anomaly_count"),
        (
            (message_count >= min_messages)
            & (anomaly_count / message_count > alert_threshold)
        ).alias("is_alert"),
    )
    rates = rates.withColumn("window", col("window.start"))
    keys = ("vendor_id", "window_start")
    _write_update_mode(
        rates.withColumnRenamed("window", "window_start"),
        keys,
        workspace,
        ANOMALY_RATES,
    )


def track_feed_sessions(
    messages: DataFrame, workspace: Workspace, gap_minutes: int = 30
) -> None:
    """Sessionize each vendor's feed and maintain the result in ``feed_sessions``.

    A gap longer than ``gap_minutes`` ends a session. A session window would shuffle all of a
    vendor's messages to one task, so they are pre-aggregated into tumbling windows of the gap
    length, which cannot contain a session boundary. The windows are then merged into sessions,
    first within each day and then across days.
    """
    vendor_messages = with_trip_fields(messages, StructType([TRIP_SCHEMA["vendor_id"]]))
    window_counts = (
        vendor_messages.filter(isnotnull("vendor_id"))
        .groupBy("vendor_id", F.window("kafka_timestamp", f"{gap_minutes} minutes"))
        .agg(
            F.min("kafka_timestamp").alias("first_arrival"),
            F.max("kafka_timestamp").alias("last_arrival"),
            count("*").alias("message_count"),
        )
    )

    def sessionize(df: DataFrame) -> DataFrame:
        daily_sessions = _merge_sessions(
            df, gap_minutes, within=col("first_arrival").cast("date")
        )
        sessions = _merge_sessions(daily_sessions, gap_minutes, within=lit(0))
        return sessions.withColumnRenamed("first_arrival", "session_start")

    _write_complete_mode(window_counts, workspace, FEED_SESSIONS, sessionize)


def _merge_sessions(
    intervals: DataFrame, gap_minutes: int, within: Column
) -> DataFrame:
    """Merge intervals at most ``gap_minutes`` apart, partitioned by vendor and ``within``."""
    arrival_window = Window.partitionBy("vendor_id", "period").orderBy("first_arrival")
    gap_seconds = seconds_between(
        lag("last_arrival").over(arrival_window), col("first_arrival")
    )
    return (
        intervals.withColumn("period", within)
        .withColumn("breaks", gap_seconds > gap_minutes * 60)
        .withColumn("session", count_if("breaks").over(arrival_window))
        .groupBy("vendor_id", "period", "session")
        .agg(
            F.min("first_arrival").alias("first_arrival"),
            F.max("last_arrival").alias("last_arrival"),
            F.sum("message_count").alias("message_count"),
        )
        .drop("period", "session")
    )


def _state_partition_conf(summary_df: DataFrame) -> dict[str, str]:
    """Return the shuffle partition config for a summary's state store.

    Only partial aggregates are shuffled, so more partitions would just write small files in
    every batch.
    """
    return {
        "spark.sql.shuffle.partitions": summary_df.sparkSession.conf.get(
            STATE_PARTITIONS_KEY, "4"
        )
    }


def _write_complete_mode(
    summary_df: DataFrame,
    workspace: Workspace,
    table_name: str,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    table = SnapshotTable(summary_df.sparkSession, workspace.path(table_name))

    def overwrite_table(batch_df: DataFrame, batch_id: int) -> None:
        table.replace(transform(batch_df))

    workspace.for_each_batch(
        table_name,
        summary_df,
        overwrite_table,
        "complete",
        _state_partition_conf(summary_df),
    )


def _write_update_mode(
    summary_df: DataFrame, keys: Sequence[str], workspace: Workspace, table_name: str
) -> None:
    table = SnapshotTable(summary_df.sparkSession, workspace.path(table_name))

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(batch_df, keys)

    workspace.for_each_batch(
        table_name,
        summary_df,
        upsert_batch,
        "update",
        _state_partition_conf(summary_df),
    )

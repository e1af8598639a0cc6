"""Streaming jobs that process all available messages in the archived topic and then stop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faremill.operators.trips import flag_trips, filter_anomalous, extract_normal_trips
from faremill.operators.zones import with_zone_names
from faremill.sources.data_folder import DataFolder
from faremill.sources.scratch import scratch_path
from faremill.sources.snapshots import SnapshotTable
from faremill.streaming import backlog, monitors, oddities, refunds, resends, sorting
from faremill.streaming.batches import read_batches
from faremill.streaming.workspace import Workspace


def stream_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream complete trips that pass all rules to the clean sink, with derived columns."""
    messages, workspace = _prepare_stream(spark, data_dir)
    return _run_append_stream(extract_normal_trips(messages), workspace, sorting.CLEAN)


def stream_joined_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream normal trips to the joined sink, with pickup and dropoff borough and zone names."""
    messages, workspace = _prepare_stream(spark, data_dir)
    joined_df = with_zone_names(
        extract_normal_trips(messages), DataFolder(spark, data_dir).zones()
    )
    return _run_append_stream(joined_df, workspace, sorting.JOINED)


def stream_anomalous_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream complete trips that violate a rule to the anomalies sink."""
    messages, workspace = _prepare_stream(spark, data_dir)
    return _run_append_stream(
        filter_anomalous(flag_trips(messages)), workspace, sorting.ANOMALIES
    )


def stream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages dropped during cleaning, with the rejection reason."""
    messages, workspace = _prepare_stream(spark, data_dir)
    sorting.write_dead_letters(messages, workspace)
    return spark.read.parquet(workspace.path(sorting.DEAD_LETTERS)).drop("payload")


def stream_unusual_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return normal trips that are outliers relative to the stored trips, with their scores."""
    messages, workspace = _prepare_stream(spark, data_dir)
    oddities.write_unusual_trips(
        messages, DataFolder(spark, data_dir).trips(), workspace
    )
    return spark.read.parquet(workspace.path(oddities.UNUSUAL_TRIPS))


def stream_drop_resent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete trips, deduplicated across redeliveries."""
    messages, workspace = _prepare_stream(spark, data_dir)
    resends.deduplicate_trip_stream(messages, workspace)
    return read_batches(spark, workspace.path(resends.DISTINCT_TRIPS))


def stream_refund_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match refunds to the normal trips they reverse."""
    messages, workspace = _prepare_stream(spark, data_dir)
    refunds.match_refunds(messages, workspace)
    return read_batches(spark, workspace.path(refunds.REFUND_MATCHES))


def stream_running_borough_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the revenue report on each micro-batch and return the latest snapshot."""
    messages, workspace = _prepare_stream(spark, data_dir)
    monitors.track_revenue(messages, DataFolder(spark, data_dir).zones(), workspace)
    return SnapshotTable(spark, workspace.path(monitors.RUNNING_REVENUE)).read()


def stream_hourly_borough_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips and revenue per borough and pickup hour, tracking late data separately."""
    messages, workspace = _prepare_stream(spark, data_dir)
    monitors.track_hourly_trips(
        messages, DataFolder(spark, data_dir).zones(), workspace
    )
    return SnapshotTable(spark, workspace.path(monitors.HOURLY_TRIPS)).read()


def stream_anomaly_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vendor's anomaly rate over six-hour sliding windows, with alerts."""
    messages, workspace = _prepare_stream(spark, data_dir)
    monitors.track_anomaly_rates(messages, workspace)
    return SnapshotTable(spark, workspace.path(monitors.ANOMALY_RATES)).read()


def stream_vendor_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each vendor's feed; gaps between sessions indicate outages."""
    messages, workspace = _prepare_stream(spark, data_dir)
    monitors.track_feed_sessions(messages, workspace)
    return SnapshotTable(spark, workspace.path(monitors.FEED_SESSIONS)).read()


def stream_backlog_catch_up(
    spark: SparkSession, data_dir: str, batches: int = 4
) -> DataFrame:
    """Process the whole topic in equal offset ranges, restarting midway; return the batch log."""
    data = DataFolder(spark, data_dir)
    workspace = Workspace(scratch_path(spark, "stream"), trigger_seconds=None)
    (offset_span,) = (
        data.messages().agg(F.max("msg_offset") - F.min("msg_offset")).first()
    )
    offsets_per_batch = (offset_span or 0) // batches + 1
    for stop_after in (batches // 2, None):
        backlog.process_backlog(
            data.topic(), data.zones(), workspace, offsets_per_batch, stop_after
        )
    return backlog.read_backlog_log(spark, workspace)


def _prepare_stream(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Workspace]:
    workspace = Workspace(scratch_path(spark, "stream"), trigger_seconds=None)
    return DataFolder(spark, data_dir).topic().read_stream(spark), workspace


def _run_append_stream(rows: DataFrame, workspace: Workspace, name: str) -> DataFrame:
    workspace.append({name: rows})
    return rows.sparkSession.read.schema(rows.schema).parquet(workspace.path(name))

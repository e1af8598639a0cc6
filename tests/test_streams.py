"""Tests that streaming jobs match their reference SQL after stops, crashes and restarts."""

from __future__ import annotations

import threading
import time
from dataclasses import replace
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import raise_error

from faremill.queries.sql import expand_sql, load_sql
from faremill.queries.streams import stream_drop_resent_trips
from faremill.schemas import FIELD_NAMES
from faremill.sources.stores import read_trips
from faremill.streaming import backlog, refunds, resends, sorting
from faremill.streaming.batches import read_batches
from faremill.streaming.workspace import Workspace
from tests.compare import assert_matches_sql, sorted_rows, run_sql
from tests.reading import measure_bytes_read
from tests.restarts import delete_last_commit
from tests.tables import (
    NOON,
    make_message,
    refund_of,
    make_stored_row,
    make_trip,
    write_table,
)

_FIELDS = ", ".join(FIELD_NAMES)


@pytest.fixture
def interrupted(spark, odd, topic, workspace):
    """Run a job on the edge-case messages in three parts, simulating a crash after the second."""

    def run_with_crash(job, *output_names):
        messages = pq.read_table(odd.path("trip_messages"))
        Path(topic.path).mkdir()
        for part in range(3):
            pq.write_table(messages[part::3], Path(topic.path, f"{part}.parquet"))
            job(topic.read_stream(spark))
            for name in output_names if part == 1 else ():
                delete_last_commit(workspace, name)

    return run_with_crash


def write_delivery(topic, file_name, *messages):
    write_table(Path(topic.path, file_name), "trip_messages", list(messages))


def assert_trips_deduplicated(result_df, data_dir):
    distinct_sql = expand_sql(f"SELECT DISTINCT {_FIELDS} FROM $flagged_trips")
    assert_matches_sql(result_df.drop("msg_offset"), data_dir, distinct_sql)
    source_rows = run_sql(
        data_dir, expand_sql(f"SELECT msg_offset, {_FIELDS} FROM $flagged_trips")
    )
    assert set(sorted_rows(result_df)) <= set(sorted_rows(source_rows))


def test_routes_trips_to_three_outputs_across_restarts(
    spark, odd_dir, zones, workspace, interrupted
):
    interrupted(
        lambda messages_df: sorting.route_trips(messages_df, zones, workspace),
        *sorting.FOLDERS,
    )
    query_names = (
        "stream_clean_trips",
        "stream_joined_trips",
        "stream_anomalous_trips",
    )
    for output_name, query_name in zip(sorting.FOLDERS, query_names):
        assert_matches_sql(
            spark.read.parquet(workspace.path(output_name)),
            odd_dir,
            load_sql(query_name),
        )


def test_matches_refunds_across_restarts(spark, odd_dir, workspace, interrupted):
    interrupted(
        lambda messages_df: refunds.match_refunds(messages_df, workspace),
        refunds.REFUND_MATCHES,
    )
    matches_df = read_batches(spark, workspace.path(refunds.REFUND_MATCHES))
    assert_matches_sql(matches_df, odd_dir, load_sql("stream_refund_matches"))


def test_refund_window_is_exactly_24_hours_even_at_max_date(spark, topic, workspace):
    arrival_ts = datetime(9999, 12, 31)
    day = timedelta(days=1)
    microsecond = timedelta(microseconds=1)
    charges = make_message(1, make_trip(), arrival_ts - day), make_message(
        2, make_trip(), arrival_ts - day - microsecond
    )
    write_delivery(
        topic, "a", *charges, make_message(3, refund_of(make_trip()), arrival_ts)
    )
    refunds.match_refunds(topic.read_stream(spark), workspace)
    matches_df = read_batches(spark, workspace.path(refunds.REFUND_MATCHES))
    assert sorted_rows(matches_df) == [(3, 1, 15.75, 86400)]


def test_late_refund_avoids_full_scan_of_stored_charges(spark, topic, workspace):
    def publish_and_match(file_name, *messages):
        write_delivery(topic, file_name, *messages)
        refunds.match_refunds(topic.read_stream(spark), workspace)

    earlier_pickup = NOON - timedelta(hours=3)
    publish_and_match(
        "a",
        *(
            make_message(n, make_trip(earlier_pickup, trip_distance=n / 1000))
            for n in range(2, 90_000)
        ),
    )
    publish_and_match("b", make_message(1, make_trip()))
    stored_bytes = sum(
        path.stat().st_size
        for path in Path(workspace.base).glob("charges/*/*/*.parquet")
    )
    assert (
        measure_bytes_read(
            spark,
            lambda: publish_and_match("c", make_message(0, refund_of(make_trip()))),
        )
        < stored_bytes / 2
    )
    matches_df = read_batches(spark, workspace.path(refunds.REFUND_MATCHES))
    assert sorted_rows(matches_df) == [(0, 1, 15.75, 0)]


def test_backlog_is_logged_and_stored_exactly_once_after_crash(
    spark, zones, topic, workspace
):
    payloads = {
        5: make_trip(),
        14: None,
        15: make_trip(minutes=0),
        95: make_trip(),
        96: make_trip(),
    }
    write_delivery(
        topic,
        "a",
        *(make_message(*offset_and_payload) for offset_and_payload in payloads.items()),
    )
    expected_batches = [
        (1, 5, 14, 2, 1, 0, 1, 82),
        (2, 15, 15, 1, 0, 1, 0, 81),
        (3, 95, 96, 2, 2, 0, 0, 0),
    ]
    for max_batches in (1, None):
        backlog.process_backlog(topic, zones, workspace, 10, max_batches)
        assert (
            sorted_rows(backlog.read_backlog_log(spark, workspace))
            == expected_batches[:max_batches]
        )
        delete_last_commit(workspace, backlog.BACKLOG_LOG)
    counts_df = sorting.read_routed_trips(spark, workspace).groupBy("folder").count()
    assert sorted_rows(counts_df) == [("anomalies", 1), ("clean", 3), ("joined", 3)]


def test_deduplicates_trips_across_restarts(spark, odd_dir, workspace, interrupted):
    output_name = resends.DISTINCT_TRIPS
    interrupted(
        lambda messages_df: resends.deduplicate_trip_stream(messages_df, workspace),
        output_name,
    )
    assert_trips_deduplicated(read_batches(spark, workspace.path(output_name)), odd_dir)
    assert "RocksDB" in Path(workspace.checkpoint(output_name), "offsets/0").read_text()


def test_backlog_is_processed_in_multiple_micro_batches(spark, topic, workspace):
    for part in range(3):
        write_delivery(
            topic,
            str(part),
            make_message(part, make_trip()),
            make_message(9 + part, make_trip(extra=part)),
        )
    rate_limited_topic = replace(topic, options={"maxBytesPerTrigger": "1"})
    resends.deduplicate_trip_stream(rate_limited_topic.read_stream(spark), workspace)
    by_batch = spark.read.parquet(workspace.path(resends.DISTINCT_TRIPS)).groupBy(
        "batch_id"
    )
    assert sorted_rows(by_batch.count()) == [(0, 2), (1, 1), (2, 1)]


def test_deduplicates_trips_within_a_batch(spark, data_dir):
    assert_trips_deduplicated(stream_drop_resent_trips(spark, data_dir), data_dir)


def test_idle_restarts_and_uncommitted_batches_add_no_rows(
    spark, zones, topic, workspace
):
    write_delivery(
        topic,
        "a",
        make_message(1, make_trip()),
        make_message(5, make_trip(minutes=0)),
        make_message(9, None),
    )
    for _ in range(2):
        sorting.route_trips(topic.read_stream(spark), zones, workspace, by_date=True)
    partition_dir = Path(workspace.path(sorting.JOINED), f"arrival_date={NOON.date()}")
    assert partition_dir.exists()
    write_table(
        partition_dir / "part-unfinished.parquet", "stored_trips", [make_stored_row(2)]
    )
    assert sorted_rows(
        sorting.control_totals(sorting.read_routed_trips(spark, workspace))
    ) == [
        ("anomalies", NOON.date(), 1, 15.75, 1, 0),
        ("clean", NOON.date(), 1, 15.75, 1, 0),
        ("joined", NOON.date(), 1, 15.75, 1, 1),
    ]


def test_one_failed_output_stops_all_queries(spark, topic, tmp_path, caplog):
    write_delivery(topic, "a", make_message(1, make_trip()))
    messages_df = topic.read_stream(spark)
    failing_df = messages_df.withColumn("note", raise_error("disk full").cast("string"))
    with pytest.raises(StreamingQueryException, match="disk full"):
        Workspace(str(tmp_path / "out")).append(
            {"sound": messages_df, "faulty": failing_df}
        )
    assert "the faulty output failed" in caplog.text
    assert spark.streams.active == []


def test_running_job_consumes_newly_published_messages(spark, odd, topic, tmp_path):
    workspace = Workspace(str(tmp_path / "out"), trigger_seconds=0.5)
    job_thread = threading.Thread(
        target=workspace.append, args=({"all": topic.read_stream(spark)},)
    )
    job_thread.start()
    try:
        topic.publish(odd.messages().select("payload"))
        expected_count = odd.messages().count()
        deadline = time.monotonic() + 60
        while (
            not spark.streams.active
            or read_trips(spark, workspace.path("all")).isEmpty()
        ):
            assert time.monotonic() < deadline
    finally:
        for query in spark.streams.active:
            query.stop()
        job_thread.join(60)
    assert not job_thread.is_alive()
    assert read_trips(spark, workspace.path("all")).count() == expected_count

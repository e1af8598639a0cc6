"""Tests for the backfill, compaction and restatement jobs."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col

from faremill.plans import compaction
from faremill.plans.backfill import backfill_trips
from faremill.plans.compaction import CompactionError, compact_trips, compaction_totals
from faremill.plans.restatement import (
    dedupe_trips,
    reclassify,
    refresh_zone_names,
    upsert_trips,
)
from faremill.queries.maintenance import NEW_LIMITS
from faremill.queries.sql import expand_sql
from faremill.schemas import FIELD_NAMES, TRIP_KEY, ZONE_NAME_COLUMNS
from faremill.sources.stores import read_trips
from tests.compare import assert_matches_sql, assert_same_rows, sorted_rows, run_sql
from tests.tables import NOON, make_message, make_stored_row, make_trip


def test_backfill_overwrites_only_requested_date_partitions(spark, odd, target):
    def get_file_mtimes():
        return {
            path: path.stat().st_mtime_ns for path in Path(target).rglob("*.parquet")
        }.items()

    backfill_trips(odd.messages(), odd.zones(), target)
    mtimes_before = get_file_mtimes()
    backfill_trips(
        odd.messages(), odd.zones(), target, (date(2023, 3, 5), date(2023, 3, 6))
    )
    changed_partitions = {
        path.parent.name for path, _ in mtimes_before ^ get_file_mtimes()
    }
    assert changed_partitions == {"pickup_date=2023-03-05", "pickup_date=2023-03-06"}
    assert_same_rows(
        read_trips(spark, target), run_sql(odd.root, expand_sql("FROM $joined_trips"))
    )


def test_backfill_date_filter_matches_all_date_formats(spark, tables, target):
    payloads = [
        make_trip(pickup_datetime="2/3/2023 7:05", dropoff_datetime=""),
        make_trip(pickup_datetime="02/03/2023 07:05", dropoff_datetime=""),
        json.dumps(make_trip(datetime(2023, 2, 3))).replace("/", "\\/").encode(),
        make_trip(datetime(2022, 12, 31)),
        make_trip(datetime(2022, 12, 30, 23, 55)),
    ]
    data = tables(
        trip_messages=[
            make_message(*offset_and_payload)
            for offset_and_payload in enumerate(payloads)
        ]
    )
    backfill_trips(
        data.messages(), data.zones(), target, (date(2022, 12, 31), date(2023, 2, 3))
    )
    assert sorted_rows(read_trips(spark, target).select("msg_offset")) == [
        (0,),
        (1,),
        (2,),
        (3,),
    ]


def test_repeated_compaction_preserves_rows(spark, odd, tmp_path):
    first_path = str(tmp_path / "once")
    second_path = str(tmp_path / "twice")
    compact_trips(spark, odd.path("stored_trips"), first_path)
    compact_trips(spark, first_path, second_path)
    compacted_df = spark.read.parquet(second_path).drop("arrival_date")
    assert_matches_sql(compacted_df, odd.root, "FROM stored_trips")


def test_compaction_splits_large_partition_into_multiple_files(spark, tables, target):
    rows = [make_stored_row(1)] * 900 + [
        make_stored_row(2, NOON + timedelta(days=1))
    ] * 100
    source = tables(stored_trips=rows).path("stored_trips")
    compact_trips(spark, source, target, file_bytes=Path(source).stat().st_size // 3)
    totals = compaction_totals(spark, target).orderBy("arrival_date").collect()
    assert [(day.row_count, day.file_count) for day in totals] == [(900, 3), (100, 1)]


def test_compaction_writes_one_file_per_task_without_sorting(
    spark, tables, target, monkeypatch
):
    original_write = DataFrameWriter.parquet
    writer_limits = []

    def spy_write(writer, path, **options):
        if Path(path).parent == Path(target).parent:
            writer_limits.append(
                int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
            )
        original_write(writer, path, **options)

    rows = [
        make_stored_row(day, NOON + timedelta(days=day)) for day in range(1, 41)
    ] + [make_stored_row(0)] * 400
    rows += [make_stored_row(41) | {"kafka_timestamp": None}] * 400
    source = tables(stored_trips=rows).path("stored_trips")
    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    compact_trips(spark, source, target, file_bytes=Path(source).stat().st_size // 3)
    task_ids = [
        int(path.name.split("-")[1]) for path in Path(target).rglob("part-*.parquet")
    ]
    assert sorted(task_ids) == list(range(40 + 2 + 2))
    # Spark falls back to sorting once a task reaches the concurrent file writer limit.
    assert min(writer_limits) > 1


def test_compaction_is_not_committed_on_row_count_mismatch(
    spark, odd, target, monkeypatch
):
    original_verify = compaction.verify_row_counts

    def verify_with_missing_row(written_df, days):
        original_verify(written_df.filter(col("msg_offset") != 0), days)

    monkeypatch.setattr(compaction, "verify_row_counts", verify_with_missing_row)
    with pytest.raises(CompactionError):
        compact_trips(spark, odd.path("stored_trips"), target)
    assert not Path(target).exists()


def test_dedupe_keeps_earliest_full_row_and_is_idempotent(spark, odd, tmp_path, target):
    dedupe_trips(odd.trips(), target)
    fields = ", ".join(FIELD_NAMES)
    earliest_rows_sql = (
        f"SELECT DISTINCT ON ({fields}) * FROM stored_trips ORDER BY msg_offset"
    )
    assert_matches_sql(spark.read.parquet(target), odd.root, earliest_rows_sql)
    rerun_df = dedupe_trips(read_trips(spark, target), str(tmp_path / "again"))
    assert rerun_df.filter("row_count > 1").isEmpty()


def test_dedupe_keeps_distinct_trips_on_hash_collision(spark, tables, target):
    # Spark's hash function skips nulls, so these two rows collide.
    rows = [
        make_stored_row(1, extra=None, mta_tax=0.5),
        make_stored_row(2, extra=0.5, mta_tax=None),
    ]
    assert dedupe_trips(tables(stored_trips=rows).trips(), target).count() == 2


def test_upsert_keeps_latest_full_row_and_is_idempotent(spark, odd, tmp_path, target):
    latest_rows_sql = expand_sql(f"""
        SELECT DISTINCT ON ({", ".join(TRIP_KEY)}) * EXCLUDE (is_new)
        FROM (FROM stored_trips UNION ALL BY NAME SELECT *, true AS is_new FROM $joined_trips)
        ORDER BY is_new NULLS LAST, msg_offset DESC
        """)
    upsert_trips(odd.trips(), odd.messages(), odd.zones(), target)
    assert_matches_sql(spark.read.parquet(target), odd.root, latest_rows_sql)
    rerun_path = str(tmp_path / "again")
    upsert_trips(read_trips(spark, target), odd.messages(), odd.zones(), rerun_path)
    assert_matches_sql(spark.read.parquet(rerun_path), odd.root, latest_rows_sql)


def test_zone_refresh_updates_only_names_and_is_idempotent(
    spark, odd, tmp_path, target
):
    assert not refresh_zone_names(odd.trips(), odd.zones(), target).isEmpty()
    restated_df = spark.read.parquet(target)
    assert_same_rows(
        restated_df.drop(*ZONE_NAME_COLUMNS), odd.trips().drop(*ZONE_NAME_COLUMNS)
    )
    assert refresh_zone_names(
        restated_df, odd.zones(), str(tmp_path / "again")
    ).isEmpty()


def test_reclassify_moves_all_duplicates_and_adds_zone_names_to_cleared_trips(
    spark, tables, tmp_path
):
    normal = make_stored_row(1)
    high_fare = make_stored_row(2, fare_amount=300.0)
    many_passengers = make_stored_row(3, passenger_count=8)
    zero_fare = make_stored_row(4, fare_amount=0.0)
    before = tables(
        stored_trips=[normal, high_fare, high_fare],
        stored_anomalies=[many_passengers, many_passengers, zero_fare],
    )
    after = tables(
        stored_trips=[normal, many_passengers, many_passengers],
        stored_anomalies=[high_fare, high_fare, zero_fare],
    )
    trips_path = str(tmp_path / "trips")
    anomalies_path = str(tmp_path / "anomalies")
    reclassify(
        before.trips(),
        before.anomalies(),
        before.zones(),
        NEW_LIMITS,
        trips_path,
        anomalies_path,
    )
    assert_same_rows(spark.read.parquet(trips_path), after.trips())
    assert_same_rows(spark.read.parquet(anomalies_path), after.anomalies())

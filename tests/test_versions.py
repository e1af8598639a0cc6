"""Tests for trip version history with unique, duplicate and edge-case keys. Trips are synthetic."""

from __future__ import annotations

from unittest.mock import patch

from faremill.plans import versions
from faremill.queries.maintenance import trip_version_history
from faremill.queries.sql import load_sql
from tests.compare import assert_matches_sql, sorted_rows
from tests.tables import NAN, make_message, make_stored_row, make_trip


def test_only_trips_with_multiple_records_are_sorted(spark, tables):
    trips = [make_stored_row(n, trip_distance=n + 1.0) for n in range(200)]
    messages = [
        make_message(500 + n, make_trip(trip_distance=n + 198.0, extra=1.0))
        for n in range(100)
    ]
    input_dir = tables(stored_trips=trips * 2, trip_messages=messages).root
    with patch.object(
        versions, "with_running_totals", wraps=versions.with_running_totals
    ) as running_totals_spy:
        history_df = trip_version_history(spark, input_dir)
    assert running_totals_spy.call_args.args[0].count() == 6
    assert_matches_sql(history_df, input_dir, load_sql("trip_version_history"))


def test_hot_key_history_is_correct_across_tasks(spark, tables, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    hot_key_messages = [
        make_message(n, make_trip(tip_amount=float(n // 7 % 3))) for n in range(2000)
    ]
    other_messages = [
        make_message(2000 + n, make_trip(trip_distance=n + 3.0)) for n in range(100)
    ]
    input_dir = tables(
        stored_anomalies=[make_stored_row(9000)],
        trip_messages=hot_key_messages + other_messages,
    ).root
    history_df = trip_version_history(spark, input_dir)
    assert_matches_sql(history_df, input_dir, load_sql("trip_version_history"))


def test_hot_key_numbering_uses_all_shuffle_partitions(spark, tables):
    input_dir = tables(
        trip_messages=[make_message(n, make_trip()) for n in range(2000)]
    ).root
    with patch.object(
        versions, "_with_neighbour", wraps=versions._with_neighbour
    ) as neighbour_spy:
        trip_version_history(spark, input_dir)
    assert len(neighbour_spy.call_args_list[0].args[0].inputFiles()) == 8


def test_edge_case_trip_keys_are_grouped_by_value(spark, tables):
    keys = [
        *({"trip_distance": distance} for distance in (0.0, -0.0, NAN, -NAN)),
        # Hashing skips nulls, so these two trip keys collide.
        {"pu_location_id": None, "do_location_id": 7},
        {"pu_location_id": 7, "do_location_id": None},
        {"pickup_datetime": ""},
        # Records with a null key column are numbered as one group, but never match an adjacent record.
        {"vendor_id": None},
        {"vendor_id": None},
    ]
    input_dir = tables(
        stored_trips=[make_stored_row(n, **key) for n, key in enumerate(keys)] * 2
    ).root
    history_df = trip_version_history(spark, input_dir).select(
        "msg_offset", "version_no", "record_count"
    )
    expected = [
        (0, 1, 2),
        (2, 1, 2),
        (4, 1, 1),
        (5, 1, 1),
        (6, 1, 1),
        (7, 1, 2),
        (8, 2, 1),
    ]
    assert sorted_rows(history_df) == expected

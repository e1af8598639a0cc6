"""Tests for trip decoding, cleaning, flagging, labelling and enrichment.

Malformed payloads are synthetic.
"""

from __future__ import annotations

import json
from datetime import datetime

import pytest
from pyspark.sql.functions import struct

from faremill.functions.rules import AnomalyLimits, label_checks, labels, rule_checks
from faremill.operators.trips import (
    dead_letters,
    decode_messages,
    flag_trips,
    filter_anomalous,
    filter_normal,
)
from faremill.operators.zones import with_zone_names
from faremill.schemas import FIELD_NAMES, REQUIRED_FIELDS, ZONE_NAME_COLUMNS
from faremill.sources.zones import read_zone_csv
from tests.compare import assert_same_rows, sorted_rows
from tests.tables import INF, NAN, make_message, make_stored_row, make_trip, write_text


@pytest.fixture
def as_messages(tables):
    def write_messages(payloads):
        return tables(
            trip_messages=[make_message(*pair) for pair in enumerate(payloads)]
        )

    return lambda payloads: write_messages(payloads).messages()


def collect_in_offset_order(df, column):
    return [row[0] for row in df.orderBy("msg_offset").select(column).collect()]


def test_type_mismatch_nulls_only_the_affected_field(as_messages):
    invalid_fields = [
        ("vendor_id", value) for value in ("1", "", 1.0, 2**31, True, [1], {"extra": 9})
    ]
    invalid_fields += [
        ("fare_amount", value) for value in ("10.0", "", "nan", False, [], {}, None)
    ]
    decoded_df = decode_messages(
        as_messages([make_trip(**{name: value}) for name, value in invalid_fields])
    )
    actual = [
        row.asDict()
        for row in collect_in_offset_order(decoded_df, struct(*FIELD_NAMES))
    ]
    assert actual == [make_trip(**{name: None}) for name, _ in invalid_fields]


def test_payload_truncated_at_any_byte_is_malformed(as_messages):
    payload = json.dumps(make_trip(rate_code_id="1")).encode()
    messages_df = as_messages([payload[:length] for length in range(1, len(payload))])
    assert sorted_rows(
        decode_messages(messages_df).select(*FIELD_NAMES).distinct()
    ) == [(None,) * 18]
    reason_counts_df = dead_letters(messages_df).groupBy("reason").count()
    assert sorted_rows(reason_counts_df) == [("unreadable", len(payload) - 1)]


def test_cleaning_drops_only_messages_missing_a_required_field(as_messages):
    messages_df = as_messages(
        [make_trip(**{name: None}) for name in FIELD_NAMES]
        + [make_trip(fare_amount=NAN)]
    )
    required_names = [field.name for field in REQUIRED_FIELDS]
    assert collect_in_offset_order(dead_letters(messages_df), "bad_fields") == [
        *required_names,
        "fare_amount",
    ]
    assert flag_trips(messages_df).count() == 9


def test_anomaly_flag_at_boundary_values(as_messages):
    normal = [
        make_trip(fare_amount=500, trip_distance=100, passenger_count=6, minutes=180),
        make_trip(
            fare_amount=0.01,
            trip_distance=0.01,
            tip_amount=0,
            total_amount=0,
            minutes=1,
        ),
        make_trip(tip_amount=None),
        make_trip(tip_amount=NAN),
        make_trip(pickup_datetime="yesterday"),
    ]
    anomalous = [
        *(make_trip(fare_amount=value) for value in (500.01, 0, INF)),
        *(make_trip(trip_distance=value) for value in (100.01, 0)),
        *(make_trip(passenger_count=value) for value in (7, 0)),
        *(make_trip(minutes=value) for value in (181, 0, -1)),
        make_trip(tip_amount=-0.01),
        make_trip(total_amount=-0.01),
        make_trip(pickup_datetime="yesterday", fare_amount=600),
    ]
    flags = collect_in_offset_order(
        flag_trips(as_messages(normal + anomalous)), "is_anomaly"
    )
    assert flags == [False] * len(normal) + [True] * len(anomalous)


def test_anomaly_limits_are_configurable(as_messages):
    messages_df = as_messages(
        [make_trip(fare_amount=300), make_trip(passenger_count=7)]
    )
    flagged_df = flag_trips(messages_df, AnomalyLimits(max_fare=250, max_passengers=8))
    assert collect_in_offset_order(flagged_df, "is_anomaly") == [True, False]


def test_derives_trip_duration_and_tip_percentage(as_messages):
    dst_transition_trip = make_trip(pickup=datetime(2023, 3, 12, 1, 50), minutes=80)
    payloads = [
        dst_transition_trip,
        make_trip(minutes=-5, fare_amount=0),
        make_trip(tip_amount=None),
    ]
    derived = collect_in_offset_order(
        flag_trips(as_messages(payloads)), struct("trip_duration_min", "tip_pct")
    )
    assert derived == [(80, 20), (-5, 0), (10, None)]


def test_every_message_is_normal_anomalous_or_a_dead_letter(odd):
    messages_df = odd.messages()
    flagged_df = flag_trips(messages_df)
    output_dfs = (
        filter_normal(flagged_df),
        filter_anomalous(flagged_df),
        dead_letters(messages_df),
    )
    normal_df, anomalous_df, dead_letters_df = (
        df.select("msg_offset") for df in output_dfs
    )
    assert_same_rows(
        normal_df.union(anomalous_df).union(dead_letters_df),
        messages_df.select("msg_offset"),
    )


def test_report_and_stream_labels_differ_only_for_non_positive_durations(tables):
    cases = [
        {"fare_amount": 0.0, "trip_distance": 0.0},
        {"minutes": 0.5},
        {"fare_amount": NAN, "trip_duration_min": NAN},
        {"minutes": 0},
        {"minutes": -3},
    ]
    dataset = tables(
        stored_anomalies=[
            make_stored_row(n, **overrides) for n, overrides in enumerate(cases)
        ]
    )
    common_labels = [
        ["fare_zero_or_negative", "distance_zero_or_negative"],
        ["duration_too_short"],
        ["unknown_anomaly"],
    ]
    assert (
        collect_in_offset_order(dataset.anomalies(), labels(label_checks()))
        == common_labels + [common_labels[2]] * 2
    )
    assert (
        collect_in_offset_order(dataset.anomalies(), labels(rule_checks()))
        == common_labels + [common_labels[1]] * 2
    )


def test_zone_join_adds_pickup_and_dropoff_names_and_keeps_unmatched_trips(
    as_messages, zones
):
    routes = [(1, 3), (2, 2), (999, 5)]
    trips_df = flag_trips(
        as_messages(
            [
                make_trip(pu_location_id=pu_id, do_location_id=do_id)
                for pu_id, do_id in routes
            ]
        )
    )
    assert collect_in_offset_order(
        with_zone_names(trips_df, zones), struct(*ZONE_NAME_COLUMNS)
    ) == [
        ("North", "Mill", "Île Sud ", 'Quay, "Old" Side'),
        ("North", "Mill", "North", "Mill"),
        (None, None, "N/A", None),
    ]


def test_read_zone_csv_preserves_text_verbatim(spark, tmp_path):
    lines = [
        '"LocationID","Borough","Zone","service_zone"\r',
        '1," Île ","Quay, ""Old"" Side","Back\\slash"\r',
        '2,"N/A","",\r',
    ]
    assert sorted_rows(
        read_zone_csv(spark, write_text(tmp_path / "zones.csv", lines))
    ) == [
        (1, " Île ", 'Quay, "Old" Side', "Back\\slash"),
        (2, "N/A", None, None),
    ]


def test_read_zone_csv_rejects_mismatched_header(spark, tmp_path):
    path = write_text(
        tmp_path / "zones.csv", ["LocationID,Zone,Borough,service_zone", "1,a,b,c"]
    )
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_zone_csv(spark, path).collect()


def test_only_documented_infinity_literals_parse_as_numbers(as_messages):
    tips = ["Infinity", -INF, "+INF", "-INF", "+Infinity"]
    payloads = [
        make_trip(tip_amount=tip, store_and_fwd_flag='"extra": "-INF"') for tip in tips
    ]
    payloads.append(json.dumps(payloads[2]).replace('"+INF"', "+INF").encode())
    decoded_rows = (
        decode_messages(as_messages(payloads)).orderBy("msg_offset").collect()
    )
    assert [row.tip_amount for row in decoded_rows] == [
        INF,
        -INF,
        None,
        None,
        None,
        None,
    ]
    assert {row.store_and_fwd_flag for row in decoded_rows} == {'"extra": "-INF"'}

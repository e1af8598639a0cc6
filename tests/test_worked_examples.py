"""Report tests for ties, boundary values and nulls, using synthetic rows and hand-computed results."""

from __future__ import annotations

from datetime import timedelta

import pytest

from faremill.queries.catalog import get_named_queries
from tests.compare import sorted_rows
from tests.tables import (
    INF,
    NAN,
    NOON,
    make_message,
    refund_of,
    make_stored_row,
    make_trip,
)

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
TODAY = NOON.date()
SOUTH, QUAY = "Île Sud ", 'Quay, "Old" Side'


@pytest.fixture
def result_of(spark, tables):
    def run_query(query_name, **rows_by_table):
        result_rows = sorted_rows(
            get_named_queries()[query_name](spark, tables(**rows_by_table).root)
        )
        assert len(result_rows) == len(set(result_rows))
        return set(result_rows)

    return run_query


def test_label_overlap(result_of):
    three_label_row = make_stored_row(
        1, passenger_count=0, tip_amount=-1.0, total_amount=-1.0
    )
    rows = [
        three_label_row,
        three_label_row,
        make_stored_row(2, minutes=0, tip_amount=-1.0),
        make_stored_row(3, minutes=0),
    ]
    assert result_of("anomaly_label_overlap", stored_anomalies=rows) == {
        ("negative_tip", "negative_total", 2, 3, 2, 2 / 3),
        ("negative_tip", "no_passengers", 2, 3, 2, 2 / 3),
        ("negative_total", "no_passengers", 2, 2, 2, 1),
    }


def test_limit_sensitivity(result_of):
    trips = [
        make_stored_row(1, fare_amount=250.0),
        make_stored_row(2, fare_amount=500.0),
        make_stored_row(3, fare_amount=NAN),
    ]
    anomalies = [
        make_stored_row(4, fare_amount=750.0),
        make_stored_row(5, fare_amount=751.0, passenger_count=0),
    ]
    actual = result_of(
        "anomaly_limit_sensitivity", stored_trips=trips, stored_anomalies=anomalies
    )
    assert {row[1:] for row in actual if row[0] == "fare_too_high"} == {
        (250, 3, 2, 31.5),
        (375, 3, 2, 31.5),
        (500, 2, 1, 15.75),
        (750, 1, 0, 0),
        (1000, 0, 0, 0),
    }


def test_anomaly_rates(result_of):
    trips = [
        make_stored_row(1),
        make_stored_row(1),
        make_stored_row(2, kafka_timestamp=NOON + 12 * HOUR),
    ]
    anomalies = [make_stored_row(3), make_stored_row(4, vendor_id=2)]
    actual = result_of(
        "anomaly_rate_by_vendor_day", stored_trips=trips, stored_anomalies=anomalies
    )
    assert actual == {
        (1, TODAY, 2, 1, 1 / 3, 0.5),
        (2, TODAY, 0, 1, 1, 0.5),
        (1, TODAY + DAY, 1, 0, 0, 0),
    }


def test_report_with_totals(result_of):
    rows = [
        make_stored_row(1, passenger_count=0, tip_amount=-1.0),
        *[make_stored_row(2, minutes=0)] * 2,
    ]
    rows.append(make_stored_row(3, minutes=0.5, pu_location_id=6))
    assert result_of("anomaly_report_with_totals", stored_anomalies=rows) == {
        (1, "detail", "North", "unknown_anomaly", 2),
        (2, "detail", "North", "negative_tip", 1),
        (3, "detail", "North", "no_passengers", 1),
        (4, "subtotal", "North", None, 4),
        (5, "detail", "Unknown", "duration_too_short", 1),
        (6, "subtotal", "Unknown", None, 1),
        (7, "grand_total", None, None, 4),
    }


def test_review_queue(result_of):
    rows = [make_stored_row(offset) for offset in range(1, 11)] * 2
    rows += [
        make_stored_row(20, total_amount=NAN, pu_location_id=5),
        make_stored_row(21, total_amount=-99.0),
    ]
    rows = [row | {"passenger_count": 0} for row in rows]
    assert result_of("anomaly_review_queue", stored_anomalies=rows) == {
        (TODAY, "negative_total", 1, 21, -99, "Mill"),
        (TODAY, "no_passengers", 1, 20, "NaN", None),
        (TODAY, "no_passengers", 2, 21, -99, "Mill"),
        *(
            (TODAY, "no_passengers", offset + 2, offset, 15.75, "Mill")
            for offset in range(1, 9)
        ),
    }


def test_busiest_routes(result_of):
    payloads = [make_trip()] * 1496 + [
        make_trip(pu_location_id=3, do_location_id=1)
    ] * 3
    payloads += [
        make_trip(do_location_id=9),
        *[make_trip(do_location_id=9, minutes=0)] * 50,
        None,
    ]
    messages = [make_message(*pair) for pair in enumerate(payloads)]
    actual = result_of("approx_busiest_routes", trip_messages=messages)
    assert actual == {(1, 3, 1496, 1500), (3, 1, 3, 1500)}


def test_arrival_delays(result_of):
    flag_by_delay = {
        -0.5: "N",
        0: "y",
        60: None,
        60.5: "Y",
        3600: "Y",
        86400: "N",
        86400.5: "N",
    }
    rows = [
        make_stored_row(
            1,
            minutes=0,
            kafka_timestamp=NOON + timedelta(0, delay),
            store_and_fwd_flag=flag,
        )
        for delay, flag in flag_by_delay.items()
    ]
    rows.append(make_stored_row(2, dropoff_ts=None))
    assert result_of("arrival_delay_by_vendor", stored_trips=rows) == {
        (1, False, "negative", 1, -0.5, -0.5),
        (1, False, "minute", 2, 30, 60),
        (1, True, "hour", 2, 1830.25, 3600),
        (1, False, "day", 1, 86400, 86400),
        (1, False, "longer", 1, 86400.5, 86400.5),
    }


def test_flow_matrix(result_of):
    rows = [
        make_stored_row(1),
        make_stored_row(1),
        make_stored_row(2, trip_distance=4.0, trip_duration_min=None),
    ]
    rows += [
        make_stored_row(3, do_borough="", trip_duration_min=None),
        make_stored_row(4, pu_borough=None),
    ]
    assert result_of("borough_flow_matrix", stored_trips=rows) == {
        ("North", SOUTH, 3, 47.25, 3, 10, 0.75),
        ("North", "Unknown", 1, 15.75, 2.5, None, 0.25),
        ("Unknown", SOUTH, 1, 15.75, 2.5, 10, 1),
    }


def test_daily_trend(result_of):
    total_by_day = {0: 14.0, 6: 7.0, 7: 0.0, 14: 21.0}
    rows = [
        make_stored_row(day, NOON + day * DAY, total_amount=total)
        for day, total in total_by_day.items()
    ]
    assert result_of(
        "daily_revenue_trend", stored_trips=[*rows, make_stored_row(9, pickup_ts=None)]
    ) == {
        ("North", TODAY, 1, 14, 2, None),
        ("North", TODAY + 6 * DAY, 1, 7, 3, None),
        ("North", TODAY + 7 * DAY, 1, 0, 1, 0),
        ("North", TODAY + 14 * DAY, 1, 21, 3, None),
    }


def test_demand_profile(result_of):
    rows = [
        make_stored_row(1),
        make_stored_row(
            2, NOON + 7 * DAY, minutes=20, passenger_count=3, fare_amount=40.0
        ),
    ]
    rows += [
        make_stored_row(3, trip_duration_min=INF),
        make_stored_row(4, NOON - 13 * HOUR, 0, pu_borough=""),
    ]
    assert result_of("demand_by_weekday_hour", stored_trips=rows) == {
        ("North", 1, 12, 3, 5, 20, 10),
        ("Unknown", 7, 23, 1, 1, 10, None),
    }


def test_lost_offsets(result_of):
    arrival_ts_by_offset = {3: NOON, 4: NOON + HOUR, 6: NOON, 2**40: NOON + DAY}
    messages = [
        make_message(offset, None, arrival_ts)
        for offset, arrival_ts in arrival_ts_by_offset.items()
    ]
    assert result_of("lost_offset_ranges", trip_messages=messages) == {
        (5, 5, 1, NOON + HOUR, NOON),
        (7, 2**40 - 1, 2**40 - 7, NOON, NOON + DAY),
    }


def test_message_funnel(result_of):
    normal = [
        make_trip(minutes=180),
        make_trip(minutes=1, tip_amount=None),
        make_trip(pickup_datetime=""),
    ]
    payloads = [
        None,
        b"",
        b"[]",
        b"{}",
        make_trip(fare_amount=NAN),
        make_trip(minutes=181),
        *normal,
    ]
    messages = [make_message(*pair) for pair in enumerate(payloads)]
    assert result_of("message_funnel_by_day", trip_messages=messages) == {
        (TODAY, 9, 3, 2, 1, 3, 1)
    }


def test_schema_drift(result_of):
    renamed_field_trip = make_trip(Extra=None, tip_amount=NAN)
    del renamed_field_trip["extra"]
    payloads = [
        renamed_field_trip,
        make_trip(vendor_id=1.0, mta_tax=None),
        b"[",
        make_trip(vendor_id="1"),
    ]
    messages = [
        make_message(n, payload, NOON + n * HOUR) for n, payload in enumerate(payloads)
    ]
    assert result_of("message_schema_drift", trip_messages=messages) == {
        ("Extra", "unknown", 1, NOON, NOON),
        ("extra", "missing", 1, NOON, NOON),
        ("mta_tax", "null", 1, NOON + HOUR, NOON + HOUR),
        ("vendor_id", "wrong_type", 2, NOON + HOUR, NOON + 3 * HOUR),
    }


def test_net_revenue_reconciles_with_refund_pairs(result_of):
    def make_charge(offset, vendor_id, **overrides):
        return make_stored_row(
            offset, vendor_id=vendor_id, pu_borough=str(vendor_id), **overrides
        )

    partial_refund_vendor, resent_vendor, corrected_vendor = range(3)
    trips = [
        make_charge(1, partial_refund_vendor),
        make_charge(2, resent_vendor),
        make_charge(2, resent_vendor),
        make_charge(3, resent_vendor),
    ]
    trips += [
        make_charge(4, corrected_vendor),
        make_charge(5, corrected_vendor, total_amount=20.0),
    ]
    refunds = [
        make_charge(11, partial_refund_vendor, fare_amount=1.0, total_amount=1.0),
        make_charge(15, corrected_vendor),
    ]
    refunds += [
        make_charge(offset, resent_vendor, kafka_timestamp=NOON)
        for offset in (12, 12, 13, 14)
    ]
    rows_by_table = {
        "stored_trips": trips,
        "stored_anomalies": [*map(refund_of, refunds)],
    }
    assert result_of("net_revenue_per_borough", **rows_by_table) == {
        ("0", 1, 15.75, 0, 0, 1, 15.75),
        ("1", 3, 47.25, 1, 15.75, 0, 0),
        ("2", 2, 35.75, 1, 20, 0, 0),
    }
    assert result_of("refund_pairs", **rows_by_table) == {
        (11, None, 1, None),
        (12, 2, 15.75, -620.5),
        (13, 3, 15.75, -620.5),
        (14, None, 15.75, None),
        (15, 4, 15.75, 0),
    }


def test_peak_concurrency(result_of):
    midnight = NOON + 12 * HOUR
    rows = [
        make_stored_row(1),
        make_stored_row(1),
        make_stored_row(2, NOON + 10 * MINUTE),
        make_stored_row(3, minutes=0),
    ]
    rows += [
        make_stored_row(4, midnight - MINUTE),
        make_stored_row(5, midnight),
        make_stored_row(6, midnight),
    ]
    assert result_of("peak_concurrent_trips", stored_trips=rows) == {
        ("North", TODAY, 3, 1, NOON),
        ("North", TODAY + DAY, 2, 3, midnight),
    }


def test_revenue_subtotals(result_of):
    rows = [
        make_stored_row(1),
        make_stored_row(2, pu_location_id=2, tip_amount=None),
        make_stored_row(3, pu_location_id=99),
    ]
    assert result_of("revenue_by_zone_with_subtotals", stored_trips=rows) == {
        ("zone", "North", "Inner", 1, 1, 15.75, 2),
        ("zone", "North", "Outer", 2, 1, 15.75, 0),
        ("zone", "Unknown", "Unknown", 99, 1, 15.75, 2),
        ("service_zone", "North", "Inner", None, 1, 15.75, 2),
        ("service_zone", "North", "Outer", None, 1, 15.75, 0),
        ("service_zone", "Unknown", "Unknown", None, 1, 15.75, 2),
        ("borough", "North", None, None, 2, 31.5, 2),
        ("borough", "Unknown", None, None, 1, 15.75, 2),
        ("city", None, None, None, 3, 47.25, 4),
    }


def test_fare_outliers(result_of):
    fares = [6.5, 7.0, 10.0, 10.0, 11.0, 12.0, 12.0, 15.0, 15.5, INF]
    rows = [
        make_stored_row(offset, fare_amount=fare) for offset, fare in enumerate(fares)
    ] * 2
    rows += [
        make_stored_row(20 + n, do_location_id=4, fare_amount=10.0**n) for n in range(4)
    ]
    assert result_of("route_fare_outliers", stored_trips=rows) == {
        (0, 1, 3, 6.5, 9, 10, 12, "low"),
        (8, 1, 3, 15.5, 9, 10, 12, "high"),
    }


def test_table_profile(result_of):
    rows = [
        make_stored_row(1, tip_amount=tip, extra=NAN, pu_zone="")
        for tip in (None, NAN, -INF, 3.0)
    ]
    actual = result_of("stored_table_profile", stored_trips=rows)
    assert len(actual) == 28 + 24
    assert actual > {
        ("stored_trips", "tip_amount", 4, 1, -INF, 3),
        ("stored_trips", "extra", 4, 0, None, None),
        ("stored_trips", "pu_zone", 4, 0, None, None),
        ("stored_anomalies", "msg_offset", 0, 0, None, None),
    }


def test_top_routes(result_of):
    routes = [(2, 3), (2, 3), (2, 1), *((1, do_id) for do_id in range(10, 19)), (99, 5)]
    rows = [
        make_stored_row(1, pu_location_id=pu_id, do_location_id=do_id)
        for pu_id, do_id in routes
    ]
    assert result_of("top_routes_per_borough", stored_trips=rows) == {
        ("North", 1, 2, 3, "Mill", QUAY, 2, 31.5),
        *(
            ("North", do_id - 8, 1, do_id, "Mill", None, 1, 15.75)
            for do_id in range(10, 19)
        ),
        ("Unknown", 1, 99, 5, None, None, 1, 15.75),
    }


def test_net_flow(result_of):
    late_pickup = NOON + 11 * HOUR
    midnight = NOON + 12 * HOUR
    rows = [
        make_stored_row(1),
        make_stored_row(2, dropoff_ts=None),
        make_stored_row(3, late_pickup, minutes=60, do_location_id=1),
    ]
    assert result_of("zone_net_flow_by_hour", stored_trips=rows) == {
        (1, NOON, 2, 0, -2, -2),
        (1, late_pickup, 1, 0, -1, -3),
        (1, midnight, 0, 1, 1, 1),
        (3, NOON, 0, 1, 1, 1),
    }


def test_distribution_drift(result_of):
    baseline_rows = [
        make_stored_row(1, fare_amount=fare) for fare in (-0.0, 2.0, 3.0, 9.0, NAN)
    ]
    payloads = [
        make_trip(fare_amount=0.0),
        make_trip(fare_amount=9.0),
        make_trip(vendor_id=2),
    ]
    messages = [make_message(*pair) for pair in enumerate(payloads)]
    actual = result_of(
        "measure_drift_by_vendor_day",
        stored_trips=baseline_rows,
        trip_messages=messages,
    )
    assert actual > {
        (1, TODAY, "fare_amount", 2, 4, 0.25),
        (2, TODAY, "fare_amount", 1, 0, None),
    }


def test_version_history(result_of):
    payloads = [
        make_trip(),
        make_trip(tip_amount=None, extra=NAN),
        make_trip(tip_amount=None, extra=NAN),
        make_trip(),
    ]
    messages = [
        make_message(n, payload, NOON - n * HOUR) for n, payload in enumerate(payloads)
    ]
    trips = [make_stored_row(50, kafka_timestamp=NOON, tolls_amount=-0.0)] * 2
    assert result_of(
        "trip_version_history", stored_trips=trips, trip_messages=messages
    ) == {
        ("stored_trips", 50, 1, 2, NOON, NOON - HOUR, 15.75, None),
        (
            "trip_messages",
            1,
            2,
            2,
            NOON - HOUR,
            NOON - 3 * HOUR,
            15.75,
            "extra,tip_amount",
        ),
        ("trip_messages", 3, 3, 1, NOON - 3 * HOUR, None, 15.75, "extra,tip_amount"),
    }

"""Tests for the output files and log messages of the report jobs."""

from __future__ import annotations

import logging
from pathlib import Path

import pytest

from faremill.plans.reports import report_anomalies, report_revenue, report_trips
from faremill.plans.revenue_ledger import RevenueLedger
from faremill.queries.sql import load_sql
from tests.compare import assert_matches_sql
from tests.tables import make_stored_row


@pytest.fixture(autouse=True)
def logged(caplog):
    caplog.set_level(logging.INFO, "faremill")


@pytest.fixture
def source(tables):
    row_overrides = [
        {
            "pu_borough": "North",
            "total_amount": 0.125,
            "fare_amount": 0.0,
            "trip_distance": 0.0,
        },
        {"pu_borough": "N/A", "total_amount": 40.0, "tip_amount": None},
        *({"pu_borough": name, "total_amount": 10.0} for name in (None, "", "Unknown")),
    ]
    rows = [
        make_stored_row(offset, **overrides)
        for offset, overrides in enumerate(row_overrides)
    ]
    return tables(stored_trips=rows).path("stored_trips")


def read_report_lines(report_dir):
    return Path(report_dir, "report.csv").read_text().splitlines()


def test_trips_report(spark, source, target, caplog):
    report_trips(spark, source, target)
    assert read_report_lines(target) == [
        "borough,trip_count",
        "Unknown,3",
        "N/A,1",
        "North,1",
    ]
    assert "5 rows read" in caplog.text


def test_revenue_report(spark, source, target, caplog):
    report_revenue(spark, source, target)
    assert read_report_lines(target) == [
        "borough,total_revenue,total_fares,total_tips,trip_count,avg_revenue_per_trip",
        "N/A,40.0,10.0,0.0,1,40.0",
        "Unknown,30.0,30.0,6.0,3,10.0",
        "North,0.12,0.0,2.0,1,0.12",
    ]
    assert "5 rows read" in caplog.text


def test_anomaly_report_groups_by_borough_when_column_exists(
    spark, source, target, caplog
):
    report_anomalies(spark, source, target)
    assert read_report_lines(target) == [
        "borough,anomaly_type,count",
        "N/A,unknown_anomaly,1",
        "North,distance_zero_or_negative,1",
        "North,fare_zero_or_negative,1",
        "Unknown,unknown_anomaly,3",
    ]
    assert "subtotal for North: 2 labels" in caplog.text
    assert "grand total: 5 rows read" in caplog.text


def test_report_accepts_external_table_with_different_schema(spark, tmp_path, target):
    columns = "current_timestamp() AS kafka_timestamp, 'North' AS pu_borough, 2.5f AS total_amount"
    spark.sql(f"SELECT {columns}").write.parquet(str(tmp_path / "trips"))
    report_revenue(spark, str(tmp_path / "trips"), target)
    assert read_report_lines(target)[1:] == ["North,2.5,0.0,0.0,1,2.5"]


def test_empty_directory_produces_header_only_report(
    spark, tmp_path_factory, target, caplog
):
    assert report_trips(spark, str(tmp_path_factory.mktemp("none")), target).isEmpty()
    assert read_report_lines(target) == ["borough,trip_count"]
    assert "0 rows read" in caplog.text


def test_ledger_handles_duplicate_overlapping_and_out_of_order_updates(
    spark, odd, tmp_path, target
):
    ledger = RevenueLedger(spark, str(tmp_path / "ledger"))
    ledger.add_history(odd.trips())
    for predicate in (
        "msg_offset > 300",
        "msg_offset > 300",
        "msg_offset % 2 = 0",
        "false",
        "true",
    ):
        ledger.add_messages(odd.messages().filter(predicate), odd.zones())
    report_df = ledger.write_report(target)
    assert_matches_sql(report_df, odd.root, load_sql("incremental_revenue_report"))
    with pytest.raises(FileExistsError):
        ledger.add_history(odd.trips())

"""Tests that evaluate the models on held-out trips against simple baselines."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, to_date

from faremill.models.clusters import demand_clusters
from faremill.models.durations import (
    backtest_duration_model,
    fit_duration_model,
    with_predicted_duration,
)
from faremill.models.fares import fit_fare_model, with_expected_fare
from faremill.models.forecast import forecast_demand
from faremill.models.training import EmptyTrainingSetError
from faremill.queries import models
from faremill.queries.sql import expand_sql
from faremill.queries.streams import stream_unusual_trips
from tests.compare import assert_matches_sql, assert_same_rows, sorted_rows
from tests.tables import NOON, make_message, make_stored_row, make_trip

CUTOFF = pd.Timestamp(models.CUTOFF)
EDGE_CASE_CUTOFF = date(2023, 3, 11)


def stored_trips(data):
    trips = pd.read_parquet(data.path("stored_trips"))
    return trips[trips.pickup_ts.notna()]


def plausible_trips(data):
    trips = stored_trips(data).drop_duplicates("msg_offset")
    return trips.query("1 <= trip_duration_min <= 180 and 0 < trip_distance <= 100")


def priced_trips(data):
    return plausible_trips(data).query("0 < fare_amount <= 500")


def offsets_since(trips, cutoff):
    return sorted(trips[trips.pickup_ts >= pd.Timestamp(cutoff)].msg_offset)


def test_duration_model_beats_median_baseline(spark, sample):
    trips = plausible_trips(sample)
    result = models.trip_duration_model(spark, sample.root).toPandas()
    assert sorted(result.msg_offset) == offsets_since(trips, CUTOFF)
    median = trips[trips.pickup_ts < CUTOFF].trip_duration_min.median()
    model_error, baseline_error = (
        (result.actual_min - prediction).abs()
        for prediction in (result.predicted_min, median)
    )
    assert model_error.mean() <= 0.4 * baseline_error.mean()


def test_fare_model_beats_median_baseline(spark, sample):
    trips = priced_trips(sample)
    result = models.expected_fare_model(spark, sample.root).toPandas()
    assert sorted(result.msg_offset) == offsets_since(trips, CUTOFF)
    median = trips[trips.pickup_ts < CUTOFF].fare_amount.median()
    model_error, baseline_error = (
        (result.fare_amount - prediction).abs()
        for prediction in (result.expected_fare, median)
    )
    assert model_error.median() <= 0.1 * baseline_error.median()
    assert result.is_overcharge.equals(result.fare_amount > 2 * result.expected_fare)


@pytest.mark.parametrize(
    ("query", "usable", "column"),
    [
        (models.trip_duration_model, plausible_trips, "predicted_min"),
        (models.expected_fare_model, priced_trips, "expected_fare"),
    ],
)
def test_edge_case_trips_get_finite_positive_predictions(
    spark, odd, query, usable, column
):
    result = query(spark, odd.root, EDGE_CASE_CUTOFF).toPandas()
    assert sorted(result.msg_offset) == offsets_since(usable(odd), EDGE_CASE_CUTOFF)
    assert (np.isfinite(result[column]) & (result[column] > 0)).all()


def test_backtest_does_not_leak_holdout_trips_into_training(tables):
    next_month = NOON + timedelta(days=40)
    holdout_rows = [
        make_stored_row(n, next_month, minutes=90, pu_location_id=n)
        for n in range(1, 9)
    ]
    trips_df = tables(
        stored_trips=[make_stored_row(0, minutes=10), *holdout_rows]
    ).trips()
    result = backtest_duration_model(trips_df, EDGE_CASE_CUTOFF).toPandas()
    assert list(result.predicted_min) == pytest.approx([10] * 8)


def test_fare_model_is_robust_to_overcharges_after_save_and_load(tables, target):
    rows = []
    for offset in range(600):
        miles = 1.0 + offset % 13
        minutes = 5 + offset % 31
        is_flat_rate = offset % 3 == 0
        fare = (70 if is_flat_rate else 3 + 2.5 * miles + 0.25 * minutes) * (
            1 if offset % 50 else 3
        )
        fare_fields = {
            "trip_distance": miles,
            "rate_code_id": 1 + is_flat_rate,
            "fare_amount": fare,
        }
        rows.append(make_stored_row(offset, minutes=minutes, **fare_fields))
    trips_df = tables(stored_trips=rows).trips()
    fit_fare_model(trips_df).save(target)
    result = with_expected_fare(trips_df, PipelineModel.load(target)).toPandas()
    assert sorted(result[result.is_overcharge].msg_offset) == list(range(0, 600, 50))
    assert (result.fare_amount - result.expected_fare).abs().median() < 1


def test_duration_model_learns_rare_zone_effect_at_high_cardinality(tables):
    normal_rows = [
        make_stored_row(
            0, pu_location_id=zone, do_location_id=zone, trip_distance=miles
        )
        for zone in range(2100)
        for miles in (1.5, 2.5)
    ]
    slow_row = make_stored_row(0, minutes=40, pu_location_id=9999)
    model = fit_duration_model(
        tables(stored_trips=normal_rows + [slow_row] * 200).trips()
    )
    scoring_rows = [
        make_stored_row(zone, pu_location_id=zone, do_location_id=7)
        for zone in (5, 9999)
    ]
    predictions_df = with_predicted_duration(
        tables(stored_trips=scoring_rows).trips(), model
    )
    (normal_prediction,), (rare_prediction,) = sorted_rows(
        predictions_df.select("predicted_min")
    )
    assert normal_prediction == pytest.approx(10, rel=0.02) and rare_prediction > 18


def test_fit_raises_on_empty_training_set(tables):
    with pytest.raises(EmptyTrainingSetError):
        fit_duration_model(tables(stored_trips=[make_stored_row(1, minutes=0)]).trips())


def test_forecast_beats_seasonal_naive_baseline(spark, sample):
    trips = stored_trips(sample)
    borough_lookup = (
        pd.read_parquet(sample.path("zone_lookup")).set_index("location_id").borough
    )
    borough = (
        trips.pu_location_id.map(borough_lookup)
        .fillna("Unknown")
        .replace("", "Unknown")
    )
    hourly_counts = trips.groupby([borough, trips.pickup_ts.dt.floor("h")]).size()

    def get_counts_for_week(start):
        known_boroughs = sorted(set(borough[trips.pickup_ts < CUTOFF]))
        borough_hours = pd.MultiIndex.from_product(
            [known_boroughs, pd.date_range(start, periods=168, freq="h")]
        )
        return hourly_counts.reindex(borough_hours, fill_value=0)

    result = models.borough_demand_forecast(spark, sample.root).toPandas()
    result = result.set_index(["borough", "hour_start"]).sort_index()
    assert result.actual_trips.to_dict() == get_counts_for_week(CUTOFF).to_dict()
    forecasts = (
        result.forecast_trips,
        get_counts_for_week(CUTOFF - timedelta(weeks=1)).to_numpy(),
    )
    model_error, baseline_error = (
        ((result.actual_trips - forecast) ** 2).sum() for forecast in forecasts
    )
    assert model_error <= 0.7 * baseline_error


def test_forecast_ignores_pickups_after_cutoff(odd):
    history_df = odd.trips().where(to_date("pickup_ts") < EDGE_CASE_CUTOFF)
    full_forecast, history_only_forecast = (
        forecast_demand(trips_df, odd.zones(), EDGE_CASE_CUTOFF)
        .drop("actual_trips")
        .toArrow()
        for trips_df in (odd.trips(), history_df)
    )
    assert_same_rows(full_forecast, history_only_forecast)
    assert all(
        0 <= trip_count < np.inf
        for trip_count in full_forecast["forecast_trips"].to_pylist()
    )


def test_forecast_includes_old_and_low_volume_days(tables):
    def make_monday_rows(weeks_ago, trip_count, hour=8):
        return [
            make_stored_row(0, CUTOFF - timedelta(weeks=weeks_ago, hours=-hour))
        ] * trip_count

    data = tables(
        stored_trips=make_monday_rows(10, 100)
        + make_monday_rows(18, 70)
        + make_monday_rows(520, 1, hour=3)
    )
    forecast_df = forecast_demand(data.trips(), data.zones(), models.CUTOFF).where(
        "forecast_trips > 0"
    )
    forecasts = {
        row.hour_start.hour: row.forecast_trips for row in forecast_df.collect()
    }
    assert forecasts == pytest.approx({8: (100 + 70 / 2) / 1.5, 3: 0}, abs=1e-6)


def test_clusters_beat_peak_quarter_of_day_baseline(spark, sample):
    trips = stored_trips(sample)
    counts = pd.crosstab(trips.pu_location_id, trips.pickup_ts.dt.hour)
    counts = counts[counts.sum(axis=1) >= 10].reindex(columns=range(24), fill_value=0)
    result = (
        models.zone_demand_clusters(spark, sample.root)
        .orderBy("location_id")
        .toPandas()
    )
    assert list(result.location_id) == list(counts.index)
    assert list(result.pickup_count) == list(counts.sum(axis=1))
    assert list(result.peak_hour) == list(counts.idxmax(axis=1))
    assert list(result.cluster_id.unique()) == [1, 2, 3, 4]

    def compute_inertia(labels):
        profiles = counts.div(counts.sum(axis=1), axis=0)
        return (
            ((profiles - profiles.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    peak_quarters = counts.to_numpy().reshape(-1, 4, 6).sum(axis=2).argmax(axis=1)
    assert compute_inertia(result.cluster_id.to_numpy()) <= 0.9 * compute_inertia(
        peak_quarters
    )


def test_one_cluster_per_profile_when_few_are_distinct(tables):
    pickup_hours_by_zone = {1: [7] * 10, 2: [9, 8] * 5, 3: [7] * 20, 4: [7] * 9}
    rows = [
        make_stored_row(0, NOON.replace(hour=hour), pu_location_id=zone)
        for zone, hours in pickup_hours_by_zone.items()
        for hour in hours
    ]
    clusters_df = demand_clusters(tables(stored_trips=rows).trips())
    assert sorted_rows(clusters_df) == [(1, 10, 7, 1), (2, 10, 8, 2), (3, 20, 7, 1)]


def test_outliers_that_pass_rules_are_labeled_with_most_anomalous_feature(
    spark, tables
):
    payloads_by_feature = {
        None: make_trip(),
        "fare": make_trip(fare_amount=90.0, tip_amount=18.0, total_amount=111.75),
        "duration": make_trip(NOON - timedelta(minutes=160), minutes=170),
        "distance": make_trip(trip_distance=40.0),
        "tip": make_trip(tip_amount=50.0, total_amount=63.75),
        "total": make_trip(total_amount=99.0),
    }
    arrival_ts = make_stored_row(0)["kafka_timestamp"]
    data = tables(
        stored_trips=[make_stored_row(offset) for offset in range(300)],
        trip_messages=[
            make_message(n, fields, arrival_ts)
            for n, fields in enumerate(payloads_by_feature.values())
        ],
    )
    outliers_df = stream_unusual_trips(spark, data.root).select(
        "msg_offset", "oddest_aspect"
    )
    assert sorted_rows(outliers_df) == list(enumerate(payloads_by_feature))[1:]


def test_unseen_rate_code_does_not_mask_fare_outlier(spark, tables):
    high_fare_fields = {
        "fare_amount": 490.0,
        "tip_amount": 98.0,
        "total_amount": 591.75,
    }
    payloads = [
        *(make_trip(rate_code_id=code, **high_fare_fields) for code in (1, 77, None)),
        make_trip(rate_code_id=77),
    ]
    arrival_ts = make_stored_row(0)["kafka_timestamp"]
    data = tables(
        stored_trips=[make_stored_row(offset) for offset in range(3000)],
        trip_messages=[
            make_message(n, fields, arrival_ts) for n, fields in enumerate(payloads)
        ],
    )
    for query in (models.learned_anomaly_scores, stream_unusual_trips):
        result = query(spark, data.root).orderBy("msg_offset").toPandas()
        assert list(result.oddest_aspect) == ["fare", "fare", "fare", "codes"]
        assert list(result.fare_surprise) == pytest.approx([np.log10(3001)] * 3 + [0])


def test_every_complete_message_gets_a_finite_score(spark, data_dir):
    scores_df = models.learned_anomaly_scores(spark, data_dir)
    finite_scores_df = scores_df.where(col("anomaly_score").between(0, 100)).select(
        "msg_offset", "is_anomaly"
    )
    complete_messages_sql = expand_sql(
        "SELECT msg_offset, is_anomaly FROM $flagged_trips"
    )
    assert_matches_sql(finite_scores_df, data_dir, complete_messages_sql)


@pytest.mark.parametrize(
    "query",
    [
        models.trip_duration_model,
        models.expected_fare_model,
        models.borough_demand_forecast,
        models.zone_demand_clusters,
        stream_unusual_trips,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []

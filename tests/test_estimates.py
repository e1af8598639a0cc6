"""Test that sketches stay within their error bounds and the stratified audit sample is unbiased."""

from __future__ import annotations

import numpy as np
import pytest

from faremill.analytics.anomalies import review_sample
from faremill.analytics.sketches import MEASURES
from faremill.queries.anomalies import anomaly_review_sample
from faremill.queries.reports import approx_distinct_routes, approx_measure_quantiles
from faremill.queries.sql import expand_sql
from tests.compare import sorted_rows, run_sql
from tests.tables import make_stored_row

SORTED_VALUES_SQL = f"""
SELECT vendor_id, measure, list(value ORDER BY value)
FROM (
    UNPIVOT (FROM stored_trips UNION ALL BY NAME FROM stored_anomalies)
    ON {", ".join(MEASURES)} INTO NAME measure VALUE value
)
WHERE isfinite(value)
GROUP BY ALL
"""

EXACT_ROUTES_SQL = """
WITH trips AS (
    SELECT
        coalesce(nullif(pu_borough, ''), 'Unknown') AS borough,
        pickup_ts::DATE AS "day",
        date_trunc('week', pickup_ts)::DATE AS "week",
        min(pickup_ts::DATE) OVER (PARTITION BY borough) AS "all",
        (pu_location_id, do_location_id) AS route
    FROM stored_trips
    WHERE pickup_ts IS NOT NULL
)
SELECT borough, name, value, count(*), count(DISTINCT route)
FROM (UNPIVOT trips ON "day", "week", "all")
GROUP BY ALL
"""

STRATA_SQL = """
SELECT vendor_id, label, list(DISTINCT msg_offset ORDER BY msg_offset)
FROM (SELECT *, unnest(labels) AS label FROM $labelled_anomalies)
GROUP BY ALL
"""


def index_by_key(result):
    return {row[:-1]: row[-1] for row in sorted_rows(result)}


def test_quantile_estimates_are_observed_values_within_rank_error(spark, data_dir):
    exact = index_by_key(run_sql(data_dir, SORTED_VALUES_SQL))
    estimates = sorted_rows(approx_measure_quantiles(spark, data_dir))
    assert len(estimates) == 5 * len(exact)
    for vendor, measure, per_mille, count, estimate in estimates:
        values = np.array(exact[vendor, measure])
        quantile = per_mille / 1000
        assert count == len(values)
        assert estimate in values
        assert (values < estimate).sum() <= (quantile + 0.0005) * count + 1
        assert (values <= estimate).sum() >= (quantile - 0.0005) * count - 1


def test_route_estimates_are_within_five_percent(spark, data_dir):
    exact = index_by_key(run_sql(data_dir, EXACT_ROUTES_SQL))
    assert index_by_key(approx_distinct_routes(spark, data_dir)) == pytest.approx(
        exact, rel=0.05
    )


def test_each_stratum_is_sampled_uniformly(spark, data_dir):
    strata = index_by_key(run_sql(data_dir, expand_sql(STRATA_SQL)))
    samples = anomaly_review_sample(spark, data_dir).toPandas()
    samples = samples.groupby(["vendor_id", "anomaly_type"])
    assert samples.groups.keys() == strata.keys()
    for stratum, sample in samples:
        stratum_size = len(strata[stratum])
        ranks = {strata[stratum].index(offset) + 1 for offset in sample.msg_offset}
        assert sorted(sample.draw_no) == list(range(1, min(stratum_size, 50) + 1))
        assert len(ranks) == len(sample)
        assert set(zip(sample.stratum_size, sample.weight)) == {
            (stratum_size, stratum_size / len(sample))
        }
        assert (
            stratum_size <= 50
            or 0.3 * stratum_size <= sum(ranks) / 50 <= 0.7 * stratum_size
        )


def test_sample_depends_on_seed_but_not_row_order(tables):
    rows = [make_stored_row(offset, fare_amount=0.0) for offset in range(500)]
    forward_df, reversed_df = (
        tables(stored_anomalies=rows[::step]).anomalies() for step in (1, -1)
    )
    baseline = sorted_rows(review_sample(forward_df, seed=1))
    assert baseline == sorted_rows(review_sample(reversed_df, seed=1))
    assert baseline != sorted_rows(review_sample(forward_df, seed=2))

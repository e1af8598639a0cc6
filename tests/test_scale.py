"""Tests for query plan properties that matter on large and skewed input."""

from __future__ import annotations

import re

import pytest

from faremill.analytics.anomalies import review_queue
from faremill.analytics.audits import total_mismatches
from faremill.analytics.revenue import revenue_per_borough, trips_per_borough
from faremill.analytics.sketches import distinct_routes, measure_quantiles
from faremill.analytics.topic_health import funnel_by_day, lost_offset_ranges
from faremill.models.oddity import fit_histogram_model, score_trips
from faremill.operators.lines import parse_lines
from faremill.operators.trips import extract_normal_trips
from faremill.plans.restatement import dedupe_trips, upsert_trips
from faremill.plans.revenue_ledger import RevenueLedger
from faremill.queries.catalog import get_named_queries
from faremill.queries.sql import load_sql
from faremill.sources.scratch import BROADCAST_LIMIT_KEY
from faremill.sources.spreading import PARSING_TASKS_KEY
from faremill.streaming.sorting import JOINED, split_messages_by_output
from tests.compare import assert_matches_sql

LARGE_SCALE_CONF = {
    BROADCAST_LIMIT_KEY: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

# The JVM does not JIT-compile methods above this bytecode size, so they run several times slower.
MAX_JIT_METHOD_BYTES = 8000


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def messages(sample):
    return sample.messages()


def test_each_output_parses_json_once_without_shuffle_or_python_udf(
    messages, sample, plan_of
):
    for output_name, df in split_messages_by_output(messages, sample.zones()).items():
        plan = plan_of(df, "simple")
        assert plan.count("from_json") == 1
        assert plan.count("BroadcastHashJoin") == (2 if output_name == JOINED else 0)
        assert not re.search(r"\bExchange|Python", plan)


def test_parsing_repartitions_only_when_configured(sample, plan_of, configure):
    configure({PARSING_TASKS_KEY: "5"})
    plan = plan_of(extract_normal_trips(sample.messages()), "simple")
    assert re.findall(r"\bExchange \w+\(msg_offset\S+ (\d+)", plan) == ["5"]


def test_reading_restatement_result_does_not_recompute_aggregation(
    odd, plan_of, tmp_path
):
    for result_df in [
        dedupe_trips(odd.trips(), str(tmp_path / "distinct")),
        upsert_trips(
            odd.trips(), odd.messages(), odd.zones(), str(tmp_path / "merged")
        ),
    ]:
        assert not re.search("Aggregate|Exchange", plan_of(result_df))


def test_sketches_scan_at_full_parallelism(sample, plan_of):
    for sketch_query in (measure_quantiles, distinct_routes):
        assert "Coalesce" not in plan_of(sketch_query(sample.trips()))


def test_anomaly_scoring_does_not_shuffle_on_low_cardinality_keys(
    messages, odd, plan_of, configure
):
    configure(LARGE_SCALE_CONF)
    plan = plan_of(
        score_trips(extract_normal_trips(messages), fit_histogram_model(odd.trips())),
        "simple",
    )
    assert (plan.count("SortMergeJoin"), plan.count("BroadcastHashJoin")) == (4, 3)


def test_ledger_pushes_down_processed_offset_filter(spark, odd, topic, target, plan_of):
    ledger = RevenueLedger(spark, target)
    for _ in range(2):
        topic.publish(odd.messages().select("payload").limit(50))
        ledger.add_messages(topic.read(spark), odd.zones())
    unprocessed_df = ledger.unhandled(topic.read(spark))
    assert re.search(
        r"PushedFilters: .*GreaterThan\(msg_offset,99\)", plan_of(unprocessed_df)
    )
    assert unprocessed_df.isEmpty()


def test_reports_prune_unused_columns(sample, plan_of):
    def get_scanned_columns(report_df):
        return re.findall(
            r"(\w+):", re.search(r"ReadSchema: (.*)", plan_of(report_df))[1]
        )

    assert get_scanned_columns(trips_per_borough(sample.trips())) == ["pu_borough"]
    assert len(get_scanned_columns(revenue_per_borough(sample.trips()))) == 4


def test_review_queue_applies_window_group_limit_before_shuffle(sample, plan_of):
    plan = plan_of(review_queue(sample.anomalies(), sample.zones()), "simple")
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_lost_offset_ranges_avoids_single_partition_shuffle(messages, plan_of):
    assert "SinglePartition" not in plan_of(lost_offset_ranges(messages))


def test_generated_code_stays_within_jit_method_limit(
    messages, sample, plan_of, configure
):
    configure({"spark.sql.adaptive.enabled": "false"})
    for df in [
        parse_lines(sample.file_lines()),
        *split_messages_by_output(messages, sample.zones()).values(),
        funnel_by_day(messages),
        total_mismatches(sample.trips()),
        score_trips(
            extract_normal_trips(messages), fit_histogram_model(sample.trips())
        ),
    ]:
        method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan_of(df, "codegen"))
        assert max(map(int, method_sizes)) <= MAX_JIT_METHOD_BYTES


def test_lookup_above_size_limit_is_not_broadcast(messages, sample, plan_of, configure):
    configure(LARGE_SCALE_CONF)
    assert "Broadcast" not in plan_of(
        split_messages_by_output(messages, sample.zones())[JOINED]
    )


@pytest.mark.parametrize(
    "name",
    [
        "dedupe_stored_trips",
        "upsert_trips_into_store",
        "resume_ingest_without_resending",
        "refund_pairs",
        "net_revenue_per_borough",
        "route_fare_outliers",
        "tipping_by_borough_payment",
        "peak_concurrent_trips",
        "stream_joined_trips",
        "stream_refund_matches",
        "trip_version_history",
        "measure_drift_by_vendor_day",
    ],
)
def test_query_matches_reference_sql_with_large_scale_conf(
    spark, odd_dir, configure, name
):
    configure(LARGE_SCALE_CONF)
    assert_matches_sql(
        get_named_queries()[name](spark, odd_dir), odd_dir, load_sql(name)
    )

"""Tests for topic repartitioning and dead-letter recovery. Malformed payloads are synthetic."""

from __future__ import annotations

import json
from collections import defaultdict
from unittest.mock import patch

import pandas as pd
import pytest

from faremill.operators import ordering
from faremill.operators.trips import decode_messages
from faremill.plans.recovery import recover_messages
from faremill.plans.repartitioning import partition_by_trip
from faremill.queries.sql import expand_sql
from faremill.queries.topic import partition_topic_by_trip, recover_dead_letters
from faremill.schemas import FIELD_NAMES, TRIP_KEY
from faremill.sources.scratch import BROADCAST_LIMIT_KEY
from tests.compare import assert_matches_sql, assert_same_rows, sorted_rows, run_sql
from tests.tables import INF, NAN, make_message, make_trip


def rename_field(fields, name, *new_names):
    value = fields.pop(name)
    return fields | dict.fromkeys(new_names, value)


def test_partitions_have_contiguous_offsets_and_colocate_trip_messages_in_order(
    spark, data_dir
):
    rows_by_offset = {
        row.source_offset: row
        for row in partition_topic_by_trip(spark, data_dir).collect()
    }
    sizes_sql = (
        "SELECT msg_offset, kafka_timestamp, octet_length(payload) FROM trip_messages"
    )
    assert {row[:3] for row in rows_by_offset.values()} == set(
        sorted_rows(run_sql(data_dir, sizes_sql))
    )
    offsets_by_partition = defaultdict(list)
    for _, row in sorted(rows_by_offset.items()):
        offsets_by_partition[row.topic_partition].append(row.partition_offset)
    assert all(
        offsets == list(range(len(offsets)))
        for offsets in offsets_by_partition.values()
    )

    trip_offsets_sql = f"SELECT list_sort(list(msg_offset)) FROM $flagged_trips GROUP BY {', '.join(TRIP_KEY)}"
    for (offsets,) in sorted_rows(run_sql(data_dir, expand_sql(trip_offsets_sql))):
        rows = [rows_by_offset.pop(offset) for offset in offsets]
        assert len({row.topic_partition for row in rows}) == 1
        assert [row[-2:] for row in rows] == [
            (offsets[0], n + 1) for n in range(len(rows))
        ]
    assert {row[-2:] for row in rows_by_offset.values()} <= {(None, None)}


def test_partitions_are_balanced_and_payloads_unchanged(sample, target):
    partitioned_df = partition_by_trip(sample.messages(), target)
    copied_df = partitioned_df.select("source_offset", "payload", "kafka_timestamp")
    assert_same_rows(copied_df, sample.messages())
    trips_pdf = (
        pd.read_parquet(target)
        .dropna(subset="message_key")
        .drop_duplicates("message_key")
    )
    assert (
        trips_pdf.topic_partition.value_counts(normalize=True).between(0.1, 0.15).all()
    )


def test_numbering_materializes_only_counts_and_duplicate_trips(spark, tables):
    messages = [
        make_message(n, make_trip(trip_distance=float(n % 297))) for n in range(300)
    ]
    with patch.object(
        ordering, "materialize", wraps=ordering.materialize
    ) as materialize_spy:
        partition_topic_by_trip(spark, tables(trip_messages=messages).root)
    assert [call.args[0].count() for call in materialize_spy.call_args_list] == [8, 6]


@pytest.mark.parametrize("broadcast_limit", ["0", "1000000"])
def test_order_is_preserved_for_edge_case_offsets_and_payloads(
    spark, tables, configure, broadcast_limit
):
    configure(
        {
            BROADCAST_LIMIT_KEY: broadcast_limit,
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    min_offset, max_offset = -(2**63), 2**63 - 1
    offset_payload_pairs = [
        (None, b""),
        (min_offset, make_trip(trip_distance=0.0)),
        (-1, None),
        *[(5, make_trip())] * 2,
        (9, make_trip(vendor_id=None)),
        (10**12, make_trip(vendor_id=2)),
        (max_offset, make_trip(trip_distance=-0.0)),
    ]
    input_dir = tables(
        trip_messages=[make_message(*pair) for pair in offset_payload_pairs]
    ).root
    actual = (
        partition_topic_by_trip(spark, input_dir, partitions=1)
        .orderBy("source_offset")
        .toArrow()
    )
    assert sorted(actual["partition_offset"].to_pylist()[3:5]) == [3, 4]
    assert actual["partition_offset"].take([0, 1, 2, 5, 6, 7]).to_pylist() == [
        0,
        1,
        2,
        5,
        6,
        7,
    ]
    sequences = actual.select(["source_offset", "trip_first_offset", "trip_message_no"])
    assert set(sorted_rows(sequences)) == {
        *((offset, None, None) for offset in (None, -1, 9)),
        *((min_offset, min_offset, 1), (max_offset, min_offset, 2)),
        *((5, 5, 1), (5, 5, 2)),
        (10**12, 10**12, 1),
    }


def test_every_dead_letter_is_reprocessed(spark, data_dir):
    reprocessed_df = recover_dead_letters(spark, data_dir)
    dead_letters_sql = """
        SELECT msg_offset, doc IS NULL AS is_unreadable
        FROM $decoded_messages ANTI JOIN $flagged_trips USING (msg_offset)
    """
    outcomes_df = reprocessed_df.selectExpr(
        "msg_offset", "outcome = 'unreadable' AS is_unreadable"
    )
    assert_matches_sql(outcomes_df, data_dir, expand_sql(dead_letters_sql))


def test_recovery_normalizes_only_field_name_case_and_number_format(
    spark, tables, topic, target
):
    cases = [
        (rename_field(make_trip(), "vendor_id", "Vendor_ID"), "normal", {}),
        (
            make_trip(passenger_count=1.0, pu_location_id="1e0", fare_amount="10"),
            "normal",
            {},
        ),
        (make_trip(passenger_count="7"), "anomalous", {"passenger_count": 7}),
        (
            rename_field(make_trip(vendor_id="1", extra=INF), "extra", "EXTRA"),
            "normal",
            {"extra": INF},
        ),
        (make_trip(vendor_id="1", extra=" 1"), "normal", {"extra": None}),
        (
            rename_field(make_trip(), "vendor_id", "Vendor_ID", "VENDOR_ID"),
            "incomplete",
            {"vendor_id": None},
        ),
        (make_trip(vendor_id=None, VENDOR_ID=1), "incomplete", {"vendor_id": None}),
        *(
            (make_trip(vendor_id=invalid_id), "incomplete", {"vendor_id": None})
            for invalid_id in (1.5, 2**31, "+1", "01", "1\n", True, [1], NAN)
        ),
        (make_trip(fare_amount=NAN), "incomplete", {"fare_amount": "NaN"}),
        *(
            (payload, "unreadable", dict.fromkeys(FIELD_NAMES))
            for payload in (None, b"", b"[1]", json.dumps(make_trip()).encode()[:-9])
        ),
    ]
    dead_letters = [make_message(offset, case[0]) for offset, case in enumerate(cases)]
    messages_df = tables(
        trip_messages=[*dead_letters, make_message(99, make_trip())]
    ).messages()
    result_df = recover_messages(messages_df, topic, target)
    assert sorted(sorted_rows(result_df)) == [
        (offset, outcome, *make_trip(**overrides).values())
        for offset, (_, outcome, overrides) in enumerate(cases)
    ]
    published_df = decode_messages(topic.read(spark)).select(*FIELD_NAMES)
    assert_same_rows(
        published_df, result_df.where("msg_offset < 5").select(*FIELD_NAMES)
    )
    unrecovered_df = spark.read.parquet(target).drop("outcome")
    assert_same_rows(unrecovered_df, messages_df.where("msg_offset BETWEEN 5 AND 98"))

"""Tests for folder topics and Kafka topics. The Kafka connector and broker names are fake."""

from __future__ import annotations

import json
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col, collect_list, sort_array
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from faremill.analytics.topic_health import lost_offset_ranges
from faremill.sources import topics
from faremill.sources.topics import (
    FolderTopic,
    KafkaTopic,
    open_topic,
    to_kafka_records,
)
from faremill.streaming.sorting import read_routed_trips, route_trips
from tests.compare import sorted_rows
from tests.tables import make_message, refund_of, make_trip, write_text


def make_payload_df(spark, count):
    return spark.range(count).select(
        col("id").cast("string").cast("binary").alias("payload")
    )


@pytest.fixture
def kafka(spark, monkeypatch):
    """Return a factory for Kafka topics backed by a fake connector.

    Batch reads return two records containing the connector options. Writes go to the JSON
    file named by the ``log`` option, and streaming reads return one record per line of that file.
    """
    arrival_ts = datetime(2023, 3, 12, 2, 30, 0, 1000, UTC)

    class LogStreamReader(SimpleDataSourceStreamReader):
        def __init__(self, options):
            assert (
                options["startingOffsets"] == "earliest"
                and options["maxOffsetsPerTrigger"]
            )
            self.log = Path(options["log"])

        def initialOffset(self):
            return {"line": 0}

        def read(self, start):
            end = {"line": len(self.log.read_bytes().splitlines())}
            return self.readBetweenOffsets(start, end), end

        def readBetweenOffsets(self, start, end):
            lines = self.log.read_bytes().splitlines()
            return iter(
                [
                    (lines[n], 0, n, arrival_ts)
                    for n in range(start["line"], end["line"])
                ]
            )

    class Connector(DataSource, DataSourceReader, DataSourceWriter):
        def schema(self):
            return "value binary, partition int, offset bigint, timestamp timestamp"

        def reader(self, schema):
            return self

        def simpleStreamReader(self, schema):
            return LogStreamReader(self.options)

        def writer(self, schema, overwrite):
            return self

        def read(self, partition):
            for partition_id in (0, 1):
                yield json.dumps(
                    dict(self.options)
                ).encode(), partition_id, 5, arrival_ts

        def write(self, records):
            record_dicts = [record.asDict(recursive=True) for record in records]
            text = json.dumps(
                [dict(self.options), record_dicts], default=lambda data: data.decode()
            )
            Path(self.options["log"]).write_text(text)
            return WriterCommitMessage()

    spark.dataSource.register(Connector)
    monkeypatch.setattr(topics, "KAFKA_FORMAT", Connector.name())
    return lambda **options: KafkaTopic("broker.example:9092", "trips", options)


def test_kafka_reads_from_earliest_with_unique_offsets_and_utc_timestamps(spark, kafka):
    first, second = kafka().read(spark).collect()
    assert (first.msg_offset, second.msg_offset) == (5, 2**48 + 5)
    assert first.kafka_timestamp == datetime(2023, 3, 12, 2, 30, 0, 1000)
    assert json.loads(first.payload) == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "trips",
        "startingoffsets": "earliest",
        "failondataloss": "false",
        "minpartitions": str(spark.sparkContext.defaultParallelism),
    }


def test_kafka_publishes_payloads_with_other_columns_as_headers(spark, kafka, target):
    kafka(log=target).publish(
        spark.sql("SELECT binary('{}') AS payload, 'a.tsv' AS file_name")
    )
    options, records = json.loads(Path(target).read_text())
    assert (options["topic"], options["kafka.acks"]) == ("trips", "all")
    headers = [{"key": "file_name", "value": "a.tsv"}]
    assert records == [{"key": "{}", "value": "{}", "headers": headers}]


def test_all_versions_of_a_trip_share_a_kafka_key(tables):
    reserialized_trip = dict(reversed(make_trip(trip_distance=2.50000001).items()))
    payloads = [
        make_trip(),
        make_trip(tip_amount=9.0),
        refund_of(make_trip()),
        reserialized_trip,
        make_trip(do_location_id=4),
    ]
    messages_df = tables(
        trip_messages=[make_message(*pair) for pair in enumerate(payloads)]
    ).messages()
    *same_trip_keys, other_trip_key = (
        row.key for row in to_kafka_records(messages_df).collect()
    )
    assert len(set(same_trip_keys)) == 1 and other_trip_key not in same_trip_keys


def test_kafka_stream_routes_to_all_three_sinks_across_a_restart(
    spark, kafka, zones, workspace
):
    log_path = Path(workspace.path("log"))
    payloads = [make_trip(), make_trip(minutes=0), {}, make_trip(extra=1.0)]
    for count in (2, 4):
        write_text(log_path, map(json.dumps, payloads[:count]))
        route_trips(kafka(log=str(log_path)).read_stream(spark), zones, workspace)
    trips_by_folder = read_routed_trips(spark, workspace).groupBy("folder")
    offsets_df = trips_by_folder.agg(sort_array(collect_list("msg_offset")))
    assert sorted_rows(offsets_df) == [
        ("anomalies", [1]),
        ("clean", [0, 3]),
        ("joined", [0, 3]),
    ]


def test_open_topic_parses_uris():
    assert open_topic("hdfs:///topic") == FolderTopic("hdfs:///topic")
    uri = "kafka://a:1,b:2/trips?minPartitions=64"
    assert open_topic(uri) == KafkaTopic("a:1,b:2", "trips", {"minPartitions": "64"})
    with pytest.raises(ValueError, match="expected kafka"):
        open_topic("kafka://a:1")


def test_offsets_are_contiguous_across_batches(spark, topic):
    for batch_id, count in enumerate((0, 20, 0, 30)):
        topic.publish(make_payload_df(spark, count), delivery=f"batch-{batch_id}")
    published_rows = topic.read(spark).orderBy("msg_offset").collect()
    assert [int(row.payload) for row in published_rows] == [*range(20), *range(30)]
    assert [row.msg_offset for row in published_rows] == list(range(50))
    assert lost_offset_ranges(topic.read(spark)).isEmpty()
    assert [
        name for name in ("batch-1", "batch-4", "1") if topic.holds(spark, name)
    ] == ["batch-1"]


def test_failed_batch_publishes_nothing(spark, topic):
    failing_df = make_payload_df(spark, 100).filter(
        "assert_true(string(payload) <> '99', 'broken') IS NULL"
    )
    with pytest.raises(Exception, match="broken"):
        topic.publish(failing_df)
    assert sorted_rows(topic.read(spark)) == []

"""Tests for ingesting text files into a topic, using synthetic trips and malformed lines."""

from __future__ import annotations

import gzip
import json
import zlib
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import substring_index
from pyspark.sql.types import LongType, StringType

from faremill.operators.lines import parse_lines
from faremill.operators.trips import with_trip_fields
from faremill.plans.ingest import (
    IngestCounts,
    ingest_files,
    quarantine_lines,
    resume_ingest,
)
from faremill.plans.ordered_ingest import ingest_in_order
from faremill.queries.ingest import publish_anomalies_as_messages
from faremill.queries.sql import expand_sql, load_sql
from faremill.schemas import FIELD_NAMES, PUBLISHED_SCHEMA
from faremill.sources.trip_files import (
    with_layouts,
    number_lines,
    read_text,
    read_trip_files,
)
from faremill.streaming.ingest import INGEST, ingest_arriving_files, published_totals
from tests.compare import assert_matches_sql, assert_same_rows, sorted_rows, run_sql
from tests.reading import measure_bytes_read
from tests.restarts import delete_last_commit
from tests.tables import HEADER, file_lines, make_line, make_trip, write_text


@pytest.fixture
def trip_files(data_dir, tmp_path):
    """Rebuild the source text files from the archived lines and return their directory."""
    lines = pq.read_table(Path(data_dir, "trip_file_lines.parquet")).to_pandas()
    (tmp_path / "files").mkdir()
    for name, rows in lines.sort_values("line_no").groupby("file_name"):
        write_text(tmp_path / "files" / name, rows.line_text)
    return str(tmp_path / "files")


def test_publishes_accepted_lines_and_counts_skipped_lines(
    spark, data_dir, trip_files, topic
):
    counts = ingest_files(spark, trip_files, topic)
    published_df = with_trip_fields(topic.read(spark), PUBLISHED_SCHEMA).select(
        *FIELD_NAMES
    )
    accepted_sql = expand_sql(
        "SELECT * EXCLUDE (file_name, line_no) FROM $accepted_lines"
    )
    assert_matches_sql(published_df, data_dir, accepted_sql)
    file_counts = run_sql(data_dir, load_sql("ingest_tally_per_file")).to_pandas()
    assert counts == IngestCounts(
        file_counts.sent_count.sum(), file_counts.skipped_count.sum()
    )


def test_payload_is_json_object_with_all_18_fields(spark, tmp_path, topic):
    gzip_path = tmp_path / "trips.tsv.gz"
    gzip_path.write_bytes(
        gzip.compress(f"{HEADER}\n{make_line(store_and_fwd_flag='é')}".encode())
    )
    ingest_files(spark, [str(gzip_path), write_text(tmp_path / "empty.tsv", [])], topic)
    (message,) = topic.read(spark).collect()
    assert list(json.loads(message.payload).items()) == list(
        make_trip(store_and_fwd_flag="é").items()
    )


def test_split_size_can_change_after_header_detection(spark, tmp_path, configure):
    write_text(tmp_path / "a.tsv", [HEADER] + [make_line()] * 300)
    write_text(
        tmp_path / "b.tsv", [f"cab\t{HEADER}"] + [f"x\t{make_line()}", HEADER] * 100
    )
    configure({"spark.sql.files.maxPartitionBytes": "5000"})
    files = read_trip_files(spark, str(tmp_path))
    configure({"spark.sql.files.maxPartitionBytes": "3000"})
    status_counts_df = parse_lines(files.lines).groupBy("status").count()
    assert sorted_rows(status_counts_df) == [
        ("accepted", 400),
        ("rejected", 100 + files.header_count),
    ]


def test_file_with_multiple_splits_is_scanned_once(spark, tmp_path, configure):
    path = write_text(
        tmp_path / "one big file, 100%.tsv", [HEADER] + [make_line()] * 100_000
    )
    configure({"spark.sql.files.maxPartitionBytes": "3m"})
    bytes_read = measure_bytes_read(
        spark, lambda: read_trip_files(spark, path).lines.count()
    )
    assert 1 <= bytes_read / Path(path).stat().st_size < 1.1


def test_detects_headers_in_files_only_spark_can_decompress(spark, tmp_path, topic):
    (tmp_path / "a.deflate").write_bytes(
        zlib.compress(f"cab\t{HEADER}\nx\t{make_line()}\nbad".encode())
    )
    assert ingest_files(spark, str(tmp_path / "a.deflate"), topic) == IngestCounts(1, 1)


def test_byte_order_mark_is_part_of_first_column_name(spark, tmp_path, topic):
    path = write_text(tmp_path / "a.tsv", ["\ufeff" + HEADER, make_line(), make_line()])
    assert ingest_files(spark, path, topic) == IngestCounts(sent=0, skipped=2)


def test_ordered_ingest_continues_offsets_and_skipped_counts_across_runs(
    spark, tables, topic, target
):
    first_run_lines = file_lines("b", [HEADER, make_line(), "bad"]) + file_lines(
        "a", [HEADER, "bad", "", make_line()]
    )
    for lines in (first_run_lines, file_lines("c", [HEADER, make_line()])):
        ingest_in_order(
            tables(trip_file_lines=lines).file_lines(), topic, target, lines_per_part=3
        )
    extra_columns = {
        "file_name": StringType(),
        "line_position": LongType(),
        "skipped_before": LongType(),
    }
    published_df = topic.read(spark, **extra_columns).select(
        "msg_offset", *extra_columns
    )
    assert sorted_rows(published_df) == [(0, "a", 4, 1), (1, "b", 2, 1), (2, "c", 2, 2)]
    assert sorted_rows(spark.read.parquet(target)) == [(0, 1), (1, 0), (2, 1)]


def test_quarantine_preserves_line_number_and_text(spark, tmp_path, target, configure):
    bad_lines = {
        3: f' "{make_line(extra=" 7d ")}"\r',
        150: "1\t2/13/2023 7:05",
        299: HEADER,
    }
    path = write_text(
        tmp_path / "a.tsv",
        [HEADER] + [bad_lines.get(n, make_line()) for n in range(2, 301)],
    )
    configure({"spark.sql.files.maxPartitionBytes": "2000"})
    quarantined_df = quarantine_lines(
        with_layouts(number_lines(read_text(spark, path))), target
    )
    assert sorted(quarantined_df.drop("file_name").collect()) == [
        (3, "extra", "bad_value", "7d", bad_lines[3]),
        (150, "dropoff_datetime", "short_line", None, bad_lines[150]),
        (299, "vendor_id", "bad_value", "VendorID", bad_lines[299]),
    ]


def test_resume_ingest_is_idempotent(spark, odd, topic):
    _, first_counts = resume_ingest(odd.file_lines(), odd.messages(), topic)
    assert (
        first_counts.sent
        == topic.read(spark).count()
        > 0
        < first_counts.already_published
    )
    remaining_df, second_counts = resume_ingest(
        odd.file_lines(), odd.messages().union(topic.read(spark)), topic
    )
    assert second_counts == IngestCounts(
        0, first_counts.skipped, first_counts.already_published + first_counts.sent
    )
    assert remaining_df.isEmpty()


def test_republished_anomalies_match_stored_rows(spark, data_dir):
    published_df = publish_anomalies_as_messages(spark, data_dir)
    stored_sql = (
        f"SELECT DISTINCT msg_offset, {', '.join(FIELD_NAMES)} FROM stored_anomalies"
    )
    assert_matches_sql(published_df.drop("payload"), data_dir, stored_sql)
    assert all(
        tuple(json.loads(row.payload)) == FIELD_NAMES for row in published_df.collect()
    )


def test_streaming_ingest_publishes_files_exactly_once_across_restarts(
    spark, tmp_path, topic, workspace
):
    input_dir = tmp_path / "inbox"

    def run_ingest():
        return ingest_arriving_files(
            spark, str(input_dir), topic, workspace, files_per_batch=1
        )

    write_text(input_dir / "a.tsv", [HEADER, make_line(), make_line(), "bad"])
    assert run_ingest() == IngestCounts(sent=2, skipped=1)
    delete_last_commit(workspace, INGEST)
    new_layout_lines = [
        f"cab\t{HEADER}",
        f"x\t{make_line(vendor_id=2, passenger_count=2.9)}",
    ]
    write_text(input_dir / "{week} [7]" / "b.tsv", new_layout_lines)
    assert run_ingest() == IngestCounts(sent=1)
    assert run_ingest() == IngestCounts()

    totals_df = published_totals(topic.read(spark, file_name=StringType()))
    assert_same_rows(
        totals_df.withColumn("file_name", substring_index("file_name", "/", -1)),
        spark.sql("VALUES ('a.tsv', 1, 2, 2, 31.5d), ('b.tsv', 2, 1, 2, 15.75d)"),
    )

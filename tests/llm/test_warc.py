"""Test that WARC files are well-formed and round-trip their pages. Pages and corruption are synthetic."""

from __future__ import annotations

import zlib
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from faremill.llm.queries import warc_round_trip
from faremill.llm.statements import ARCHIVED_RECORDS_SQL
from faremill.llm.warc import read_pages, read_records, resolve_revisits, write_archives
from faremill.llm.warc_format import parse_archive
from tests.llm.corpora import assert_matches_statement, to_multiset

URL = "http://site.test/"


def iter_gzip_members(directory):
    for path in Path(directory).glob("*.warc.gz"):
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            yield decompressor.decompress(remaining)
            assert decompressor.eof
            remaining = decompressor.unused_data


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_statement(
        warc_round_trip(spark, sample_dir), sample_dir, ARCHIVED_RECORDS_SQL
    )


def test_edge_case_pages_round_trip_with_deduplicated_payloads(
    spark, pages, target, as_if_large
):
    warc_like_payload = (
        "é\0\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n"
    )
    rows = [
        (n, URL, warc_like_payload if n % 3 else f"<p>{n}</p>") for n in range(10, 250)
    ]
    rows += [
        (1, URL, None),
        (2, URL, ""),
        (2, URL, ""),
        (None, URL, ""),
        (3, URL, "x" * 2**24),
    ]
    write_archives(
        pages([*rows, (4, None, "a"), (5, "http://é/\r\nX: y", "a")]), target
    )
    sanitized_rows = [(4, "about:blank", "a"), (5, "http://%C3%A9/%0D%0AX:%20y", "a")]
    expected = [
        (page_id, url, html or "") for page_id, url, html in rows + sanitized_rows
    ]
    assert to_multiset(read_pages(spark, target)) == to_multiset(expected)
    responses_df = (
        read_records(spark, target).filter("record_type = 'response'").select("page_id")
    )
    assert sorted(row[0] for row in responses_df.collect()) == [
        1,
        3,
        4,
        10,
        *range(12, 250, 3),
    ]


def test_record_headers_follow_warc_spec(spark, pages, target):
    rows = [
        (7, URL + "late", "hello"),
        (6, URL, "hello"),
        (8, URL, "tiny"),
        (9, URL, "tiny"),
    ]
    write_archives(
        pages(rows), target, min_payload_bytes=5, date=datetime(2024, 5, 6, tzinfo=UTC)
    )
    records = list(iter_gzip_members(target))
    assert all(
        record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n")
        for record in records
    )
    header_blocks = [
        record.decode().partition("\r\n\r\n")[0].splitlines()[1:] for record in records
    ]
    headers = [dict(line.split(": ", 1) for line in block) for block in header_blocks]
    response, revisit, *small_records = sorted(
        headers, key=lambda header: header["Faremill-Page-ID"]
    )
    assert [header["WARC-Type"] for header in small_records] == ["response"] * 2
    assert len({header["WARC-Record-ID"] for header in headers}) == 4
    assert revisit.items() >= {
        ("WARC-Type", "revisit"),
        ("WARC-Date", "2024-05-06T00:00:00Z"),
        ("WARC-Target-URI", URL + "late"),
        ("WARC-Refers-To", response["WARC-Record-ID"]),
        ("WARC-Refers-To-Target-URI", URL),
        ("WARC-Payload-Digest", "sha1:VL2MMHO4YXUKFWV63YHTWSBM3GXKSQ2N"),
    }

    orphan_revisits_df = read_records(spark, target).filter("page_id = 7")
    assert resolve_revisits(orphan_revisits_df, url=col("url")).first().original is None
    (response_bytes,) = (record for record in records if b"hello" in record)
    with pytest.raises(ValueError, match="digest"):
        list(parse_archive(response_bytes.replace(b"hello", b"jello")))
    with pytest.raises(ValueError, match="cut off"):
        list(parse_archive(response_bytes[:-6]))


def test_empty_input_writes_no_records(spark, pages, target):
    write_archives(pages([]), target)
    assert read_pages(spark, target).collect() == []

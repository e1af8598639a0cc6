"""Read and write WARC archives that deduplicate payloads using revisit records.

Only headers are shuffled by payload digest. Payloads are written without a shuffle when the
revisit record ids are small enough to broadcast, and are shuffled once otherwise.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    first,
    isnull,
    length,
    make_valid_utf8,
    md5,
    regexp_replace,
    sha1,
    struct,
    to_json,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from faremill.llm.batches import slice_by_size, to_utf8_bytes
from faremill.llm.groups import SaltedGroups
from faremill.llm.warc_format import RESPONSE, format_record, parse_archive
from faremill.operators.columns import with_computed_columns
from faremill.sources.scratch import materialize_lookup, materialize
from faremill.sources.storage import new_folder_of

_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "refers_to": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)
_BATCH_BYTES = 4 * 2**20
_GZIP_LEVEL = 4


def write_archives(
    pages: DataFrame,
    path: str,
    min_payload_bytes: int = 0,
    date: datetime | None = None,
    records_per_archive: int = 5_000,
) -> None:
    """Write one record per (page_id, url, html) row to ``.warc.gz`` files in a new directory.

    Payloads of at least ``min_payload_bytes`` are deduplicated: the smallest page_id is written as
    a response and the rest as revisits. All headers are generated, with ``date`` or the current
    time. Each record is a separate gzip member, and the directory ``path`` is created atomically.

    Null html becomes an empty payload, and payloads are never truncated. A missing URL becomes
    ``about:blank``; whitespace, control and non-ASCII characters in URLs are percent-encoded. A row
    with a null id is chosen as the response only if no row with an id shares its payload. Duplicate
    rows are all written, with the same record id. Empty input produces a directory with no records.
    """
    hashed = pages.select(
        col("page_id").cast("long"), "url", to_utf8_bytes("html").alias("payload")
    )
    hashed = with_computed_columns(
        hashed, digest=sha1("payload"), payload_bytes=length("payload")
    )
    records = hashed.withColumn("record_id", _record_id())
    headers = records.where(col("payload_bytes") >= min_payload_bytes).drop("payload")
    revisits = materialize(_find_revisits(materialize(headers)))
    responses = records.join(
        materialize_lookup(revisits.select("record_id")), "record_id", "anti"
    )
    warc_date = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_size(
                pc.binary_length(batch["payload"]).fill_null(0).to_numpy()
            ):
                lines = [
                    _serialize_as_line(format_record(page, warc_date))
                    for page in batch[chunk].to_pylist()
                ]
                yield pa.record_batch({"line": lines})

    lines = responses.unionByName(revisits, allowMissingColumns=True)
    lines = lines.mapInArrow(compress_batches, "line binary").select(
        col("line").cast("string")
    )
    with new_folder_of(pages.sparkSession, path, ".warc.gz") as staging_path:
        lines.write.option("maxRecordsPerFile", records_per_archive).text(
            staging_path, lineSep="\0"
        )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the response and revisit records from a directory of archives.

    Each archive is read in full by a single task. The columns are record_id, record_type, page_id,
    url, refers_to (a record id), payload_digest and payload, which is null for revisits. A corrupt
    record fails the job.
    """

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for content in (content for batch in batches for content in batch["content"]):
            buffer, buffer_bytes = [], 0
            for record in parse_archive(content.as_py()):
                buffer.append(record)
                if (
                    buffer_bytes := buffer_bytes + len(record["payload"] or b"")
                ) >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
                    buffer, buffer_bytes = [], 0
            yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)

    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(path)
    )
    return files.select("content").mapInArrow(
        parse_batches, from_arrow_schema(_RECORD_SCHEMA)
    )


def resolve_revisits(records: DataFrame, /, **fields: Column) -> DataFrame:
    """Replace each record's payload with an ``original`` struct of ``fields`` from its response.

    A response resolves to itself, and a revisit whose response is missing resolves to null. Only
    the requested fields are shuffled, and keys are salted to avoid skew from frequent payloads.
    """
    is_response = col("record_type") == RESPONSE
    values = struct(*(value.alias(name) for name, value in fields.items()))
    target = when(~is_response, col("refers_to"))
    keyed = records.withColumns(
        {"target": coalesce(target, "record_id"), "own": when(is_response, values)}
    )
    groups = SaltedGroups(materialize(keyed.drop("payload")), ["target"], "record_id")
    originals = groups.summarise(original=first("own", ignorenulls=True))
    return groups.spread(originals).drop("target", "own")


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read (page_id, url, html) rows from a directory of archives, resolving revisit payloads."""
    html = make_valid_utf8(col("payload").cast("string"))
    resolved = resolve_revisits(read_records(spark, path), html=html)
    return resolved.select("page_id", "url", "original.html")


def _record_id() -> Column:
    """Build a deterministic name-based UUID, so that task retries produce the same record ids."""
    name_hash = md5(to_json(struct("page_id", "url", "digest")))
    return regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _find_revisits(headers: DataFrame) -> DataFrame:
    groups = SaltedGroups(headers, ["digest", "payload_bytes"], "record_id")
    first_record = F.min(struct(isnull("page_id"), "page_id", "record_id", "url"))
    joined = groups.spread(groups.summarise(first=first_record))
    return joined.where(col("record_id") != col("first.record_id")).select(
        *headers.columns,
        col("first.record_id").alias("refers_to"),
        col("first.url").alias("original_url"),
    )


def _serialize_as_line(record: bytes) -> bytes:
    """Gzip a record and drop the trailing zero byte, which the writer restores as line separator.

    This lets Spark's text writer produce archives on any file system and safely under retries. A
    gzip member ends with the high byte of its uncompressed size; if that byte is nonzero, an empty
    member is appended.
    """
    member = gzip.compress(record, _GZIP_LEVEL, mtime=0)
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]

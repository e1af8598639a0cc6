"""Read tab-separated trip files as lines, each tagged with its file's column ``layout``.

Every file has its own header, and quotes wrap whole lines instead of cells, so Spark's CSV
reader cannot be used. Files are read as splittable text instead. Headers are read first to
build each file's layout, which maps each of the 18 trip fields to its column index.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    count_if,
    lit,
    min_by,
    monotonically_increasing_id,
    nullifzero,
    reverse,
    size,
    struct,
    transform,
    when,
)

from faremill.functions.text import split_cells, unquote_line
from faremill.schemas import TRIP_FIELDS
from faremill.sources.first_lines import first_line
from faremill.sources.scratch import materialize_lookup, materialize
from faremill.sources.spreading import get_parsing_tasks
from faremill.sources.storage import ensure_folder
from faremill.sources.tally import ObservedMetrics

# Split on line feeds only, so that quarantined lines keep their carriage returns.
_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}

_LISTING_SCHEMA = "path string, modificationTime timestamp, length long, content binary"

# Files with this layout are left out of the layout lookup to keep it small enough to broadcast.
_DEFAULT_LAYOUT = list(range(len(TRIP_FIELDS)))


@dataclass(frozen=True)
class FileLines:
    """All lines of a set of files, plus the count of non-blank headers, which parse as invalid rows."""

    lines: DataFrame
    header_count: int


def read_text(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read raw lines from the given files, folders or globs. ``file_name`` is the file's URI."""
    return spark.read.text(_as_list(paths), **_TEXT_OPTIONS).select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("split_start"),
        col("value").alias("line_text"),
    )


def watch_files(spark: SparkSession, folder: str, files_per_batch: int) -> DataFrame:
    """Stream the ``path`` of each new file in a folder without opening the files."""
    ensure_folder(spark, folder)
    reader = spark.readStream.format("binaryFile").schema(_LISTING_SCHEMA)
    reader = reader.options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    )
    # By default, Spark skips files more than a week older than the newest one it has seen.
    return reader.option("maxFileAge", "36500d").load(folder).select("path")


def get_batch_paths(batch_df: DataFrame) -> list[str]:
    """Return the paths in a `watch_files` micro-batch, with glob characters escaped."""
    return [re.sub(r"[][{}*?\\]", r"\\\g<0>", row.path) for row in batch_df.collect()]


def read_trip_files(spark: SparkSession, paths: str | Sequence[str]) -> FileLines:
    """Read lines from the given files, folders or globs, and attach each file's layout.

    Each file is opened once for its header and scanned once for its text. If Arrow does not
    support the file system or compression codec, the headers are found with a second scan.
    """
    raw_lines = read_text(spark, paths)
    files = spark.read.format("binaryFile").load(
        _as_list(paths), recursiveFileLookup=True
    )
    files = files.select(col("_metadata.file_path").alias("file_name"))
    custom_layouts, metrics = _find_custom_layouts(
        files.withColumn("header", first_line("file_name"))
    )
    if metrics["unread"]:
        custom_layouts, metrics = _find_custom_layouts(_scan_for_headers(raw_lines))

    lines = raw_lines.drop("split_start")
    if num_partitions := get_parsing_tasks(spark):
        lines = lines.repartition(num_partitions)
    lines = lines.join(custom_layouts, "file_name", "left")
    layout = coalesce("layout", lit(_DEFAULT_LAYOUT))
    return FileLines(lines.withColumn("layout", layout), metrics["headers"])


def number_lines(raw_lines: DataFrame) -> DataFrame:
    """Return ``file_name, line_no, line_text`` for jobs that need line numbers.

    A line number is the line's position in its split plus the line counts of the file's earlier
    splits, which avoids shuffling a whole file into one task. The input is materialized first
    so that the splits stay stable.
    """
    raw_lines = materialize(
        raw_lines.withColumn("row_id", monotonically_increasing_id())
    )
    split_keys = ["file_name", "split_start"]
    split_stats = raw_lines.groupBy(*split_keys).agg(
        count("*").alias("lines"), F.max("row_id").alias("last_id")
    )
    last_line_no = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("split_start")
    )
    shifts = split_stats.select(
        *split_keys, (last_line_no - col("last_id")).alias("shift")
    )
    return raw_lines.join(materialize_lookup(shifts), split_keys).select(
        "file_name", (col("row_id") + col("shift")).alias("line_no"), "line_text"
    )


def with_layouts(lines: DataFrame) -> DataFrame:
    """Add ``layout`` and ``is_header`` to numbered lines. A file's header has its lowest ``line_no``."""
    headers = _extract_headers(lines).withColumnRenamed("line_no", "header_no")
    default_layout = lit(_DEFAULT_LAYOUT)
    custom_headers = materialize_lookup(
        headers.filter((col("layout") != default_layout) | (col("header_no") != 1))
    )
    return lines.join(custom_headers, "file_name", "left").select(
        *lines.columns,
        coalesce("layout", default_layout).alias("layout"),
        (col("line_no") == coalesce("header_no", lit(1))).alias("is_header"),
    )


def _as_list(paths: str | Sequence[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def _find_custom_layouts(headers: DataFrame) -> tuple[DataFrame, ObservedMetrics]:
    """Return the files with a non-default layout, and counts of non-blank and unread headers."""
    header = col("header")
    metrics = ObservedMetrics(
        headers=count_if(unquote_line(header) != ""), unread=count_if(header.isNull())
    )
    layouts = metrics.watch(headers).select(
        "file_name", _layout_from_header(split_cells(header)).alias("layout")
    )
    return (
        materialize_lookup(layouts.filter(col("layout") != lit(_DEFAULT_LAYOUT))),
        metrics,
    )


def _scan_for_headers(raw_lines: DataFrame) -> DataFrame:
    # A single task reads each split in order, so the lowest monotonic ID marks its first line.
    lines = raw_lines.filter(col("split_start") == 0).withColumn(
        "id", monotonically_increasing_id()
    )
    return lines.groupBy("file_name").agg(min_by("line_text", "id").alias("header"))


def _extract_headers(lines: DataFrame) -> DataFrame:
    """Return the ``line_no`` and ``layout`` of each file's lowest-numbered line.

    If a header lacks the first trip field, every line fails on that field, so only lines that
    contain its name are header candidates. A file's other lines collapse into one row in a hash
    aggregation; selecting the first line from all of the text would require a sort.
    """
    line_text = col("line_text")
    candidate = when(line_text.contains(TRIP_FIELDS[0].header), line_text).alias(
        "header"
    )
    header_candidates = lines.groupBy("file_name", candidate).agg(
        F.min("line_no").alias("line_no")
    )
    first_line = F.min(struct("line_no", "header")).alias("first")
    headers = (
        header_candidates.groupBy("file_name")
        .agg(first_line)
        .select("file_name", "first.*")
    )
    return headers.withColumn(
        "layout", _layout_from_header(split_cells(col("header")))
    ).drop("header")


def _layout_from_header(header_names: Column) -> Column:
    """Map each trip field to the index of its last occurrence in the header, or null if missing."""
    expected_names = lit([field.header for field in TRIP_FIELDS])
    return transform(
        expected_names,
        lambda name: size(header_names)
        - nullifzero(array_position(reverse(header_names), name)),
    )

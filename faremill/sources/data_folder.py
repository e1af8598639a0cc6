"""Access to a directory of the project's five tables, in either the archive or the live layout."""

from __future__ import annotations

import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from faremill.schemas import FILE_LINE_SCHEMA
from faremill.sources.spreading import get_parsing_tasks
from faremill.sources.storage import exists
from faremill.sources.stores import read_anomalies, read_trips
from faremill.sources.topics import FolderTopic
from faremill.sources.trip_files import with_layouts, number_lines, read_text
from faremill.sources.zones import read_zone_csv, read_zone_table

_ARCHIVE_SUFFIX = ".parquet"

# Maps each archive table name to the relative path that the live jobs use for the same data.
_LIVE_TABLE_PATHS = {
    "trip_file_lines": "files",
    "trip_messages": "topic",
    "zone_lookup": "zones.csv",
    "stored_trips": "joined",
    "stored_anomalies": "anomalies",
}


@dataclass(frozen=True)
class DataFolder:
    """Readers for the tables under ``root``."""

    spark: SparkSession
    root: str

    def path(self, table: str) -> str:
        """Resolve a table's path, trying ``<table>.parquet`` first and then its live path."""
        candidates = table + _ARCHIVE_SUFFIX, _LIVE_TABLE_PATHS[table]
        for name in candidates:
            if exists(self.spark, path := posixpath.join(self.root, name)):
                return path
        raise FileNotFoundError(f"{self.root} holds neither {' nor '.join(candidates)}")

    def trips(self) -> DataFrame:
        """Read the normal trips written by the stream, including their zone names."""
        return read_trips(self.spark, self.path("stored_trips"))

    def anomalies(self) -> DataFrame:
        """Read the anomalous trips written by the stream."""
        return read_anomalies(self.spark, self.path("stored_anomalies"))

    def trips_and_anomalies(self) -> DataFrame:
        """Return the union of both stored tables; anomalies have null zone names."""
        return self.trips().unionByName(self.anomalies(), allowMissingColumns=True)

    def zones(self) -> DataFrame:
        """Read the current zone lookup table."""
        path = self.path("zone_lookup")
        reader = read_zone_table if path.endswith(_ARCHIVE_SUFFIX) else read_zone_csv
        return reader(self.spark, path)

    def topic(self) -> FolderTopic:
        """Return the topic with the configured parsing parallelism."""
        return FolderTopic(
            self.path("trip_messages"), partitions=get_parsing_tasks(self.spark)
        )

    def messages(self) -> DataFrame:
        """Read all messages in the topic."""
        return self.topic().read(self.spark)

    def file_lines(self) -> DataFrame:
        """Read trip file lines, each with its line number and its file's column layout."""
        path = self.path("trip_file_lines")
        if path.endswith(_ARCHIVE_SUFFIX):
            numbered_df = self.spark.read.schema(FILE_LINE_SCHEMA).parquet(path)
        else:
            numbered_df = number_lines(read_text(self.spark, path))
        lines = with_layouts(numbered_df)
        num_tasks = get_parsing_tasks(self.spark)
        return (
            lines.repartition(num_tasks, "file_name", "line_no") if num_tasks else lines
        )

"""A revenue report that is updated incrementally, without rescanning historical data."""

from __future__ import annotations

import posixpath
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, expr, shiftright, zeroifnull

from faremill.analytics.revenue import (
    merge_revenue_totals,
    format_revenue_report,
    revenue_totals,
)
from faremill.operators.trips import extract_normal_trips
from faremill.operators.zones import with_zone_names
from faremill.plans.reports import write_borough_report
from faremill.schemas import CORE_SCHEMA
from faremill.sources.scratch import materialize_lookup, materialize
from faremill.sources.storage import exists, list_names, new_folder
from faremill.sources.topics import partition_of

_OFFSET_RANGE_SCHEMA = pa.schema({"first": pa.int64(), "last": pa.int64()})


@dataclass(frozen=True)
class RevenueLedger:
    """Unrounded totals per borough under ``path``: one entry for the history and one per update.

    Each update commits its totals atomically with the offsets it processed, so updates are
    idempotent and may overlap or arrive out of order. Contiguous offsets are stored as ranges,
    which later updates push down into their scan; the rest are stored in 64-bit bitmap words.
    """

    spark: SparkSession
    path: str

    def add_history(self, trips: DataFrame) -> None:
        """Save the totals of stored trips. History can be added only once per ledger."""
        with new_folder(
            self.spark, posixpath.join(self.path, "history")
        ) as staging_path:
            revenue_totals(trips).write.parquet(posixpath.join(staging_path, "totals"))

    def add_messages(self, messages: DataFrame, zones: DataFrame) -> None:
        """Add the normal trips in ``messages`` that no previous update has counted."""
        update_id = len(self._updates())
        new_messages = materialize(self.unhandled(messages))
        trips = with_zone_names(
            extract_normal_trips(new_messages, schema=CORE_SCHEMA), zones, ends=["pu"]
        )
        ranges = _merge_ranges(
            [*self._ranges(), *_find_contiguous_ranges(new_messages)]
        )
        sparse_offsets = _exclude_offset_ranges(new_messages, ranges).groupBy(
            _bitmap_word_index()
        )
        tables = {
            "totals": revenue_totals(trips),
            "offsets": sparse_offsets.agg(bit_or(_bitmap_bit_mask()).alias("counted")),
            "ranges": self.spark.createDataFrame(
                pa.Table.from_pylist(
                    [
                        dict(zip(_OFFSET_RANGE_SCHEMA.names, bounds))
                        for bounds in ranges
                    ],
                    _OFFSET_RANGE_SCHEMA,
                )
            ),
        }
        with new_folder(
            self.spark, posixpath.join(self.path, f"update-{update_id:09d}")
        ) as staging_path:
            for name, df in tables.items():
                df.write.parquet(posixpath.join(staging_path, name))

    def unhandled(self, messages: DataFrame) -> DataFrame:
        """Return the messages that no update has processed."""
        if not self._updates():
            return messages
        offsets = self.spark.read.parquet(
            posixpath.join(self.path, "update-*", "offsets")
        )
        bitmap = materialize_lookup(
            offsets.groupBy("word").agg(bit_or("counted").alias("counted"))
        )
        candidates = _exclude_offset_ranges(messages, self._ranges()).select(
            "*", _bitmap_word_index()
        )
        is_new = zeroifnull("counted").bitwiseAND(_bitmap_bit_mask()) == 0
        return (
            candidates.join(bitmap, "word", "left")
            .filter(is_new)
            .select(*messages.columns)
        )

    def write_report(self, target: str) -> DataFrame:
        """Write the revenue report over all entries as CSV and return its rows."""
        totals = self.spark.read.parquet(
            posixpath.join(self.path, "{history,update-*}", "totals")
        )
        return write_borough_report(
            format_revenue_report(merge_revenue_totals(totals)), "total_revenue", target
        )

    def _updates(self) -> list[str]:
        return list_names(self.spark, self.path, "update-*")

    def _ranges(self) -> list[tuple[int, int]]:
        """Return the offset ranges processed so far, typically one per partition.

        Each update stores the full list, so only the latest update is read.
        """
        paths = [
            posixpath.join(self.path, name, "ranges") for name in self._updates()[-1:]
        ]
        if not paths or not exists(self.spark, paths[0]):
            return []
        return [tuple(row) for row in self.spark.read.parquet(*paths).collect()]


def _find_contiguous_ranges(messages: DataFrame) -> list[tuple[int, int]]:
    """Return the first and last offset of each topic partition whose offsets have no gaps."""
    bounds = F.min("msg_offset"), F.max("msg_offset")
    partition_stats = (
        messages.groupBy(partition_of("msg_offset"))
        .agg(*bounds, F.count("*"))
        .collect()
    )
    return [
        (first, last)
        for _, first, last, count in partition_stats
        if count == last - first + 1
    ]


def _merge_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged = []
    for first, last in sorted(ranges):
        is_adjacent = merged and merged[-1][1] + 1 == first
        merged.append((merged.pop()[0] if is_adjacent else first, last))
    return merged


def _exclude_offset_ranges(
    messages: DataFrame, ranges: list[tuple[int, int]]
) -> DataFrame:
    predicates = (
        f"(msg_offset < {first}L OR msg_offset > {last}L)" for first, last in ranges
    )
    return messages.filter(" AND ".join(["true", *predicates]))


def _bitmap_word_index() -> Column:
    return shiftright("msg_offset", 6).alias("word")


def _bitmap_bit_mask() -> Column:
    return expr("shiftleft(1L, cast(msg_offset & 63 AS int))")

"""Write reports as sorted CSV files with a header row."""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from faremill.sources.storage import replaced_file
from faremill.sources.tally import ObservedMetrics

REPORT_FILE = "report.csv"

# RFC 4180 quoting: embedded quotes are doubled, and there is no other escape character.
STANDARD_QUOTING = {"escape": '"', "charToEscapeQuoteEscaping": '"'}

_CSV_OPTIONS = {
    **STANDARD_QUOTING,
    "header": True,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv_report(
    report: DataFrame,
    out_dir: str,
    order_by: Sequence[Column | str],
    metrics: ObservedMetrics | None = None,
) -> DataFrame:
    """Write an aggregated report to ``report.csv`` in ``out_dir`` and return the written rows.

    Any existing report is replaced atomically, and other files in the directory are left
    untouched. Only the final aggregated rows are shuffled into a single partition.
    """
    spark = report.sparkSession
    path = posixpath.join(out_dir, REPORT_FILE)
    sorted_df = report.repartition(1).sortWithinPartitions(*order_by)
    with replaced_file(spark, path) as staging_path:
        (metrics.watch(sorted_df) if metrics else sorted_df).write.csv(
            staging_path, **_CSV_OPTIONS
        )
    return spark.read.schema(report.schema).csv(path, multiLine=True, **_CSV_OPTIONS)

"""Intermediate tables stored in the shared checkpoint directory so they survive executor loss."""

from __future__ import annotations

import posixpath
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, when

from faremill.session import overridden
from faremill.sources.storage import TempFolder, size_in_bytes

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
BROADCAST_LIMIT_KEY = "spark.faremill.broadcastLimitBytes"
_DEFAULT_BROADCAST_LIMIT = 32 * 2**20

_scratch_scope: ContextVar[TempFolder | None] = ContextVar(
    "scratch_scope", default=None
)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables created within the block on exit.

    Tables created outside any scope are retained, because a DataFrame may still need to read them.
    """
    temp_dir = TempFolder(_get_scratch_root(spark), "faremill")
    token = _scratch_scope.set(temp_dir)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        temp_dir.remove(spark)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new unique path under the shared checkpoint directory."""
    scope = _scratch_scope.get()
    base_dir = (
        scope.path if scope else posixpath.join(_get_scratch_root(spark), "faremill")
    )
    return posixpath.join(base_dir, f"{prefix}-{uuid.uuid4().hex}")


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and read them back to avoid recomputation and truncate lineage."""
    spark = rows.sparkSession
    path = scratch_path(spark, "table")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_split(
    rows: DataFrame, condition: Column
) -> tuple[DataFrame, DataFrame]:
    """Materialize ``rows`` as two DataFrames: those matching ``condition``, and all others.

    Both are written in one pass, and partition pruning ensures each scans only its own files.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, "tables")
    tagged_df = rows.withColumn("saved_side", when(condition, 0).otherwise(1))
    # Concurrent writers let a task keep both files open and skip sorting by the partition column.
    with overridden(spark, {"spark.sql.maxConcurrentOutputFileWriters": "3"}):
        tagged_df.write.partitionBy("saved_side").parquet(path)
    saved_df = spark.read.schema(tagged_df.schema).parquet(path)
    matched_df, unmatched_df = (
        saved_df.filter(col("saved_side") == side).drop("saved_side") for side in (0, 1)
    )
    return matched_df, unmatched_df


def broadcast_if_small(df: DataFrame, path: str) -> DataFrame:
    """Add a broadcast hint to ``df`` if its source files at ``path`` are within the size limit."""
    return broadcast(df) if _is_broadcastable(df.sparkSession, path) else df


def materialize_lookup(rows: DataFrame) -> DataFrame:
    """Materialize ``rows``, whose size is data-dependent, for a join with a much larger table.

    The result is broadcast if its size on disk is within the limit. Otherwise Spark uses a shuffle
    join. Since this side is then a plain scan, adaptive query execution can split skewed
    partitions, which it cannot do when the join input comes directly from an aggregation.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, "lookup")
    # Disable compression and dictionary encoding so the file size reflects the actual data size.
    rows.write.option("parquet.enable.dictionary", "false").parquet(
        path, compression="none"
    )
    return broadcast_if_small(spark.read.schema(rows.schema).parquet(path), path)


def _is_broadcastable(spark: SparkSession, path: str) -> bool:
    limit_bytes = int(
        spark.conf.get(BROADCAST_LIMIT_KEY, str(_DEFAULT_BROADCAST_LIMIT))
    )
    return size_in_bytes(spark, path) <= limit_bytes


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return Path(_get_process_temp_dir().name).as_uri()


@cache
def _get_process_temp_dir() -> tempfile.TemporaryDirectory:
    """Return the fallback scratch directory for local mode, which is deleted on process exit."""
    return tempfile.TemporaryDirectory(prefix="faremill-", ignore_cleanup_errors=True)

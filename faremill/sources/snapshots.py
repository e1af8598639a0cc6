"""A summary table that supports concurrent reads while a stream rewrites it."""

from __future__ import annotations

import posixpath
from collections import deque
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct

from faremill.sources.storage import TempFolder, list_names, new_folder

_RETAINED_SNAPSHOTS = 3


class SnapshotTable:
    """A table stored as versioned Parquet snapshots under ``path``; the highest version is current.

    Snapshots are committed atomically, so readers and restarted jobs never see a partial one. Each
    writer retains its latest three snapshots and deletes only older ones that it wrote itself.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._written: deque[TempFolder] = deque()

    def read(self) -> DataFrame:
        """Read the latest snapshot, which remains readable through the next two writes."""
        snapshots = self._snapshots()
        if not snapshots:
            raise FileNotFoundError(f"{self.path} holds no snapshot")
        return self.spark.read.parquet(posixpath.join(self.path, snapshots[-1]))

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table by writing ``rows`` as a new snapshot."""
        version = 1 + max(
            (int(name.split("-")[1]) for name in self._snapshots()), default=0
        )
        snapshot = TempFolder(self.path, f"snapshot-{version:012d}")
        with new_folder(self.spark, snapshot.path) as staging_path:
            rows.write.parquet(staging_path)
        self._written.append(snapshot)
        if len(self._written) > _RETAINED_SNAPSHOTS:
            self._written.popleft().remove(self.spark)

    def upsert(self, updates_df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``updates_df`` into the table, matching on ``keys``. This is idempotent."""
        if not self._snapshots():
            self.replace(updates_df)
            return
        current_df = self.read().withColumn("is_change", lit(False))
        combined_df = updates_df.withColumn("is_change", lit(True)).unionByName(
            current_df
        )
        latest_row = max_by(struct(*updates_df.columns), "is_change")
        self.replace(
            combined_df.groupBy(*keys)
            .agg(latest_row.alias("newest"))
            .select("newest.*")
        )

    def _snapshots(self) -> list[str]:
        return list_names(self.spark, self.path, "snapshot-*")

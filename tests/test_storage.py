"""Tests that writes are atomic and that a run deletes only the files it created."""

from __future__ import annotations

import os
from pathlib import Path
from urllib.parse import urlsplit

import pyarrow as pa
import pytest
from pyspark.sql.functions import desc, raise_error

from faremill.sources.csv_reports import write_csv_report
from faremill.sources.scratch import CHECKPOINT_DIR_KEY, materialize, scratch_scope
from faremill.sources.snapshots import SnapshotTable
from faremill.sources.storage import new_folder
from tests.compare import assert_same_rows, sorted_rows
from tests.tables import SPECIAL_CHAR_NAMES


def test_failed_write_leaves_no_partial_output(spark, tmp_path, target):
    with pytest.raises(KeyboardInterrupt), new_folder(spark, target) as staging_path:
        spark.range(3).write.parquet(staging_path)
        raise KeyboardInterrupt
    assert os.listdir(tmp_path) == []


def test_existing_directory_is_not_overwritten(spark, tmp_path):
    with pytest.raises(FileExistsError), new_folder(spark, str(tmp_path)):
        pass


def test_report_is_replaced_only_on_successful_write(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for row_count in (3, 2):
        write_csv_report(spark.range(row_count), str(tmp_path), [desc("id")])
    with pytest.raises(Exception, match="broken"):
        failing_df = spark.range(5).withColumn(
            "note", raise_error("broken").cast("string")
        )
        write_csv_report(failing_df, str(tmp_path), ["id"])
    assert (tmp_path / "report.csv").read_text() == "id\n1\n0\n"
    assert sorted(path.name for path in tmp_path.glob("[!.]*")) == [
        "notes.txt",
        "report.csv",
    ]


def test_csv_report_round_trips_special_characters(spark, target):
    arrow_table = pa.table(
        {"borough": SPECIAL_CHAR_NAMES, "trip_count": range(len(SPECIAL_CHAR_NAMES))}
    )
    report_df = spark.createDataFrame(arrow_table)
    assert_same_rows(write_csv_report(report_df, target, ["borough"]), report_df)


def test_scratch_scope_deletes_only_its_own_tables(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_DIR_KEY))
    entries_before = set(checkpoint_dir.iterdir())
    with scratch_scope(spark):
        outer_df = materialize(spark.range(3))
        with scratch_scope(spark):
            inner_df = materialize(spark.range(3))
        files = [Path(urlsplit(df.inputFiles()[0]).path) for df in (outer_df, inner_df)]
        assert all(file.is_relative_to(checkpoint_dir) for file in files)
        assert [file.exists() for file in files] == [True, False]
    assert set(checkpoint_dir.iterdir()) == entries_before


def test_snapshot_table_upserts_and_prunes_only_its_own_snapshots(spark, target):
    SnapshotTable(spark, target).replace(
        spark.sql("VALUES (NULL, 0), (1, 0) AS t(key, value)")
    )
    table = SnapshotTable(spark, target)
    for key, value in [("1", 1), ("2", 2), ("2", 2), ("int(NULL)", 3)]:
        table.upsert(spark.sql(f"SELECT {key} AS key, {value} AS value"), ["key"])
    assert sorted_rows(table.read()) == [(1, 1), (2, 2), (None, 3)]
    assert sorted(int(name.split("-")[1]) for name in os.listdir(target)) == [
        1,
        3,
        4,
        5,
    ]

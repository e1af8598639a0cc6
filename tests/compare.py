"""Helpers for comparing query results regardless of row order."""

from __future__ import annotations

import math
from collections.abc import Callable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tests.tables import SCHEMAS


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement with in-process DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        # Load tables instead of views: DuckDB relies on Parquet statistics, which exclude NaN.
        for table in SCHEMAS:
            connection.read_parquet(str(Path(data_dir, f"{table}.parquet"))).create(
                table
            )
        return connection.sql(statement).to_arrow_table()


def sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return rows in a deterministic order, with NaN replaced by a string so it compares equal."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = zip(*(column.to_pylist() for column in table.columns))
    rows = [tuple("NaN" if value != value else value for value in row) for row in rows]
    return sorted(rows, key=_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that rows match in any order, tolerating rounding error in sums of doubles."""
    actual_rows = sorted_rows(actual)
    expected_rows = sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"[:2000]
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(result: DataFrame, data_dir: str, statement: str) -> None:
    actual = result.toArrow()
    expected = run_sql(data_dir, statement)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def evaluate_column_function(
    spark: SparkSession, function: Callable, values: list, data_type: str
) -> list:
    """Apply a column function to each value and return the results in input order."""
    df = spark.createDataFrame(pa.table({"value": pa.array(values, data_type)}))
    return [row[0] for row in df.select(function(df.value)).collect()]


def _sort_key(row: tuple) -> list[str]:
    return [
        f"{value + 0:.6e}" if isinstance(value, float) else repr(value) for value in row
    ]


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-11)
    return actual == expected

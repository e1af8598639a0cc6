"""Helpers for adding expensive columns without re-evaluating them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Append the fields of ``struct`` as columns that are computed once per row.

    Catalyst pushes a filter below a projection by substituting the projected expression for
    every reference in the predicate, so filtering on decoded fields would parse each payload
    about twenty times. Filters on a generator's output are not pushed down, so a single-row
    ``inline`` ensures one evaluation.
    """
    return rows.select("*", inline(array(struct)))


def with_computed_columns(rows: DataFrame, **columns: Column) -> DataFrame:
    """Append named columns that are computed once per row. See `with_struct_fields`."""
    return with_struct_fields(
        rows, F.struct(*(value.alias(name) for name, value in columns.items()))
    )

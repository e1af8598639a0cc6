"""Parse and validate the lines of trip files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, get, isnull, lit, when

from faremill.functions.text import parse_decimal, parse_integer, split_cells, strip
from faremill.operators.columns import with_computed_columns
from faremill.schemas import FIELD_NAMES, TRIP_FIELDS, CellFormat, TripField

HEADER = "header"
BLANK = "blank"
ACCEPTED = "accepted"
REJECTED = "rejected"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add each line's ``cells``, its 18 typed fields, its first ``failure`` and its ``status``.

    ``lines`` must have the ``layout`` column from `faremill.sources.trip_files`. A missing or
    invalid field is null and marks the line ``rejected``. Other lines are ``blank`` or
    ``accepted``, or ``header`` if ``is_header`` is set. Decimals keep double precision until the
    message is decoded.
    """
    # Use separate projections; a single generated method would be too large for the JVM to compile.
    cells = {f"{name}_cell": _get_cell(index) for index, name in enumerate(FIELD_NAMES)}
    tokenized = with_computed_columns(lines, cells=split_cells(col("line_text")))
    extracted = with_computed_columns(tokenized, **cells)
    values = {
        field.name: _parse_field(field, col(cell))
        for field, cell in zip(TRIP_FIELDS, cells)
    }
    typed = with_computed_columns(extracted, **values).drop(*cells)

    failures = (when(isnull(name), index) for index, name in enumerate(FIELD_NAMES))
    status = (
        when(col("is_header") if "is_header" in lines.columns else lit(False), HEADER)
        .when(col("cells") == lit([""]), BLANK)
        .when(isnull("failure"), ACCEPTED)
        .otherwise(REJECTED)
    )
    return typed.withColumn("failure", coalesce(*failures)).withColumn("status", status)


def has_status(status: str) -> Column:
    """Check whether a parsed line has the given status."""
    return col("status") == status


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return rejected lines with their line number, raw text, first invalid field and reason.

    ``reason`` is ``no_column`` if the header lacks the field, ``short_line`` if the line
    ends before its cell, and otherwise ``bad_value``, with the cell as ``bad_text``.
    """
    failure = col("failure")
    reason = (
        when(get("layout", failure).isNull(), "no_column")
        .when(_get_cell(failure).isNull(), "short_line")
        .otherwise("bad_value")
    )
    return parsed.filter(has_status(REJECTED)).select(
        "file_name",
        "line_no",
        get(lit(list(FIELD_NAMES)), failure).alias("bad_field"),
        reason.alias("reason"),
        strip(_get_cell(failure)).alias("bad_text"),
        "line_text",
    )


def count_lines_per_file(parsed: DataFrame) -> DataFrame:
    """Count each file's total, blank, sent and skipped lines. The total includes the header."""
    return parsed.groupBy("file_name").agg(
        count("*").alias("line_count"),
        count_if(has_status(BLANK)).alias("blank_count"),
        count_if(has_status(ACCEPTED)).alias("sent_count"),
        count_if(has_status(REJECTED)).alias("skipped_count"),
    )


def _get_cell(field_index: Column | int) -> Column:
    return get("cells", get("layout", field_index))


def _parse_field(field: TripField, cell: Column) -> Column:
    if field.form is CellFormat.TEXT:
        return strip(cell)
    if field.form is CellFormat.INTEGER:
        return parse_integer(cell)
    if field.form is CellFormat.TRUNCATED_DECIMAL:
        return parse_decimal(cell).try_cast("int")
    if field.default is None:
        return parse_decimal(cell)
    return when(cell != "", parse_decimal(cell)).otherwise(field.default)

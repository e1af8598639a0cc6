"""Column expressions for parsing trip file text and normalizing zone names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import btrim, coalesce, length, lit, nullif, split, when

UNKNOWN = "Unknown"

_WHITESPACE = " \t\n\x0b\x0c\r"
_INTEGER_PATTERN = r"\A\s*+[+-]?\d++\s*+\z"
_DECIMAL_PATTERN = r"\A\s*+[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|(?i:nan|infinity|inf))\s*+\z"


def strip(text: Column) -> Column:
    """Trim ASCII whitespace; SQL's ``trim`` would leave tabs and carriage returns."""
    return btrim(text, lit(_WHITESPACE))


def unquote_line(line: Column) -> Column:
    """Trim a line and remove the enclosing quotes added by spreadsheet exports."""
    line = strip(line)
    is_quoted = line.startswith('"') & line.endswith('"')
    return when(is_quoted, line.substr(lit(2), length(line) - 2)).otherwise(line)


def split_cells(line: Column) -> Column:
    """Split a line on tabs. Quotes within the line are treated as literal characters."""
    return split(unquote_line(line), "\t")


def parse_integer(text: Column) -> Column:
    """Parse an optionally signed 32-bit integer; return null otherwise, including for ``1.0``."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def parse_decimal(text: Column) -> Column:
    """Parse a decimal number, ``nan`` or ``inf`` as a double; return null for anything else.

    A plain cast would also accept Java literals (``7d``, ``0x1p3``). The only valid input
    that the cast rejects is a signed ``nan``, hence the NaN fallback.
    """
    value = coalesce(text.try_cast("double"), lit(float("nan")))
    return when(text.rlike(_DECIMAL_PATTERN), value)


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def or_unknown(name: Column | str) -> Column:
    """Replace null or empty names with ``Unknown``, leaving other values unchanged."""
    return coalesce(empty_to_null(name), lit(UNKNOWN))

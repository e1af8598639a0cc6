"""Column expressions for numeric measures and monetary amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    floor,
    isnan,
    lit,
    signum,
    when,
)


def or_zero(measure: Column | str) -> Column:
    """Return the measure as a double, replacing null with 0."""
    return coalesce(measure, lit(0.0))


def is_finite(measure: Column | str) -> Column:
    """Return whether a value is neither NaN nor infinite, or null for null input."""
    return F.abs(measure) < float("inf")


def exceeds(measure: Column, limit: float) -> Column:
    """Return ``measure > limit``, but false for NaN, which Spark orders above every number."""
    return (measure > limit) & ~isnan(measure)


def integer_divide(dividend: Column | str, divisor: int) -> Column:
    """Divide integers, truncating toward zero. Exact for all 64-bit values."""
    return call_function("div", dividend, lit(divisor))


def round_money(amount: Column) -> Column:
    """Round to two decimal places using half-even rounding.

    ``bround`` detects ties from the shortest decimal representation, so it would round 2.675 up
    even though its binary value is just below the midpoint. ``format_number`` uses the exact value.
    """
    rounded = call_function("format_number", amount, lit("0.00")).cast("double")
    return when(is_finite(amount), rounded).otherwise(amount)


def whole_cents(amount: Column) -> Column:
    """Convert a finite amount to integer cents, rounding half away from zero."""
    return signum(amount).cast("long") * floor(F.abs(amount) * 100 + 0.5)

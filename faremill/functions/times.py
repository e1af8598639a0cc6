"""Column expressions for meter and arrival timestamps.

Timestamps are wall-clock values (``timestamp_ntz``). Several Spark functions, including
``date_trunc`` and ``timestampdiff``, convert them through the session time zone, which shifts
them around daylight-saving transitions. These expressions give the same result in any time zone.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    hour,
    lit,
    make_dt_interval,
    overlay,
    replace,
    substring_index,
    trim,
    when,
)

_METER_DATE_PATTERN = r"\A\d\d?/\d\d?/(?!0000)\d{4} "

# Standard meter timestamp format: M/d/yyyy H:mm.
_METER_TIME_PATTERN = _METER_DATE_PATTERN + r"\d\d?:\d\d\z"

# Other timestamp formats found in the feed.
_WITH_SECONDS_PATTERN = _METER_DATE_PATTERN + r"\d\d?:\d\d:\d\d\z"
_TWELVE_HOUR_PATTERN = _METER_DATE_PATTERN + r"(?:0?[1-9]|1[0-2]):\d\d [AP]M\z"
_ISO_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d\z"


def _parse_month_first(text: Column) -> Column:
    """Read ``2/13/2023 7:05`` by moving the year to the front, where a cast expects it.

    Unlike a parse with a pattern, a cast doesn't depend on the session's time parser policy.
    """
    month_and_day = replace(substring_index(text, "/", 2), lit("/"), lit("-"))
    year_and_time = substring_index(text, "/", -1)
    year_first = overlay(year_and_time, concat(lit("-"), month_and_day), pos=5, len=0)
    return year_first.try_cast("timestamp_ntz")


def parse_meter_time(text: Column) -> Column:
    """A time written exactly as ``2/13/2023 7:05``; null for other forms and impossible dates."""
    return when(text.rlike(_METER_TIME_PATTERN), _parse_month_first(text))


def parse_time_leniently(text: Column) -> Column:
    """Parse the meter format, its seconds and AM/PM variants, or ISO, ignoring surrounding spaces."""
    text = trim(text)
    twelve_hour_ts = when(
        text.rlike(_TWELVE_HOUR_PATTERN),
        _parse_month_first(substring_index(text, " ", 2)),
    )
    half_day_offset = text.endswith("PM").cast("int") - (
        hour(twelve_hour_ts) == 12
    ).cast("int")
    return coalesce(
        parse_meter_time(text),
        when(text.rlike(_WITH_SECONDS_PATTERN), _parse_month_first(text)),
        add_hours(twelve_hour_ts, half_day_offset * 12),
        when(text.rlike(_ISO_PATTERN), text.try_cast("timestamp_ntz")),
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in fractional seconds."""
    return (end - start).cast("decimal(20,6)").cast("double")


def minutes_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in minutes, assuming whole-second timestamps."""
    return (end - start).cast("long") / 60


def add_hours(timestamp: Column, hours: Column) -> Column:
    """Add wall-clock hours to a timestamp."""
    return timestamp + make_dt_interval(hours=hours)


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return add_hours(timestamp.cast("date").cast("timestamp_ntz"), hour(timestamp))


def start_of_day(day: date) -> Column:
    """Return midnight on the given date as a timestamp literal."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def arrival_date() -> Column:
    """Return the date on which a message reached the topic."""
    return col("kafka_timestamp").cast("date").alias("arrival_date")


def pickup_date() -> Column:
    """Return a trip's pickup date, or null if its pickup time could not be parsed."""
    return col("pickup_ts").cast("date").alias("pickup_date")

"""The ten anomaly detection rules, shared by the streaming anomaly flag and the report labels."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import add, or_

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, split, when

from faremill.functions.numbers import exceeds, or_zero

UNKNOWN_ANOMALY = "unknown_anomaly"

# Maps each anomaly label to a non-null condition that is true when the label applies.
Checks = Mapping[str, Column]


@dataclass(frozen=True)
class AnomalyLimits:
    """Anomaly detection thresholds. A value equal to a threshold is valid."""

    max_fare: float = 500
    max_distance: float = 100
    max_passengers: int = 6
    max_duration_min: float = 180
    min_duration_min: float = 1


DEFAULT_LIMITS = AnomalyLimits()


def upper_limits(limits: AnomalyLimits) -> dict[str, tuple[str, float]]:
    """Map each upper-bound anomaly label to its column name and limit."""
    return {
        "fare_too_high": ("fare_amount", limits.max_fare),
        "distance_too_high": ("trip_distance", limits.max_distance),
        "too_many_passengers": ("passenger_count", limits.max_passengers),
        "duration_too_long": ("trip_duration_min", limits.max_duration_min),
    }


def _build_rule_checks(
    limits: AnomalyLimits, get_col: Callable[[str], Column]
) -> dict[str, Column]:
    too_high = {
        label: exceeds(get_col(name), limit)
        for label, (name, limit) in upper_limits(limits).items()
    }
    # Lower-bound checks, keyed by anomaly label.
    too_low = {
        "fare_zero_or_negative": get_col("fare_amount") <= 0,
        "distance_zero_or_negative": get_col("trip_distance") <= 0,
        "no_passengers": get_col("passenger_count") <= 0,
        "negative_tip": get_col("tip_amount") < 0,
        "negative_total": get_col("total_amount") < 0,
        "duration_too_short": get_col("trip_duration_min") < limits.min_duration_min,
    }
    return too_high | too_low


def rule_checks(limits: AnomalyLimits = DEFAULT_LIMITS) -> Checks:
    """Return the checks used by the stream. Null and NaN values never violate a rule."""
    checks = _build_rule_checks(limits, col)
    return {label: condition.eqNullSafe(True) for label, condition in checks.items()}


def label_checks(limits: AnomalyLimits = DEFAULT_LIMITS) -> Checks:
    """Return the checks used by the anomaly reports.

    Null measures are treated as 0, and only a positive duration can be too short. A trip that
    was flagged solely for a zero or negative duration therefore matches none of the labels.
    """
    checks = _build_rule_checks(limits, or_zero)
    checks["duration_too_short"] &= or_zero("trip_duration_min") > 0
    return checks


def violates_any_rule(checks: Checks) -> Column:
    """Return whether a trip violates at least one rule."""
    return reduce(or_, checks.values())


def count_violations(checks: Checks) -> Column:
    """Count the rules that a trip violates."""
    return reduce(add, (condition.cast("int") for condition in checks.values()))


def with_fallback_label(checks: Checks) -> Checks:
    """Add an ``unknown_anomaly`` check for trips that match no other label."""
    return {**checks, UNKNOWN_ANOMALY: ~violates_any_rule(checks)}


def labels(checks: Checks) -> Column:
    """Return a trip's anomaly labels as a non-empty array."""
    label_cols = [
        when(condition, label)
        for label, condition in with_fallback_label(checks).items()
    ]
    # Drop nulls with concat_ws and split, which support codegen; array_compact is interpreted.
    return split(concat_ws(",", *label_cols), ",")

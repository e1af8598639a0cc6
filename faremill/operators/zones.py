"""Join location ids to the zone dimension. These lookups never add or remove rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from faremill.functions.text import or_unknown
from faremill.schemas import TRIP_END_PREFIXES


def join_zone_lookup(
    rows: DataFrame, zones: DataFrame, location_col: str, **aliases: str
) -> DataFrame:
    """Left join zone columns on ``location_col``, each given as ``new_name="zone column"``.

    The columns are null for ids missing from the lookup. The readers in `faremill.sources.zones`
    validate the lookup's size and mark it for broadcast, so ``rows`` is not shuffled.
    """
    lookup = zones.select(
        "zone_location_id",
        *(col(source).alias(name) for name, source in aliases.items()),
    )
    joined = rows.join(lookup, col(location_col) == col("zone_location_id"), "left")
    return joined.drop("zone_location_id")


def with_zone_names(
    trips: DataFrame, zones: DataFrame, ends: Sequence[str] = TRIP_END_PREFIXES
) -> DataFrame:
    """Append ``<prefix>_borough`` and ``<prefix>_zone`` for each trip end prefix in ``ends``."""
    for prefix in ends:
        aliases = {f"{prefix}_borough": "borough", f"{prefix}_zone": "zone_name"}
        trips = join_zone_lookup(trips, zones, f"{prefix}_location_id", **aliases)
    return trips


def with_pickup_borough(rows: DataFrame, zones: DataFrame) -> DataFrame:
    """Append the pickup location's ``borough``, defaulting to ``Unknown``."""
    joined = join_zone_lookup(rows, zones, "pu_location_id", borough="borough")
    return joined.withColumn("borough", or_unknown("borough"))

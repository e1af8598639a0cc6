"""Detect trips that pass the ten anomaly rules but are outliers relative to historical trips."""

from __future__ import annotations

from pyspark.sql import DataFrame

from faremill.models.oddity import fit_histogram_model, score_trips
from faremill.operators.trips import extract_normal_trips
from faremill.streaming.workspace import Workspace

UNUSUAL_TRIPS = "unusual_trips"


def write_unusual_trips(
    messages: DataFrame, historical_trips: DataFrame, workspace: Workspace
) -> None:
    """Score normal trips and stream the outliers, with their scores, to ``unusual_trips``.

    The model is fitted on ``historical_trips`` once at startup. Scoring is stateless.
    """
    scored_trips = score_trips(
        extract_normal_trips(messages), fit_histogram_model(historical_trips)
    )
    workspace.append(
        {UNUSUAL_TRIPS: scored_trips.filter("is_unusual").drop("is_unusual")}
    )

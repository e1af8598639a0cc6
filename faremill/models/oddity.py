"""Anomaly scoring for trips, based on how rare their values are in historical data.

This is a histogram-based outlier score (Goldstein and Dengel, 2012) in which each histogram is
conditional: a fare is compared with the fares of trips with the same rate code and a similar
distance, a distance with the distances on its route, and so on. When a context has few or no
trips, the score backs off to a coarser context.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    log10,
    map_from_arrays,
    map_from_entries,
    rint,
    sequence,
    signum,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from faremill.functions.numbers import is_finite, or_zero
from faremill.functions.times import minutes_between
from faremill.operators.columns import with_computed_columns
from faremill.schemas import CHARGE_COLUMNS, ROUTE_COLUMNS
from faremill.sources.scratch import materialize_lookup, materialize

# Sentinel bin for NaN and infinities. All finite doubles map to bins within 3,200 of zero.
_NON_FINITE_BIN = 10_000

# A rate code and payment type combination has zero surprisal once it occurs this many times.
_MIN_SUPPORT_TRIPS = 100
_CODES = "codes"

# Context columns with bounded cardinality, so their histograms are always safe to broadcast.
_LOW_CARDINALITY_COLUMNS = {"distance_bin", "was_held"}


@dataclass(frozen=True)
class _HistogramSpec:
    """Specifies the histograms of one feature (``aspect``), grouped by the ``context`` columns."""

    aspect: str
    context: tuple[str, ...]

    @property
    def name(self) -> str:
        return " ".join([self.aspect, *self.context])

    def histogram(self) -> Column:
        """Hash the context into a join key. Spark's hash skips nulls, so null flags are included."""
        values = (struct(isnull(name), col(name).cast("long")) for name in self.context)
        return xxhash64(lit(0), *values)


# Each feature's conditioning columns, from coarse to fine. The global histogram is implicit.
_CONTEXT_COLUMNS = {
    "fare": [("distance_bin",), ("rate_code_id", "distance_bin")],
    "duration": [("distance_bin",)],
    "distance": [ROUTE_COLUMNS],
    "tip": [("payment_type",)],
    "total": [],
    "arrival": [("was_held",)],
    _CODES: [("rate_code_id", "payment_type")],
}


def fit_histogram_model(history: DataFrame) -> DataFrame:
    """Fit the model in a single pass over stored trips, returning one row per histogram.

    Counts are smoothed by also adding each trip to the two adjacent bins, so that values close to
    common ones are not flagged as anomalous.
    """
    observations = [
        struct(
            lit(spec.name).alias("comparison"),
            spec.histogram().alias("histogram"),
            col(f"{feature}_bin").alias("bin"),
        )
        for feature in _CONTEXT_COLUMNS
        for spec in _get_histogram_specs(feature)
    ]
    histogram_keys = ["comparison", "histogram"]
    exploded = _with_bins(history).select(inline(array(*observations)))
    counts = exploded.filter(isnotnull("bin")).groupBy(*histogram_keys, "bin").count()
    neighbour_bins = explode(sequence(col("bin") - 1, col("bin") + 1))
    smoothed = counts.withColumn("bin", neighbour_bins).groupBy(*histogram_keys, "bin")
    smoothed = smoothed.agg(F.sum("count").alias("trips"))
    return smoothed.groupBy(*histogram_keys).agg(
        map_from_entries(collect_list(struct("bin", "trips"))).alias("trips_in_bin"),
        F.max("trips").alias("trips_in_mode"),
    )


def score_trips(trips: DataFrame, model: DataFrame, threshold: float = 2) -> DataFrame:
    """Append each feature's surprisal, their sum ``anomaly_score``, and an anomaly flag.

    A surprisal of 2 means that the mode was 100 times as frequent among comparable trips, or, for
    ``codes``, that the rate code was never seen with that payment type. It is 0 for null values,
    and stays low if the training set is small.
    ``is_unusual`` is true if any feature reaches ``threshold``; ``oddest_aspect`` then names the
    highest-scoring one. ``trips`` must include the derived columns, and may be a stream.
    """
    model = materialize(model)
    scored = _with_bins(trips)
    for feature in _CONTEXT_COLUMNS:
        scored = _with_surprisal(scored, model, feature)
    surprisals = {name: col(f"{name}_surprise") for name in _CONTEXT_COLUMNS}
    max_surprisal = greatest(*surprisals.values())
    top_feature = coalesce(
        *(when(value == max_surprisal, name) for name, value in surprisals.items())
    )
    return scored.select(
        *trips.columns,
        *surprisals.values(),
        reduce(add, surprisals.values()).alias("anomaly_score"),
        (max_surprisal >= threshold).alias("is_unusual"),
        when(max_surprisal >= threshold, top_feature).alias("oddest_aspect"),
    )


def _get_histogram_specs(feature: str) -> list[_HistogramSpec]:
    return [
        _HistogramSpec(feature, context) for context in [(), *_CONTEXT_COLUMNS[feature]]
    ]


def _bin_index(value: Column, linear_scale: float, ratio: float) -> Column:
    """Bin a value linearly within ``linear_scale`` of zero, and geometrically by ``ratio`` beyond."""
    index = signum(value) * rint(asinh(F.abs(value) / linear_scale) / math.log(ratio))
    finite = is_finite(index)
    return when(finite, index.cast("int")).when(~finite, _NON_FINITE_BIN)


def _with_bins(trips: DataFrame) -> DataFrame:
    total_discrepancy = col("total_amount") - reduce(add, map(or_zero, CHARGE_COLUMNS))
    delay = minutes_between(col("dropoff_ts"), col("kafka_timestamp"))
    return with_computed_columns(
        with_computed_columns(trips, unexplained=total_discrepancy, delay=delay),
        fare_bin=_bin_index(col("fare_amount"), 1, 1.25),
        duration_bin=_bin_index(col("trip_duration_min"), 2, 1.4),
        distance_bin=_bin_index(col("trip_distance"), 1, 1.4),
        tip_bin=_bin_index(col("tip_pct"), 10, 1.5),
        total_bin=_bin_index(col("unexplained"), 0.1, 2),
        arrival_bin=_bin_index(col("delay"), 5, 2),
        codes_bin=lit(0),
        was_held=col("store_and_fwd_flag").eqNullSafe("Y"),
    )


def _with_surprisal(trips: DataFrame, model: DataFrame, feature: str) -> DataFrame:
    """Append a feature's surprisal, using each context's frequency as a pseudocount in the next."""
    global_spec, *conditional_specs = _get_histogram_specs(feature)
    trip_bin = col(f"{feature}_bin")
    output_col = f"{feature}_surprise"
    counts, max_count = _select_histograms(model, global_spec).drop(
        "histogram"
    ).first() or ({0: 0}, 0)
    global_bin_count = map_from_arrays(lit(list(counts)), lit(list(counts.values())))[
        trip_bin
    ]
    scored = with_computed_columns(
        trips, frequency=(zeroifnull(global_bin_count) + 1) / (max_count + 1)
    )

    bin_count = zeroifnull(col("trips_in_bin")[trip_bin])
    mode_count = zeroifnull("trips_in_mode")
    if feature == _CODES:
        frequency = least(
            (bin_count + 1) / (min(max_count, _MIN_SUPPORT_TRIPS) + 1), lit(1)
        )
    else:
        frequency = greatest(
            (bin_count + col("frequency")) / (mode_count + 1), lit(1 / (max_count + 1))
        )
    for spec in conditional_specs:
        histograms = _select_histograms(model, spec)
        is_low_cardinality = _LOW_CARDINALITY_COLUMNS.issuperset(spec.context)
        lookup = (
            broadcast(histograms)
            if is_low_cardinality
            else materialize_lookup(histograms)
        )
        scored = with_computed_columns(scored, histogram=spec.histogram())
        scored = scored.join(lookup, "histogram", "left")
        scored = scored.select(*trips.columns, frequency.alias("frequency"))
    return with_computed_columns(
        scored, **{output_col: log10(1 / col("frequency"))}
    ).drop("frequency")


def _select_histograms(model: DataFrame, spec: _HistogramSpec) -> DataFrame:
    return model.filter(col("comparison") == spec.name).drop("comparison")

"""Training utilities shared by the duration and fare models.

Both are ridge regressions fitted with Spark ML. Similar trips are pre-aggregated into weighted
rows, so the history is scanned once and the cost of fitting stays bounded as it grows.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat_ws, greatest, isnotnull, least, lit

from faremill.functions.rules import DEFAULT_LIMITS
from faremill.functions.times import start_of_day
from faremill.operators.trips import deduplicate_by_offset
from faremill.sources.scratch import materialize
from faremill.sources.tally import ObservedMetrics

# Use the largest vocabulary Spark can index, so that no category is dropped.
_MAX_VOCAB_SIZE = 2**31 - 1

# Above 4,096 features Spark uses L-BFGS, whose defaults stop before rare coefficients converge.
_SOLVER_PARAMS = {"maxIter": 1000, "tol": 1e-9}


class EmptyTrainingSetError(ValueError):
    """Raised when there are no usable trips to train on."""


def is_plausible() -> Column:
    """Check that a trip has a pickup time, and a duration and distance within the limits."""
    limits = DEFAULT_LIMITS
    distance = col("trip_distance")
    return (
        isnotnull("pickup_ts")
        & col("trip_duration_min").between(
            limits.min_duration_min, limits.max_duration_min
        )
        & (distance > 0)
        & (distance <= limits.max_distance)
    )


def split_train_test(
    trips: DataFrame, cutoff: date, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split trips by pickup time at ``cutoff``, selecting ``columns`` and deduplicating by offset."""
    is_train = col("pickup_ts") < start_of_day(cutoff)
    train_df = trips.filter(is_train)
    test_df = trips.filter(~is_train)
    return deduplicate_by_offset(train_df, *columns), deduplicate_by_offset(
        test_df, *columns
    )


def category_tokens(**values: Column) -> Column:
    """Format categorical features as tokens such as ``origin=12``, for `build_category_encoder`."""
    tokens = (concat_ws("=", lit(name), value) for name, value in values.items())
    return array(*tokens).alias("categories")


def build_category_encoder() -> CountVectorizer:
    """Build an encoder from `category_tokens` to ``indicators``. Unseen categories are ignored."""
    return CountVectorizer(
        inputCol="categories", outputCol="indicators", vocabSize=_MAX_VOCAB_SIZE
    )


def prepare_ridge(
    aggregated: DataFrame, prior_trips: float
) -> tuple[DataFrame, LinearRegression]:
    """Materialize the aggregated training rows and return them with an unfitted ridge regression.

    Each row represents ``weight`` trips. A coefficient supported by about ``prior_trips`` trips is
    shrunk by half.
    """
    metrics = ObservedMetrics(trips=F.sum("weight"))
    train_df = materialize(metrics.watch(aggregated))
    if not metrics["trips"]:
        raise EmptyTrainingSetError("there are no usable trips to learn from")
    penalty = prior_trips / metrics["trips"]
    ridge = LinearRegression(
        regParam=penalty, standardization=False, weightCol="weight", **_SOLVER_PARAMS
    )
    return train_df, ridge


def clip_prediction(lower: float, upper: float) -> Column:
    """Clip the ``prediction`` column to the given bounds."""
    return least(greatest("prediction", lit(lower)), lit(upper))

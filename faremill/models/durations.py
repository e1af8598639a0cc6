"""Trip duration prediction.

Duration is modelled as a smooth function of distance, multiplied by one factor each for the hour
(separately for weekdays and weekends), the pickup zone and the dropoff zone. Unseen zones get a
factor of 1.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    floor,
    hour,
    lit,
    log,
    log1p,
    log2,
    weekday,
)

from faremill.functions.rules import DEFAULT_LIMITS
from faremill.models import training
from faremill.schemas import ROUTE_COLUMNS

_DISTANCE_FEATURES = ["log_distance", "log1p_distance"]
_PRIOR_TRIPS = 20


def fit_duration_model(trips: DataFrame) -> PipelineModel:
    """Fit the duration model on plausible trips. The result supports standard ML persistence."""
    featurized = _with_features(trips.filter(training.is_plausible()))
    aggregated = featurized.groupBy("categories", floor(log2("trip_distance"))).agg(
        *(avg(name).alias(name) for name in _DISTANCE_FEATURES),
        avg(log("trip_duration_min")).alias("label"),
        count("*").alias("weight"),
    )
    aggregated, ridge = training.prepare_ridge(
        aggregated.select("categories", *_DISTANCE_FEATURES, "label", "weight"),
        _PRIOR_TRIPS,
    )
    assembler = VectorAssembler(
        inputCols=[*_DISTANCE_FEATURES, "indicators"], outputCol="features"
    )
    return Pipeline(stages=[training.build_category_encoder(), assembler, ridge]).fit(
        aggregated
    )


def with_predicted_duration(trips: DataFrame, model: PipelineModel) -> DataFrame:
    """Append ``predicted_min``. Trips must have a positive distance."""
    bounds = DEFAULT_LIMITS.min_duration_min, DEFAULT_LIMITS.max_duration_min
    minutes = exp(training.clip_prediction(*map(math.log, bounds)))
    predictions = model.transform(_with_features(trips))
    return predictions.select(*trips.columns, minutes.alias("predicted_min"))


def backtest_duration_model(trips: DataFrame, cutoff: date) -> DataFrame:
    """Train on trips before ``cutoff`` and return actual and predicted minutes for the rest."""
    columns = ["pickup_ts", "trip_distance", *ROUTE_COLUMNS, "trip_duration_min"]
    train_df, test_df = training.split_train_test(
        trips.filter(training.is_plausible()), cutoff, columns
    )
    try:
        test_df = with_predicted_duration(test_df, fit_duration_model(train_df))
    except training.EmptyTrainingSetError:
        if not test_df.isEmpty():
            raise
        test_df = test_df.withColumn("predicted_min", lit(None).cast("double"))
    actual = col("trip_duration_min").alias("actual_min")
    return test_df.select("msg_offset", actual, "predicted_min")


def _with_features(trips: DataFrame) -> DataFrame:
    is_weekend = weekday("pickup_ts") >= 5
    return trips.select(
        "*",
        log("trip_distance").alias("log_distance"),
        log1p("trip_distance").alias("log1p_distance"),
        training.category_tokens(
            hour=hour("pickup_ts") + 24 * is_weekend.cast("int"),
            origin=col("pu_location_id"),
            destination=col("do_location_id"),
        ),
    )

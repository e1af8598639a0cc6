"""Fare prediction and overcharge detection.

Each rate code has a base charge and per-mile and per-minute rates. Unseen codes fall back to the
coefficients shared by all codes.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Interaction, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, floor, lit

from faremill.functions.rules import DEFAULT_LIMITS
from faremill.models import training

_METER_FEATURES = ["trip_distance", "trip_duration_min"]
_PRIOR_TRIPS = 1

# A first-fit residual of this size, in currency units, halves a fare's weight in the second fit.
_FARE_TOLERANCE = 2.0
_MIN_FARE = 0.01


def fit_fare_model(trips: DataFrame) -> PipelineModel:
    """Fit the fare model on plausible trips.

    The training data includes overcharges, so a second fit downweights fares with large residuals
    in the first. The result supports standard ML persistence.
    """
    measures = [*_METER_FEATURES, "fare_amount"]
    aggregated = trips.filter(_has_valid_fare()).groupBy(
        _rate_code_feature(), *map(floor, measures)
    )
    aggregated = aggregated.agg(
        *(avg(name).alias(name) for name in measures), count("*").alias("weight")
    )
    aggregated = aggregated.select(
        "categories", *_METER_FEATURES, col("fare_amount").alias("label"), "weight"
    )
    aggregated, ridge = training.prepare_ridge(aggregated, _PRIOR_TRIPS)
    stages = [
        training.build_category_encoder(),
        VectorAssembler(inputCols=_METER_FEATURES, outputCol="meter"),
        Interaction(inputCols=["indicators", "meter"], outputCol="tariff_meter"),
        VectorAssembler(
            inputCols=["meter", "indicators", "tariff_meter"], outputCol="features"
        ),
    ]
    featurizer = Pipeline(stages=stages).fit(aggregated)
    train_df = featurizer.transform(aggregated)

    residual = (col("label") - col("prediction")) / _FARE_TOLERANCE
    reweighted = (
        ridge.fit(train_df)
        .transform(train_df)
        .withColumn("weight", col("weight") / (1 + residual**2))
    )
    return PipelineModel([*featurizer.stages, ridge.fit(reweighted.drop("prediction"))])


def with_expected_fare(
    trips: DataFrame, model: PipelineModel, overcharge_factor: float = 2
) -> DataFrame:
    """Append ``expected_fare`` and ``is_overcharge``. Trips must have a non-null duration."""
    expected = training.clip_prediction(_MIN_FARE, DEFAULT_LIMITS.max_fare)
    return model.transform(trips.select("*", _rate_code_feature())).select(
        *trips.columns,
        expected.alias("expected_fare"),
        (col("fare_amount") > overcharge_factor * expected).alias("is_overcharge"),
    )


def backtest_fares(trips: DataFrame, cutoff: date) -> DataFrame:
    """Train on trips before ``cutoff``, then predict fares and flag overcharges for the rest."""
    columns = ["rate_code_id", *_METER_FEATURES, "fare_amount"]
    train_df, test_df = training.split_train_test(
        trips.filter(_has_valid_fare()), cutoff, columns
    )
    try:
        test_df = with_expected_fare(test_df, fit_fare_model(train_df))
    except training.EmptyTrainingSetError:
        if not test_df.isEmpty():
            raise
        test_df = test_df.withColumns(
            {"expected_fare": lit(0.0), "is_overcharge": lit(False)}
        )
    return test_df.select("msg_offset", "fare_amount", "expected_fare", "is_overcharge")


def _has_valid_fare() -> Column:
    fare = col("fare_amount")
    return training.is_plausible() & (fare > 0) & (fare <= DEFAULT_LIMITS.max_fare)


def _rate_code_feature() -> Column:
    return training.category_tokens(tariff=col("rate_code_id"))

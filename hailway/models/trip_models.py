"""Trip-level models that predict duration and the probability of a generous card tip.

Both are linear models over hashed categorical features, so a null or unseen zone contributes nothing. Trips
with the same categories and distance bucket are aggregated into one weighted training row. This bounds the
number of rows that each optimiser iteration scans, regardless of trip volume.
"""

from collections.abc import Callable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hailway.functions.trips import (
    GENEROUS_TIP_PERCENT,
    duration_minutes,
    has_card_tip,
    has_valid_distance,
    pickup_date,
    tip_percentage,
)
from hailway.functions.weather import precipitation
from hailway.operators.joins import lookup_join
from hailway.plans.facts import with_pickup_zone
from hailway.plans.marts import with_weather_asof
from hailway.schemas import PICKUP, TRIP_KEY_COLUMNS
from hailway.session import materialize

# Durations outside these limits, in minutes, are meter errors.
SHORTEST_TRIP, LONGEST_TRIP = 1, 180

# Use only the dropoff borough: the dropoff zone would multiply the training rows and adds little beyond distance.
_DURATION_CATEGORIES = [
    "pulocationid",
    "borough",
    "dropoff_borough",
    "time_slot",
    "precipitation",
]
_TIP_CATEGORIES = [*_DURATION_CATEGORIES, "vendorid"]
_NUMBERS = ["log_distance", "log_distance_squared"]

# L2 regularisation strength: coefficients are shrunk towards zero by a pseudocount of this many trips.
_PRIOR_TRIPS = 10
_TYPICAL_MINUTES = 15

# Fits usually converge within a few dozen iterations. Reaching this limit raises NotConvergedError.
MOST_ITERATIONS = 2000


class NotConvergedError(RuntimeError):
    """Raised when a fit reaches the iteration limit without converging."""


def build_trip_features(
    trips: DataFrame, zones: DataFrame, weather: DataFrame
) -> DataFrame:
    """Add the features for both models. All are known at pickup time, given the destination and distance."""
    dropoff_boroughs = zones.select(
        "locationid", F.col("borough").alias("dropoff_borough")
    )
    enriched = lookup_join(
        with_pickup_zone(trips, zones, "borough"),
        dropoff_boroughs,
        {"locationid": "dolocationid"},
    )
    # Centre on a typical distance of three miles, which is also imputed for invalid distances.
    log_distance = F.when(
        has_valid_distance(), F.log((F.col("trip_distance") + 0.5) / 3.5)
    ).otherwise(0.0)
    return with_weather_asof(enriched, weather).withColumns(
        {
            "time_slot": F.hour(PICKUP)
            + F.when(F.weekday(PICKUP) >= 5, 24).otherwise(0),
            "precipitation": precipitation(),
            "log_distance": log_distance,
            "log_distance_squared": log_distance * log_distance,
        }
    )


def split_train_test(features: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Split trips by pickup date into a training set (before ``cutoff``) and a test set (on or after it)."""
    is_training = pickup_date() < cutoff
    return features.filter(is_training), features.filter(~is_training)


def train_duration_model(features: DataFrame, path: str) -> None:
    """Fit a regression on log duration, which targets the median, and save it to ``path``, which must not exist."""
    training_data = _aggregate_features(
        _filter_plausible_trips(features),
        _DURATION_CATEGORIES,
        F.log(duration_minutes()),
    )
    prior = features.sparkSession.range(0, 1, 1, 1).select(
        F.log(F.lit(_TYPICAL_MINUTES)).alias("label")
    )
    _fit(
        LinearRegression(solver="l-bfgs"), training_data, prior, _DURATION_CATEGORIES
    ).save(path)


def predict_durations(features: DataFrame, path: str) -> DataFrame:
    """Return actual and predicted durations for plausible trips, using the model saved at ``path``."""
    predicted_minutes = F.least(
        F.greatest(F.exp("prediction"), F.lit(SHORTEST_TRIP)), F.lit(LONGEST_TRIP)
    )
    return (
        PipelineModel.load(path)
        .transform(_filter_plausible_trips(features))
        .select(
            *TRIP_KEY_COLUMNS,
            "trip_distance",
            duration_minutes().alias("actual_minutes"),
            predicted_minutes.alias("predicted_minutes"),
        )
    )


def train_tip_model(features: DataFrame, path: str) -> None:
    """Fit a logistic regression for generous card tips and save it to ``path``, which must not exist."""
    training_data = _aggregate_features(
        _label_generous_tips(features),
        [*_TIP_CATEGORIES, "generous"],
        F.col("generous").cast("double"),
    )
    prior = features.sparkSession.range(0, 2, 1, 1).select(
        F.col("id").cast("double").alias("label")
    )
    _fit(LogisticRegression(), training_data, prior, _TIP_CATEGORIES).save(path)


def predict_generous_tips(features: DataFrame, path: str) -> DataFrame:
    """Return each card trip's ``generous`` label and predicted probability, using the model saved at ``path``."""
    return (
        PipelineModel.load(path)
        .transform(_label_generous_tips(features))
        .select(
            *TRIP_KEY_COLUMNS,
            "generous",
            vector_to_array(F.col("probability"))[1].alias("probability"),
        )
    )


class TripModel(NamedTuple):
    """A model's train and predict functions. Each takes the output of ``build_trip_features`` and the model path."""

    train: Callable[[DataFrame, str], None]
    predict: Callable[[DataFrame, str], DataFrame]


MODELS = {
    "duration": TripModel(train_duration_model, predict_durations),
    "generous_tip": TripModel(train_tip_model, predict_generous_tips),
}


def _filter_plausible_trips(features: DataFrame) -> DataFrame:
    return features.filter(
        duration_minutes().between(SHORTEST_TRIP, LONGEST_TRIP) & has_valid_distance()
    )


def _label_generous_tips(features: DataFrame) -> DataFrame:
    return features.filter(has_card_tip()).withColumn(
        "generous", tip_percentage() > GENEROUS_TIP_PERCENT
    )


def _aggregate_features(
    features: DataFrame, categories: Sequence[str], label: Column
) -> DataFrame:
    return features.groupBy(
        *categories, F.floor(F.col("log_distance") * 4).alias("distance_band")
    ).agg(
        *[F.avg(name).alias(name) for name in _NUMBERS],
        F.avg(label).alias("label"),
        F.count("*").alias("trips"),
    )


def _fit(
    estimator: Estimator,
    training_data: DataFrame,
    prior: DataFrame,
    categories: Sequence[str],
) -> PipelineModel:
    """Fit a pipeline of feature hashing and ``estimator``, weighting rows by trip count.

    Each ``prior`` row is added as one trip with null features, so the fit succeeds even without training data.
    """
    training_data = materialize(
        training_data.unionByName(
            prior.withColumn("trips", F.lit(1)), allowMissingColumns=True
        )
    )
    total_trips = training_data.agg(F.sum("trips")).first()[0]
    hasher = FeatureHasher(
        inputCols=[*categories, *_NUMBERS],
        categoricalCols=list(categories),
        outputCol="features",
        numFeatures=2**14,
    )
    estimator.setParams(
        weightCol="trips",
        regParam=_PRIOR_TRIPS / total_trips,
        standardization=False,
        tol=1e-4,
    )
    model = Pipeline(stages=[hasher, estimator.setMaxIter(MOST_ITERATIONS)]).fit(
        training_data
    )
    if model.stages[-1].summary.totalIterations >= MOST_ITERATIONS:
        raise NotConvergedError(
            f"the fit hasn't settled after {MOST_ITERATIONS} iterations"
        )
    return model

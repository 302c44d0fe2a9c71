"""Predictions and statistical estimates."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hailway import tables
from hailway.models import tipping, trip_models, zone_clusters
from hailway.models.forecast import Period, forecast_accuracy, forecast_demand
from hailway.models.weather_effect import weather_effect
from hailway.queries.dataset import Dataset
from hailway.session import new_scratch_path
from hailway.sources.lake import Lake


def trip_duration_model(
    spark: SparkSession, folder: str, cutoff: date = date(2026, 1, 1)
) -> DataFrame:
    """Train and save a duration model on trips before the cutoff, then predict durations for later trips."""
    (train_df, test_df), model_path = _build_train_test_features(
        Dataset(spark, folder), cutoff
    ), new_scratch_path(spark)
    trip_models.train_duration_model(train_df, model_path)
    return trip_models.predict_durations(test_df, model_path)


def generous_tip_model(
    spark: SparkSession, folder: str, cutoff: date = date(2026, 1, 1)
) -> DataFrame:
    """Train and save a classifier for generous card tips on trips before the cutoff, then score later trips."""
    (train_df, test_df), model_path = _build_train_test_features(
        Dataset(spark, folder), cutoff
    ), new_scratch_path(spark)
    trip_models.train_tip_model(train_df, model_path)
    return trip_models.predict_generous_tips(test_df, model_path)


def hourly_demand_forecast(
    spark: SparkSession,
    folder: str,
    train_from: date = date(2025, 10, 1),
    train_to: date = date(2025, 12, 31),
    first: date = date(2026, 1, 1),
    last: date = date(2026, 1, 31),
) -> DataFrame:
    """Forecast hourly pickups per zone and write the predictions alongside the actuals."""
    dataset = Dataset(spark, folder)
    training_period = Period(train_from, train_to)
    horizon = Period(first, last)
    forecast = forecast_demand(
        dataset.trips(), dataset.zones(), dataset.weather(), training_period, horizon
    )
    return Lake.scratch(spark).replace(tables.DEMAND_FORECAST, forecast)


def demand_forecast_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the demand forecast per borough on the holdout month."""
    return forecast_accuracy(
        hourly_demand_forecast(spark, folder), Dataset(spark, folder).zones()
    )


def zone_demand_clusters(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Cluster zones by hourly demand profile, for example into commuter, nightlife and airport zones."""
    dataset = Dataset(spark, folder)
    return zone_clusters.zone_demand_clusters(dataset.trips(), dataset.zones(), k)


def tip_weather_bootstrap(
    spark: SparkSession, folder: str, resamples: int = 2000, seed: int = 0
) -> DataFrame:
    """Compute bootstrap confidence intervals for the mean card tip in wet and dry hours."""
    dataset = Dataset(spark, folder)
    return tipping.tip_intervals(dataset.trips(), dataset.weather(), resamples, seed)


def tip_weather_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Regress card tips on rain, temperature and wind, controlling for trip distance."""
    dataset = Dataset(spark, folder)
    return tipping.tip_regression(dataset.trips(), dataset.weather())


def weather_causal_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the causal effect of bad weather on trips and revenue, citywide and per borough."""
    dataset = Dataset(spark, folder)
    return weather_effect(dataset.trips(), dataset.zones(), dataset.weather())


def _build_train_test_features(
    dataset: Dataset, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    return trip_models.split_train_test(
        trip_models.build_trip_features(
            dataset.trips(), dataset.zones(), dataset.weather()
        ),
        cutoff,
    )

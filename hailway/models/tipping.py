"""Estimate the effect of weather on card tips, accounting for uncertainty and covariates."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from hailway.functions.clock import CITY_TIME_ZONE, epoch_day
from hailway.functions.trips import (
    has_card_tip,
    has_valid_distance,
    pickup_hour,
    tip_percentage,
)
from hailway.operators.joins import lookup_join
from hailway.operators.sampling import bootstrap_draws
from hailway.plans.pairs import aggregate_trips_by_hour
from hailway.plans.weather import local_hourly_weather
from hailway.session import materialize

REGRESSORS = ["trip_distance", "temperature", "wind_speed", "wet"]

# Regressors count as collinear if their correlation matrix has an eigenvalue below this.
_COLLINEARITY_TOLERANCE = 1e-10


def tip_intervals(
    trips: DataFrame,
    weather: DataFrame,
    resamples: int = 2000,
    seed: int = 0,
    time_zone: str = CITY_TIME_ZONE,
) -> DataFrame:
    """Return the mean card tip percentage for wet and dry hours, with a 95% bootstrap confidence interval.

    Trips on the same day are correlated, so whole days are resampled (cluster bootstrap). This needs only daily totals.
    """
    daily_totals = materialize(
        aggregate_trips_by_hour(trips.filter(has_card_tip()), tip=tip_percentage())
        .join(local_hourly_weather(weather, time_zone), "hour")
        .groupBy("wet", epoch_day("hour").alias("day"))
        .agg(F.sum("trips").alias("trips"), F.sum("tip_sum").alias("tip_sum"))
    )
    mean_tip = (F.sum("tip_sum") / F.sum("trips")).alias("avg_tip_percentage")
    intervals = (
        bootstrap_draws(daily_totals, "wet", "day", resamples, seed)
        .groupBy("wet", "resample")
        .agg(mean_tip)
        .groupBy("wet")
        .agg(
            F.percentile("avg_tip_percentage", 0.025).alias("ci_low"),
            F.percentile("avg_tip_percentage", 0.975).alias("ci_high"),
        )
    )
    observed = daily_totals.groupBy("wet").agg(
        F.sum("trips").alias("trips"), F.count("*").alias("days"), mean_tip
    )
    return observed.join(intervals, "wet")


def tip_regression(
    trips: DataFrame, weather: DataFrame, time_zone: str = CITY_TIME_ZONE
) -> DataFrame:
    """Return the OLS coefficients of card tip percentage on ``REGRESSORS``, or nulls if there is no unique solution.

    The four normal equations are built from means and covariances computed in a single pass over the trips.
    """
    hourly_weather = local_hourly_weather(weather, time_zone).select(
        "hour", "temperature", "wind_speed", F.col("wet").cast("double")
    )
    is_plausible = (
        has_card_tip()
        & F.col("tip_amount").between(0, F.col("fare_amount"))
        & has_valid_distance()
    )
    observations = lookup_join(
        trips.filter(is_plausible),
        hourly_weather.dropna(),
        {"hour": pickup_hour()},
        "inner",
    )
    variables = [*REGRESSORS, "tip"]
    moments = (
        observations.withColumn("tip", tip_percentage())
        .agg(
            F.count("*").alias("trips"),
            F.array(*[F.min(name) < F.max(name) for name in REGRESSORS]).alias(
                "varies"
            ),
            F.array(*[F.avg(name) for name in variables]).alias("means"),
            F.array(
                *[
                    F.covar_pop(*pair)
                    for pair in combinations_with_replacement(variables, 2)
                ]
            ).alias("covariances"),
        )
        .first()
    )
    terms = ["intercept", *REGRESSORS]
    coefficients = _solve_least_squares(moments) or [None] * len(terms)
    rows = [
        F.struct(
            F.lit(term).alias("term"),
            F.lit(coefficient).cast("double").alias("coefficient"),
        )
        for term, coefficient in zip(terms, coefficients)
    ]
    one_row = trips.sparkSession.range(0, 1, 1, 1)
    return one_row.select(
        F.inline(F.array(*rows)), F.lit(moments.trips).cast("long").alias("trips")
    )


def _solve_least_squares(moments: Row) -> list[float] | None:
    if not all(moments.varies):
        return None
    num_variables = len(moments.means)
    covariance = np.zeros((num_variables, num_variables))
    covariance[np.triu_indices(num_variables)] = moments.covariances
    covariance += np.triu(covariance, 1).T
    stddevs = np.sqrt(np.diag(covariance)[:-1])
    correlations = covariance[:-1, :-1] / np.outer(stddevs, stddevs)
    if (
        not np.isfinite(correlations).all()
        or np.linalg.eigvalsh(correlations)[0] < _COLLINEARITY_TOLERANCE
    ):
        return None
    slopes = np.linalg.solve(correlations, covariance[:-1, -1] / stddevs) / stddevs
    return [moments.means[-1] - float(slopes @ moments.means[:-1]), *slopes.tolist()]

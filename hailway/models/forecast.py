"""Forecast hourly pickups per zone.

Demand is the citywide hourly volume times the zone's share at that time of day. Both are products of factors,
fitted sequentially as ratios of observed to expected trips. Each factor is shrunk towards 1, so a low-volume
zone follows the borough and city patterns until it has enough history. Trips are only aggregated to counts;
all fitting runs on the hourly calendar and on a grid of zones by 48 time slots.
"""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hailway.functions.clock import (
    CITY_TIME_ZONE,
    HOURS_PER_DAY,
    hour_of_day,
    hour_start,
    is_holiday,
    midnight,
)
from hailway.functions.weather import precipitation
from hailway.models.factors import Factor, fit_factors
from hailway.operators.groups import sum_by_key
from hailway.plans.pairs import aggregate_trips_by_hour
from hailway.plans.weather import local_hourly_weather
from hailway.schemas import PICKUP
from hailway.session import materialize

# Shrinkage pseudocount: the trips needed to move a factor halfway from 1 to its observed ratio.
_PRIOR_TRIPS = 20

# Slots 0 to 23 are the hours of a working day, 24 to 47 those of a weekend or holiday.
_SLOTS = 2 * HOURS_PER_DAY


@dataclass(frozen=True)
class Period:
    """An inclusive date range."""

    first: date
    last: date

    @property
    def hours(self) -> range:
        """The period's wall-clock hours, numbered from the epoch."""
        epoch = date(1970, 1, 1)
        return range(
            (self.first - epoch).days * HOURS_PER_DAY,
            ((self.last - epoch).days + 1) * HOURS_PER_DAY,
        )

    def holds(self, hour: Column) -> Column:
        """Return whether an epoch hour falls within the period."""
        return hour.between(self.hours.start, self.hours.stop - 1)

    def covers(self, local_time: Column) -> Column:
        """Return whether a local timestamp falls within the period, in a form that allows predicate pushdown."""
        return (local_time >= midnight(self.first)) & (
            local_time < midnight(self.last + timedelta(days=1))
        )


def forecast_demand(
    trips: DataFrame,
    zones: DataFrame,
    weather: DataFrame,
    training: Period,
    horizon: Period,
    time_zone: str = CITY_TIME_ZONE,
) -> DataFrame:
    """Return predicted and actual pickups for every zone and hour in ``horizon``, fitting on ``training`` only."""
    filtered_trips = trips.filter(
        training.covers(F.col(PICKUP)) | horizon.covers(F.col(PICKUP))
    )
    demand = materialize(
        aggregate_trips_by_hour(
            filtered_trips, F.col("pulocationid").alias("locationid")
        )
    )
    history = demand.filter(training.holds(F.col("hour")))
    city_volume = materialize(
        _fit_city_volume(
            history, _build_calendar(weather, training, horizon, time_zone)
        )
    )
    zone_shares = _fit_zone_shares(history, city_volume.filter("training"), zones)
    actuals = demand.filter(horizon.holds(F.col("hour"))).withColumnRenamed(
        "trips", "actual_trips"
    )
    return (
        city_volume.filter(~F.col("training"))
        .join(zone_shares, "slot")
        .join(actuals, ["locationid", "hour"], "left")
        .select(
            "locationid",
            hour_start("hour").alias("pickup_hour"),
            F.zeroifnull("actual_trips").alias("actual_trips"),
            (F.col("volume") * F.col("share")).alias("predicted_trips"),
        )
    )


def forecast_accuracy(forecast: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute accuracy metrics per borough for a forecast whose actuals are available.

    ``explained`` is the fraction of within-zone hourly variance explained. Even a perfect count forecast has
    Poisson noise; ``dispersion`` is the squared error relative to that noise, so values near 1 are close to optimal.
    """
    actual = F.col("actual_trips")
    predicted = F.col("predicted_trips")
    per_zone = forecast.groupBy("locationid").agg(
        F.count("*").alias("hours"),
        F.sum(actual).alias("actual_trips"),
        F.sum(predicted).alias("predicted_trips"),
        F.sum((actual - predicted) ** 2).alias("squared_error"),
        (F.var_pop(actual) * F.count("*")).alias("variation"),
    )
    per_borough = sum_by_key(
        per_zone.join(zones.select("locationid", "borough"), "locationid").drop(
            "locationid"
        ),
        "borough",
    )
    return per_borough.select(
        "borough",
        actual,
        predicted,
        F.sqrt(F.col("squared_error") / F.col("hours")).alias("rmse"),
        (1 - F.try_divide("squared_error", "variation")).alias("explained"),
        F.try_divide("squared_error", actual).alias("dispersion"),
    )


def _build_calendar(
    weather: DataFrame, training: Period, horizon: Period, time_zone: str
) -> DataFrame:
    def generate_hours(period: Period, is_training: bool) -> DataFrame:
        hours = weather.sparkSession.range(period.hours.start, period.hours.stop).toDF(
            "hour"
        )
        return hours.withColumn("training", F.lit(is_training))

    day = hour_start("hour").cast("date")
    is_weekend_or_holiday = (F.weekday(day) >= 5) | is_holiday(day)
    hourly_precipitation = local_hourly_weather(weather, time_zone).select(
        "hour", precipitation().alias("sky")
    )
    return (
        generate_hours(training, True)
        .union(generate_hours(horizon, False))
        .join(hourly_precipitation, "hour", "left")
        .withColumns(
            {
                "slot": hour_of_day("hour")
                + F.when(is_weekend_or_holiday, HOURS_PER_DAY).otherwise(0),
                "day_type": F.when(is_holiday(day), -1).otherwise(F.weekday(day)),
            }
        )
    )


def _fit_city_volume(history: DataFrame, calendar: DataFrame) -> DataFrame:
    counts = history.groupBy("hour", F.lit(True).alias("training")).agg(
        F.sum("trips").alias("trips")
    )
    cells = calendar.join(counts, ["hour", "training"], "left").withColumn(
        "exposure", F.col("training").cast("int")
    )
    level = Factor("level", ["slot"])
    factors = [
        Factor("by_sky", ["sky"], _PRIOR_TRIPS),
        Factor("by_day", ["day_type"], _PRIOR_TRIPS),
    ]
    fitted = fit_factors(cells, [level, *factors, level])
    return fitted.select(
        "hour", "training", "slot", "trips", F.col("rate").alias("volume")
    )


def _fit_zone_shares(
    history: DataFrame, city_volume: DataFrame, zones: DataFrame
) -> DataFrame:
    history_with_slots = history.join(city_volume.select("hour", "slot"), "hour")
    counts = history_with_slots.groupBy("locationid", "slot").agg(
        F.sum("trips").alias("trips")
    )
    cells = (
        zones.select(
            "locationid",
            "borough",
            F.explode(F.sequence(F.lit(0), F.lit(_SLOTS - 1))).alias("slot"),
        )
        .join(
            city_volume.groupBy("slot").agg(F.sum("trips").alias("exposure")),
            "slot",
            "left",
        )
        .join(counts, ["locationid", "slot"], "left")
    )
    level = Factor("level", ["locationid"])
    factors = [
        Factor("by_borough", ["borough", "slot"], _PRIOR_TRIPS),
        Factor(
            "by_part_of_day",
            ["locationid", F.floor(hour_of_day("slot") / 3)],
            _PRIOR_TRIPS,
        ),
        Factor("by_slot", ["locationid", "slot"], _PRIOR_TRIPS),
    ]
    return fit_factors(cells, [level, *factors, level]).select(
        "locationid", "slot", F.col("rate").alias("share")
    )

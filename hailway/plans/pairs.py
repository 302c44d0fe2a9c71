"""Aggregates over trip-weather pairs, computed without a row-level join.

The marts left join each trip to every observation in its pickup hour. All trips in an hour therefore have
the same fan-out, so both sides can be pre-aggregated by hour and the fan-out applied as a weight. Only the
aggregates are shuffled and joined.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hailway.functions.aggregates import sums_and_counts
from hailway.functions.clock import UTC
from hailway.functions.trips import pickup_hour
from hailway.functions.weather import observed_hour


def aggregate_trips_by_hour(
    trips: DataFrame, *keys: Column | str, **measures: Column | str
) -> DataFrame:
    """Count ``trips``, and sum and count ``measures``, per pickup ``hour`` (including null) and ``keys``."""
    return trips.groupBy(pickup_hour().alias("hour"), *keys).agg(
        F.count("*").alias("trips"), *sums_and_counts(**measures)
    )


def aggregate_weather_by_hour(
    weather: DataFrame,
    *keys: Column | str,
    time_zone: str = UTC,
    **measures: Column | str
) -> DataFrame:
    """Count ``observations``, and sum and count ``measures``, per observed ``hour`` and ``keys``."""
    return weather.groupBy(observed_hour(time_zone).alias("hour"), *keys).agg(
        F.count("*").alias("observations"), *sums_and_counts(**measures)
    )


def join_hourly_totals(trip_totals: DataFrame, weather_totals: DataFrame) -> DataFrame:
    """Left join trip totals to weather totals, adding the fan-out per trip (``copies``) and pair count (``pairs``).

    Weight trip measures by ``copies`` and weather measures by ``trips``.
    """
    fan_out = F.coalesce("observations", F.lit(1))
    return trip_totals.join(weather_totals, "hour", "left").withColumns(
        {"copies": fan_out, "pairs": F.col("trips") * fan_out}
    )

"""Trip and weather reports. As in the enriched mart, a trip is counted once per observation in its pickup hour."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hailway.functions.aggregates import pooled_mean
from hailway.functions.clock import hour_of_day
from hailway.functions.trips import duration_minutes, tip_percentage
from hailway.functions.weather import wind_class
from hailway.plans.demand import with_hour_rank
from hailway.plans.pairs import (
    join_hourly_totals,
    aggregate_trips_by_hour,
    aggregate_weather_by_hour,
)
from hailway.schemas import MEASURE_COLUMNS, PICKUP


def temperature_at_peaks(
    trips: DataFrame, weather: DataFrame, peaks: int = 3
) -> DataFrame:
    """Compute the trip-weighted mean temperature for the busiest hours of the day."""
    hourly_totals = join_hourly_totals(
        aggregate_trips_by_hour(trips.filter(F.isnotnull(PICKUP))),
        aggregate_weather_by_hour(weather, temperature="temperature"),
    )
    hour_of_day_stats = hourly_totals.groupBy(
        hour_of_day("hour").alias("heure_prisencharge")
    ).agg(
        F.sum("trips").alias("trips"),
        F.sum(F.col("trips") * F.zeroifnull("temperature_count")).alias("readings"),
        pooled_mean("temperature", "trips").alias("avg_temperature"),
    )
    return (
        with_hour_rank(hour_of_day_stats)
        .filter(F.col("hour_rank") <= peaks)
        .select(
            "heure_prisencharge", "hour_rank", "trips", "readings", "avg_temperature"
        )
    )


def weather_impact(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Compute trip counts, hours with trips and mean readings per weather category and wind class."""
    hourly_weather = aggregate_weather_by_hour(
        weather,
        "weather_category",
        wind_class().alias("wind_class"),
        **{name: name for name in MEASURE_COLUMNS},
    )
    return (
        join_hourly_totals(aggregate_trips_by_hour(trips), hourly_weather)
        .groupBy("weather_category", "wind_class")
        .agg(
            F.sum("pairs").alias("total_trips"),
            F.count("hour").alias("hours"),
            *[
                pooled_mean(name, "trips").alias(f"avg_{name}")
                for name in MEASURE_COLUMNS
            ],
        )
    )


def behaviour_by_weather(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Compute the trip count and the mean duration, tip percentage and total amount per weather category."""
    trip_totals = aggregate_trips_by_hour(
        trips, minutes=duration_minutes(), tip=tip_percentage(), amount="total_amount"
    )
    return (
        join_hourly_totals(
            trip_totals, aggregate_weather_by_hour(weather, "weather_category")
        )
        .groupBy("weather_category")
        .agg(
            F.sum("pairs").alias("total_trips"),
            pooled_mean("minutes", "copies").alias("avg_trip_duration"),
            pooled_mean("tip", "copies").alias("avg_tip_percentage"),
            pooled_mean("amount", "copies").alias("avg_total_amount"),
        )
    )


def tip_by_weather(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Compare the mean tip percentage per weather category with the overall mean across all five categories."""
    category_totals = (
        join_hourly_totals(
            aggregate_trips_by_hour(trips, tip=tip_percentage()),
            aggregate_weather_by_hour(weather, "weather_category"),
        )
        .groupBy("weather_category")
        .agg(
            F.sum("pairs").alias("total_trips"),
            *[
                F.sum(F.col(name) * F.col("copies")).alias(name)
                for name in ("tip_sum", "tip_count")
            ],
        )
    )
    global_window = Window.partitionBy()
    category_mean = F.try_divide("tip_sum", "tip_count")
    overall_mean = F.try_divide(
        F.sum("tip_sum").over(global_window), F.sum("tip_count").over(global_window)
    )
    return category_totals.select(
        "weather_category",
        "total_trips",
        category_mean.alias("avg_tip_percentage"),
        overall_mean.alias("overall_tip_percentage"),
        (category_mean - overall_mean).alias("difference"),
    )

"""Weather effects on taxi demand and speed. Each trip is counted once and joined to weather on its local hour."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hailway.functions.aggregates import correlation
from hailway.functions.clock import (
    CITY_TIME_ZONE,
    HOURS_PER_WEEK,
    hour_of_week,
    hour_start,
)
from hailway.functions.trips import distance_km, duration_minutes, pickup_hour
from hailway.operators.groups import merge_intervals
from hailway.operators.joins import lookup_join
from hailway.operators.quantiles import exact_quantiles
from hailway.plans.facts import with_pickup_zone
from hailway.plans.pairs import aggregate_trips_by_hour
from hailway.plans.weather import local_hourly_weather
from hailway.schemas import MEASURE_COLUMNS, PICKUP


def rain_uplift_by_zone(
    trips: DataFrame,
    zones: DataFrame,
    weather: DataFrame,
    time_zone: str = CITY_TIME_ZONE,
) -> DataFrame:
    """Compare each zone's pickups in wet hours with a dry-weather baseline for the same hours of the week."""
    is_wet = F.col("wet")
    window = Window.partitionBy(hour_of_week("hour"))
    # Weight dry hours by the wet-to-dry ratio of their hour of week. Hours of week that are never dry are excluded.
    weighted_hours = (
        local_hourly_weather(weather, time_zone)
        .select(
            "hour",
            "wet",
            F.try_divide(
                F.count_if(is_wet).over(window), F.count_if(~is_wet).over(window)
            ).alias("weight"),
        )
        .filter(F.col("weight") > 0)
    )
    zone_totals = (
        lookup_join(trips, weighted_hours, {"hour": pickup_hour()}, "inner")
        .groupBy(F.col("pulocationid").alias("locationid"))
        .agg(
            F.count_if(is_wet).alias("wet_trips"),
            F.sum(F.when(~is_wet, F.col("weight"))).alias("expected_trips"),
        )
    )
    return (
        zones.select("locationid", "zone_name")
        .join(zone_totals, "locationid", "left")
        .fillna(0, ["wet_trips", "expected_trips"])
        .withColumn("uplift", F.try_divide("wet_trips", "expected_trips"))
    )


def rain_spell_trips(
    trips: DataFrame, weather: DataFrame, time_zone: str = CITY_TIME_ZONE
) -> DataFrame:
    """Count pickups in each run of consecutive wet hours, the adjacent hours, and the same hours a week earlier."""
    wet_hours = local_hourly_weather(weather, time_zone).filter("wet")
    spells = merge_intervals(
        wet_hours.select(F.col("hour").alias("first"), F.col("hour").alias("last")),
        [],
        gap=1,
    )

    first_hour = F.col("first")
    last_hour = F.col("last")
    periods = {
        "trips": F.sequence(first_hour, last_hour),
        "trips_hour_before": F.array(first_hour - 1),
        "trips_hour_after": F.array(last_hour + 1),
        "trips_week_before": F.sequence(
            first_hour - HOURS_PER_WEEK, last_hour - HOURS_PER_WEEK
        ),
    }
    hours_by_period = F.map_from_arrays(
        F.lit(list(periods)), F.array(*periods.values())
    )
    return (
        spells.select("*", F.explode(hours_by_period).alias("period", "period_hours"))
        .withColumn("hour", F.explode("period_hours"))
        .join(aggregate_trips_by_hour(trips), "hour", "left")
        .groupBy(
            hour_start(first_hour).alias("spell_start"),
            hour_start(last_hour + 1).alias("spell_end"),
            (last_hour - first_hour + 1).alias("hours"),
        )
        .agg(
            *[
                F.zeroifnull(
                    F.sum(F.when(F.col("period") == name, F.col("trips")))
                ).alias(name)
                for name in periods
            ]
        )
    )


def speed_by_weather(
    trips: DataFrame,
    zones: DataFrame,
    weather: DataFrame,
    time_zone: str = CITY_TIME_ZONE,
) -> DataFrame:
    """Compute the exact median speed in km/h by borough, hour of day, and wet or dry weather.

    Only trips with a positive duration and distance are included.
    """
    minutes = duration_minutes()
    valid_trips = with_pickup_zone(
        trips.filter((minutes > 0) & (F.col("trip_distance") > 0)), zones, "borough"
    )
    hourly_weather = local_hourly_weather(weather, time_zone).select("hour", "wet")
    enriched_trips = lookup_join(
        valid_trips, hourly_weather, {"hour": pickup_hour()}, "inner"
    ).withColumn("heure_prisencharge", F.hour(PICKUP))
    group_keys = ["borough", "heure_prisencharge", "wet"]
    speed = distance_km() / (minutes / 60)
    return exact_quantiles(
        enriched_trips, group_keys, speed, {"median_kmh": 0.5}
    ).withColumnRenamed("size", "trips")


def demand_correlation(
    trips: DataFrame, weather: DataFrame, time_zone: str = CITY_TIME_ZONE
) -> DataFrame:
    """Correlate hourly pickups with each weather measure, before and after removing weekly seasonality."""
    hourly_demand = local_hourly_weather(weather, time_zone).join(
        aggregate_trips_by_hour(trips), "hour", "left"
    )
    window = Window.partitionBy(hour_of_week("hour"))

    def deseasonalize(value: Column) -> Column:
        # Clamp the mean to [min, max] so a constant partition yields exactly 0 despite floating-point error.
        mean = F.least(
            F.greatest(F.avg(value).over(window), F.min(value).over(window)),
            F.max(value).over(window),
        )
        return value - mean

    series_columns, agg_exprs = {}, []
    for name in MEASURE_COLUMNS:
        demand = F.when(F.isnotnull(name), F.zeroifnull("trips"))
        series_columns[name] = F.struct(
            F.col(name).alias("reading"),
            demand.alias("demand"),
            deseasonalize(F.col(name)).alias("unusual_reading"),
            deseasonalize(demand).alias("unusual_demand"),
        )
        agg_exprs.append(
            F.struct(
                F.lit(name).alias("measure"),
                F.count(f"{name}.reading").alias("hours"),
                correlation(f"{name}.reading", f"{name}.demand").alias("correlation"),
                correlation(f"{name}.unusual_reading", f"{name}.unusual_demand").alias(
                    "adjusted_correlation"
                ),
            )
        )
    return (
        hourly_demand.withColumns(series_columns)
        .agg(F.array(agg_exprs).alias("findings"))
        .select(F.inline("findings"))
    )

"""Data marts that join trips with weather."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hailway.functions.aggregates import mean_from_sum_and_count, pooled_mean
from hailway.functions.clock import (
    CITY_TIME_ZONE,
    UTC,
    hour_of_day,
    hour_start,
    to_local_time,
)
from hailway.functions.trips import (
    GENEROUS_TIP_PERCENT,
    duration_minutes,
    pickup_hour,
    tip_percentage,
)
from hailway.functions.weather import observed_hour
from hailway.operators.groups import sum_by_key, latest_per_key
from hailway.operators.joins import asof_join, lookup_join
from hailway.plans.facts import with_pickup_zone
from hailway.plans.pairs import (
    join_hourly_totals,
    aggregate_trips_by_hour,
    aggregate_weather_by_hour,
)
from hailway.plans.weather import local_hourly_weather, latest_per_hour, filter_to_place
from hailway.schemas import PICKUP, READING_COLUMNS


@dataclass(frozen=True)
class WeatherJoinConfig:
    """Options for matching weather observations to pickup hours.

    By default, local pickup times are compared with UTC without conversion, and an hour with k observations
    fans each trip out to k rows. ``time_zone`` converts the weather to the trips' time zone; ``latest_only`` keeps
    one observation per hour to prevent fan-out; ``place_id`` selects the city from a feed with multiple places.
    """

    time_zone: str = UTC
    latest_only: bool = False
    place_id: int | None = None

    def select(self, weather: DataFrame) -> DataFrame:
        """Return the observations to join. Raise ``ValueError`` if there are multiple places and no ``place_id``."""
        weather = filter_to_place(weather, self.place_id)
        return latest_per_hour(weather, self.time_zone) if self.latest_only else weather


@dataclass(frozen=True)
class HighValueThresholds:
    """Thresholds that a customer group must exceed to count as high-value."""

    trips: int = 10
    spent: float = 300
    tip_percentage: float = GENEROUS_TIP_PERCENT

    def is_exceeded(
        self, trips: Column, spent: Column, tip_percentage: Column
    ) -> Column:
        """Return whether a group exceeds all three thresholds."""
        return (
            (trips > self.trips)
            & (spent > self.spent)
            & (tip_percentage > self.tip_percentage)
        )


def trip_enriched(
    facts: DataFrame,
    weather: DataFrame,
    config: WeatherJoinConfig = WeatherJoinConfig(),
) -> DataFrame:
    """Left join each trip to every observation in its pickup hour. Unmatched trips appear once, with null weather."""
    observations = config.select(weather).select(
        observed_hour(config.time_zone).alias("hour"),
        *READING_COLUMNS,
        "weather_category"
    )
    return lookup_join(facts, observations, {"hour": pickup_hour()})


def with_weather_asof(
    trips: DataFrame,
    weather: DataFrame,
    tolerance: timedelta = timedelta(hours=3),
    time_zone: str = CITY_TIME_ZONE,
) -> DataFrame:
    """Add the latest readings as of pickup and their local time, ``observed_at``, keeping one row per trip."""
    readings = weather.filter(F.isnotnull("timestamp")).select(
        to_local_time("timestamp", time_zone).alias("observed_at"),
        *READING_COLUMNS,
        "timestamp",
        "file_name"
    )
    deduplicated = latest_per_key(
        readings, ["observed_at"], ["timestamp", "file_name"]
    ).drop("timestamp", "file_name")
    return asof_join(trips, PICKUP, deduplicated, "observed_at", tolerance)


def summary_totals(trips: DataFrame, *keys: str) -> DataFrame:
    """Compute the additive trip aggregates needed by the hourly mart."""
    return aggregate_trips_by_hour(
        trips, *keys, minutes=duration_minutes(), tip=tip_percentage()
    )


def build_summary_rows(totals: DataFrame, count_column: str) -> DataFrame:
    """Convert totals per hour and category to hourly mart rows. ``count_column`` holds the number of pairs."""
    return totals.select(
        hour_start("hour").alias("pickup_hour"),
        "weather_category",
        F.col(count_column).alias("total_trips"),
        mean_from_sum_and_count("minutes").alias("avg_trip_duration"),
        mean_from_sum_and_count("tip").alias("avg_tip_percentage"),
    )


def summary_from_totals(
    totals: DataFrame,
    weather: DataFrame,
    config: WeatherJoinConfig = WeatherJoinConfig(),
) -> DataFrame:
    """Build the hourly mart from the output of ``summary_totals``."""
    weather_totals = aggregate_weather_by_hour(
        config.select(weather), "weather_category", time_zone=config.time_zone
    )
    return build_summary_rows(join_hourly_totals(totals, weather_totals), "pairs")


def trip_summary_per_hour(
    trips: DataFrame,
    weather: DataFrame,
    config: WeatherJoinConfig = WeatherJoinConfig(),
) -> DataFrame:
    """Compute count, mean duration and mean tip percentage of the enriched trips per pickup hour and category."""
    return summary_from_totals(summary_totals(trips), weather, config)


def aggregate_customer_hours(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Return ``join_hourly_totals`` per non-null passenger count, with the measures ``amount`` and ``tip``."""
    valid_trips = trips.filter(F.isnotnull("passenger_count"))
    totals = aggregate_trips_by_hour(
        valid_trips, "passenger_count", amount="total_amount", tip=tip_percentage()
    )
    return join_hourly_totals(totals, aggregate_weather_by_hour(weather))


def high_value_customers(
    trips: DataFrame,
    weather: DataFrame,
    thresholds: HighValueThresholds = HighValueThresholds(),
) -> DataFrame:
    """Return the passenger-count groups whose enriched trips exceed the count, spend and tip thresholds."""
    return _high_value_groups(aggregate_customer_hours(trips, weather), thresholds)


def enriched_totals(enriched: DataFrame) -> DataFrame:
    """Pre-aggregate enriched trips per monthly file and hour for the hourly and high-value marts."""
    keys = ["file_month", "weather_category", "passenger_count"]
    return aggregate_trips_by_hour(
        enriched,
        *keys,
        minutes="duree_trajet",
        tip="pourcentage_pourboire",
        amount="total_amount"
    )


def summary_from_enriched_totals(totals: DataFrame) -> DataFrame:
    """Build ``trip_summary_per_hour`` from the output of ``enriched_totals``."""
    return build_summary_rows(
        sum_by_key(
            totals.drop("file_month", "passenger_count"), "hour", "weather_category"
        ),
        "trips",
    )


def high_value_from_enriched_totals(
    totals: DataFrame, thresholds: HighValueThresholds = HighValueThresholds()
) -> DataFrame:
    """Build ``high_value_customers`` from the output of ``enriched_totals``."""
    return _high_value_groups(
        totals.withColumns({"pairs": F.col("trips"), "copies": F.lit(1)}), thresholds
    )


def dashboard_cube(
    trips: DataFrame,
    zones: DataFrame,
    weather: DataFrame,
    time_zone: str = CITY_TIME_ZONE,
) -> DataFrame:
    """Build a cube of totals over borough, hour of day and weather category, counting each trip once.

    The ``rolled_up`` bitmask distinguishes rolled-up dimensions from nulls: 4 for borough, 2 for hour, 1 for category.
    The cube runs on hourly totals to avoid expanding the trips eightfold.
    """
    totals = aggregate_trips_by_hour(
        with_pickup_zone(trips, zones, "borough"),
        "borough",
        amount="total_amount",
        tip="tip_amount",
    )
    return (
        totals.filter(F.isnotnull("hour"))
        .join(local_hourly_weather(weather, time_zone), "hour", "left")
        .withColumn("heure_prisencharge", hour_of_day("hour"))
        .cube("borough", "heure_prisencharge", "weather_category")
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.sum("trips").alias("trips"),
            F.sum("amount_sum").alias("total_amount"),
            F.sum("tip_sum").alias("tip_amount"),
        )
        .select(
            "rolled_up",
            "borough",
            "heure_prisencharge",
            "weather_category",
            "trips",
            "total_amount",
            "tip_amount",
        )
    )


def _high_value_groups(totals: DataFrame, thresholds: HighValueThresholds) -> DataFrame:
    return (
        totals.filter(F.isnotnull("passenger_count"))
        .groupBy("passenger_count")
        .agg(
            F.sum("pairs").alias("total_trips"),
            F.sum(F.col("amount_sum") * F.col("copies")).alias("total_spent"),
            pooled_mean("tip", "copies").alias("avg_tip_percentage"),
        )
        .filter(
            thresholds.is_exceeded(
                F.col("total_trips"), F.col("total_spent"), F.col("avg_tip_percentage")
            )
        )
    )

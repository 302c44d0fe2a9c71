"""Audit reports that reconcile the marts with their inputs and surface data quality issues."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailway.functions.aggregates import share_of_group_total
from hailway.functions.clock import hour_start, month_start
from hailway.functions.weather import DEFAULT_CATEGORY
from hailway.plans.pairs import aggregate_trips_by_hour, aggregate_weather_by_hour
from hailway.schemas import CHARGE_COLUMNS, PICKUP


def unlisted_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the pickup and dropoff zone IDs, including null, that are missing from the zone lookup."""
    endpoints = trips.select(
        "file_month",
        F.col("pulocationid").alias("pickup"),
        F.col("dolocationid").alias("dropoff"),
    )
    zone_usage = (
        endpoints.unpivot("file_month", ["pickup", "dropoff"], "trip_end", "locationid")
        .groupBy("trip_end", "locationid")
        .agg(
            F.count("*").alias("trips"),
            F.min("file_month").alias("first_file_month"),
            F.max("file_month").alias("last_file_month"),
        )
    )
    # Avoid an anti join, which would be pushed below the aggregation and evaluated for every trip.
    known_zones = zones.select("locationid", F.lit(True).alias("listed"))
    return (
        zone_usage.join(known_zones, "locationid", "left")
        .filter(F.isnull("listed"))
        .select(zone_usage.columns)
    )


def file_month_audit(trips: DataFrame) -> DataFrame:
    """Count trips by file month and pickup month to expose late-arriving and misdated records."""
    pickup_month = F.col("pickup_month")
    file_month = month_start("file_month")
    timing = (
        F.when(pickup_month == file_month, "in_month")
        .when(pickup_month < file_month, "earlier")
        .when(pickup_month > file_month, "later")
        .otherwise("unknown")
    )
    return (
        trips.groupBy("file_month", month_start(PICKUP).alias("pickup_month"))
        .agg(F.count("*").alias("trips"))
        .select(
            "file_month",
            "pickup_month",
            timing.alias("timing"),
            "trips",
            share_of_group_total("trips", "file_month").alias("share"),
        )
    )


def billing_audit(trips: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Count and sum the discrepancies between billed totals and itemized charges, per file month and vendor.

    Null charges are treated as 0. Trips with a null total are not counted as bills.
    """
    discrepancy = F.col("total_amount") - sum(map(F.zeroifnull, CHARGE_COLUMNS))
    is_overbilled = discrepancy > tolerance
    is_underbilled = discrepancy < -tolerance
    return trips.groupBy("file_month", "vendorid").agg(
        F.count("total_amount").alias("bills"),
        F.count_if(is_overbilled).alias("overbilled"),
        F.count_if(is_underbilled).alias("underbilled"),
        F.sum(F.when(is_overbilled, discrepancy).otherwise(0.0)).alias(
            "overbilled_amount"
        ),
        F.sum(F.when(is_underbilled, -discrepancy).otherwise(0.0)).alias(
            "underbilled_amount"
        ),
    )


def hour_join_audit(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Report the weather join's fan-out, overcounted revenue and match status for each hour."""
    hourly_weather = (
        aggregate_weather_by_hour(weather, "timestamp")
        .groupBy("hour")
        .agg(
            F.sum("observations").alias("observations"),
            F.count("*").alias("distinct_times"),
        )
    )
    joined = (
        aggregate_trips_by_hour(trips, amount="total_amount")
        .join(hourly_weather, "hour", "full")
        .filter(F.isnotnull("hour"))
        .fillna(0)
    )
    observations = F.col("observations")
    status = (
        F.when(F.col("trips") == 0, "no_trips")
        .when(observations == 0, "no_weather")
        .when(observations == 1, "single")
        .otherwise("multiplied")
    )
    return joined.select(
        hour_start("hour").alias("clock_hour"),
        "trips",
        "observations",
        "distinct_times",
        (F.col("trips") * F.greatest(observations, F.lit(1))).alias("enriched_rows"),
        F.when(observations > 1, F.col("amount_sum") * (observations - 1))
        .otherwise(0.0)
        .alias("excess_amount"),
        status.alias("status"),
    )


def category_audit(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Return each raw weather condition with its category and its number of enriched trip rows."""
    return (
        aggregate_weather_by_hour(weather, "condition", "weather_category")
        .join(aggregate_trips_by_hour(trips), "hour", "left")
        .groupBy("condition", "weather_category")
        .agg(
            (F.col("weather_category") == DEFAULT_CATEGORY).alias("by_default"),
            F.sum("observations").alias("observations"),
            F.sum(F.col("observations") * F.zeroifnull("trips")).alias("enriched_rows"),
        )
    )

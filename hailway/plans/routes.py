"""Reports on routes, the ordered pairs of pickup and dropoff zone."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailway.functions.aggregates import mean_from_sum_and_count, sums_and_counts
from hailway.functions.clock import month_start
from hailway.functions.trips import (
    distance_km,
    duration_minutes,
    has_route,
    pickup_date,
)
from hailway.operators.joins import lookup_join
from hailway.operators.quantiles import (
    exact_quantiles,
    quantiles_and_totals,
    value_counts,
)
from hailway.schemas import PICKUP, ROUTE_COLUMNS, TRIP_KEY_COLUMNS
from hailway.session import materialize

# 2^14 registers: a standard error of 0.8% in at most 16 KB.
_HLL_LG_CONFIG_K = 14


def route_stats(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute trip count, exact median and p90 duration, mean distance and mean fare per route."""
    minutes = duration_minutes()
    quantiles = {"median_minutes": 0.5, "p90_minutes": 0.9}
    totals = [
        F.count("*").alias("trips"),
        *sums_and_counts(km=distance_km(), fare="fare_amount"),
    ]
    routes = quantiles_and_totals(
        trips.filter(has_route()),
        ROUTE_COLUMNS,
        F.when(minutes > 0, minutes),
        quantiles,
        totals,
    )
    zone_names = zones.select("locationid", "zone_name")
    return (
        routes.join(
            zone_names.toDF("pulocationid", "pickup_zone"), "pulocationid", "left"
        )
        .join(zone_names.toDF("dolocationid", "dropoff_zone"), "dolocationid", "left")
        .withColumns(
            {
                "avg_km": mean_from_sum_and_count("km"),
                "avg_fare": mean_from_sum_and_count("fare"),
            }
        )
        .select(
            *ROUTE_COLUMNS,
            "pickup_zone",
            "dropoff_zone",
            "trips",
            *quantiles,
            "avg_km",
            "avg_fare"
        )
    )


def fare_outliers(
    trips: DataFrame, spreads: float = 3, min_trips: int = 5, margin: float = 0.001
) -> DataFrame:
    """Return trips whose fare is more than ``spreads`` interquartile ranges above their route's third quartile.

    Routes with fewer than ``min_trips`` paid trips are skipped. ``margin`` prevents a fare equal to the
    threshold from being flagged because of rounding error.
    """
    fare = F.col("fare_amount")
    q1 = F.col("route_q1")
    q3 = F.col("route_q3")
    paid_trips = trips.filter(has_route() & (fare > 0)).select(
        *TRIP_KEY_COLUMNS, "fare_amount"
    )
    fare_counts = materialize(value_counts(paid_trips, ROUTE_COLUMNS, fare))
    thresholds = (
        exact_quantiles(
            fare_counts,
            ROUTE_COLUMNS,
            F.col("value"),
            {"route_q1": 0.25, "route_q3": 0.75},
            F.col("copies"),
        )
        .filter(F.col("size") >= min_trips)
        .withColumnRenamed("size", "route_trips")
        .withColumn("fare_limit", q3 + (q3 - q1) * spreads)
    )
    is_outlier = fare - F.col("fare_limit") > margin
    return lookup_join(
        paid_trips,
        materialize(thresholds),
        {name: name for name in ROUTE_COLUMNS},
        "inner",
        where=is_outlier,
    )


def frequent_routes(trips: DataFrame, support: float = 0.002) -> DataFrame:
    """Return the routes whose share of all trips with a route is at least ``support``.

    The counts are exact. There are far fewer routes than trips, so partial aggregation already keeps the
    shuffle as small as a sketch would.
    """
    route_counts = (
        trips.filter(has_route())
        .groupBy(ROUTE_COLUMNS)
        .agg(F.count("*").alias("trips"))
    )
    with_total = route_counts.withColumn(
        "total_trips", route_counts.agg(F.sum("trips")).scalar()
    )
    return with_total.filter(
        F.col("trips") >= F.col("total_trips") * F.lit(Decimal(str(support)))
    )


def daily_route_sketches(trips: DataFrame) -> DataFrame:
    """Compute the daily count of trips with a route and a HyperLogLog sketch of those routes."""
    return (
        trips.filter(has_route() & F.isnotnull(PICKUP))
        .groupBy(pickup_date().alias("pickup_date"))
        .agg(
            F.count("*").alias("trips"),
            F.hll_sketch_agg(F.xxhash64(*ROUTE_COLUMNS), _HLL_LG_CONFIG_K).alias(
                "sketch"
            ),
        )
    )


def estimate_distinct_routes(sketches: DataFrame) -> DataFrame:
    """Estimate distinct routes per day, per month and overall by merging the daily sketches."""
    period_starts = {
        "day": F.col("pickup_date"),
        "month": month_start("pickup_date"),
        "all": F.lit(None),
    }
    periods = F.map_from_arrays(
        F.lit(list(period_starts)), F.array(*period_starts.values())
    )
    return (
        sketches.select(
            "trips", "sketch", F.explode(periods).alias("grain", "period_start")
        )
        .groupBy("grain", "period_start")
        .agg(
            F.sum("trips").alias("trips"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("routes"),
        )
    )

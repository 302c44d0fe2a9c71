"""Trip reports that need no weather data: durations, tips, payments and daily KPIs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailway.functions.aggregates import correlation, share_of_group_total
from hailway.functions.clock import month_start
from hailway.functions.trips import (
    distance_class,
    duration_minutes,
    payment_label,
    pickup_date,
    tip_percentage,
)
from hailway.operators.quantiles import quantiles_from_counts, value_counts
from hailway.operators.sampling import stratified_sample
from hailway.plans.facts import with_pickup_zone
from hailway.schemas import PICKUP, TRIP_KEY_COLUMNS

# Duration thresholds in minutes: trips below the first are short, trips above the second are long.
SHORT_TRIP, LONG_TRIP = 10, 30

SAMPLE_COLUMNS = [
    *TRIP_KEY_COLUMNS,
    "trip_distance",
    "fare_amount",
    "tip_amount",
    "total_amount",
]


def duration_distribution(trips: DataFrame) -> DataFrame:
    """Compute count, min, max, exact quartiles and mean of the duration for short, medium, long and all trips."""
    minutes = F.col("value")
    duration_class = (
        F.when(minutes < SHORT_TRIP, "short")
        .when(minutes <= LONG_TRIP, "medium")
        .otherwise("long")
    )
    counts = value_counts(trips, [], duration_minutes()).withColumn(
        "duration_class", F.explode(F.array(duration_class, F.lit("all")))
    )
    quantiles = {
        "min_minutes": 0,
        "q1_minutes": 0.25,
        "median_minutes": 0.5,
        "q3_minutes": 0.75,
        "max_minutes": 1,
    }
    means = counts.groupBy("duration_class").agg(
        (F.sum(minutes * F.col("copies")) / F.sum("copies")).alias("avg_minutes")
    )
    return (
        quantiles_from_counts(counts, ["duration_class"], quantiles)
        .withColumnRenamed("size", "trips")
        .join(means, "duration_class")
    )


def duration_quantiles_by_zone(
    trips: DataFrame, rank_error: float = 0.0002
) -> DataFrame:
    """Estimate p50, p90 and p99 duration per pickup zone in a single pass, using a mergeable sketch."""
    estimates = F.percentile_approx("minutes", [0.5, 0.9, 0.99], round(1 / rank_error))
    return (
        trips.select("pulocationid", duration_minutes().alias("minutes"))
        .groupBy("pulocationid")
        .agg(F.count("minutes").alias("trips"), estimates.alias("estimates"))
        .filter(F.col("trips") > 0)
        .select(
            "pulocationid",
            "trips",
            *[
                F.get("estimates", i).alias(f"{name}_minutes")
                for i, name in enumerate(["p50", "p90", "p99"])
            ],
        )
    )


def tip_by_distance(trips: DataFrame) -> DataFrame:
    """Compute trip count and mean tip percentage per distance class."""
    return trips.groupBy(distance_class().alias("categorie_distance")).agg(
        F.count("*").alias("trips"), F.avg(tip_percentage()).alias("avg_tip_percentage")
    )


def distance_tip_correlation(trips: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of distance and tip percentage over trips where both are non-null."""
    pairs = trips.select("trip_distance", tip_percentage().alias("tip")).dropna()
    return pairs.agg(
        F.count("*").alias("pairs"),
        correlation("trip_distance", "tip").alias("correlation"),
    )


def payment_mix(trips: DataFrame) -> DataFrame:
    """Compute each payment type's share of monthly trips, along with its revenue and tip metrics."""
    keys = ["pickup_month", "type_paiement"]
    return (
        trips.withColumns(
            {"pickup_month": month_start(PICKUP), "type_paiement": payment_label()}
        )
        .groupBy(keys)
        .agg(
            F.count("*").alias("trips"),
            F.count_if(F.col("tip_amount") > 0).alias("tipped_trips"),
            F.sum("total_amount").alias("total_amount"),
            F.avg(tip_percentage()).alias("avg_tip_percentage"),
        )
        .withColumn("share", share_of_group_total("trips", "pickup_month"))
        .select(
            *keys,
            "trips",
            "share",
            "tipped_trips",
            "total_amount",
            "avg_tip_percentage",
        )
    )


def daily_kpis(trips: DataFrame) -> DataFrame:
    """Compute daily trips, passengers and revenue, with rolling 7-day trips and a week-over-week comparison.

    A passenger count that is null or below one is treated as one.
    """
    daily_totals = (
        trips.filter(F.isnotnull(PICKUP))
        .groupBy(pickup_date().alias("day"))
        .agg(
            F.count("*").alias("trips"),
            F.sum(F.greatest("passenger_count", F.lit(1))).alias("passengers"),
            F.sum("total_amount").alias("revenue"),
            F.avg(duration_minutes()).alias("avg_trip_duration"),
        )
    )
    # Explode each day to itself and the next seven to avoid an unpartitioned window over all dates.
    day_offset = F.col("age")
    return (
        daily_totals.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(7))))
        .groupBy(F.date_add("day", day_offset).alias("pickup_date"))
        .agg(
            *[
                F.max(F.when(day_offset == 0, F.col(name))).alias(name)
                for name in daily_totals.columns[1:]
            ],
            F.sum(F.when(day_offset < 7, F.col("trips"))).alias("trips_7d"),
            F.sum(F.when(day_offset == 7, F.col("trips")).otherwise(0)).alias(
                "trips_week_before"
            ),
        )
        .filter(F.isnotnull("trips"))
        .withColumn("week_ratio", F.try_divide("trips", "trips_week_before"))
    )


def exploration_sample(
    trips: DataFrame, zones: DataFrame, rate: float = 0.01, seed: int = 0
) -> DataFrame:
    """Draw a weighted stratified sample that covers every monthly file and borough.

    ``trips`` must be read directly from Parquet: the row index within each file lets duplicate records be
    sampled independently. The same files and seed give the same sample, regardless of file names.
    """
    indexed_trips = trips.select("file_month", *SAMPLE_COLUMNS, "_metadata.row_index")
    strata = ["file_month", "borough"]
    id_columns = ["row_index", *SAMPLE_COLUMNS]
    sample = stratified_sample(
        with_pickup_zone(indexed_trips, zones, "borough"),
        strata,
        id_columns,
        rate,
        seed,
    )
    return sample.select(*strata, "weight", *SAMPLE_COLUMNS)

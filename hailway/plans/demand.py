"""Taxi demand by time and location. Trips are pre-aggregated to keep window function inputs small."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hailway.functions.aggregates import share_of_group_total
from hailway.functions.clock import (
    HOURS_PER_WEEK,
    SECONDS_PER_HOUR,
    epoch_day,
    epoch_hour,
    hour_of_day,
    hour_of_week,
    hour_start,
    month_start,
    epoch_second,
    weekday_name,
)
from hailway.functions.trips import pickup_hour
from hailway.operators.groups import sum_by_key
from hailway.plans.facts import with_pickup_zone
from hailway.plans.marts import HighValueThresholds, aggregate_customer_hours
from hailway.plans.pairs import aggregate_trips_by_hour
from hailway.schemas import DROPOFF, PICKUP


def with_hour_rank(hourly_counts: DataFrame) -> DataFrame:
    """Rank the 24 hours of the day by ``trips`` descending, breaking ties by the earlier hour."""
    rank_window = Window.orderBy(F.desc("trips"), "heure_prisencharge")
    return hourly_counts.withColumn("hour_rank", F.row_number().over(rank_window))


def busiest_hours(trips: DataFrame) -> DataFrame:
    """Count pickups per hour of the day, with each hour's share and rank."""
    valid_trips = trips.filter(F.isnotnull(PICKUP))
    hourly_counts = valid_trips.groupBy(F.hour(PICKUP).alias("heure_prisencharge")).agg(
        F.count("*").alias("trips")
    )
    return with_hour_rank(
        hourly_counts.withColumn("share", share_of_group_total("trips"))
    )


def high_value_by_hour(
    trips: DataFrame,
    weather: DataFrame,
    bar: HighValueThresholds = HighValueThresholds(),
) -> DataFrame:
    """Rank the hours of the day by pickups of high-value passenger groups."""
    weighted_columns = ["amount_sum", "tip_sum", "tip_count"]
    hourly_totals = (
        aggregate_customer_hours(trips, weather)
        .groupBy("passenger_count", hour_of_day("hour").alias("heure_prisencharge"))
        .agg(
            F.sum("trips").alias("trips"),
            F.sum("pairs").alias("pairs"),
            *[
                F.sum(F.col(name) * F.col("copies")).alias(name)
                for name in weighted_columns
            ],
        )
    )
    group_window = Window.partitionBy("passenger_count")
    pair_count, amount_sum, tip_sum, tip_count = (
        F.sum(name).over(group_window) for name in ["pairs", *weighted_columns]
    )
    flagged = hourly_totals.withColumn(
        "high_value",
        bar.is_exceeded(pair_count, amount_sum, F.try_divide(tip_sum, tip_count)),
    )
    pickups = flagged.filter(F.col("high_value") & F.isnotnull("heure_prisencharge"))
    return with_hour_rank(
        pickups.groupBy("heure_prisencharge").agg(F.sum("trips").alias("trips"))
    )


def weekly_grid(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count each borough's pickups for all 168 hours of the week, filling missing hours with zero."""
    borough_counts = (
        trips.filter(F.isnotnull(PICKUP))
        .withColumn("hour", pickup_hour())
        .groupBy(
            F.col("pulocationid").alias("locationid"),
            hour_of_week("hour").alias("slot"),
        )
        .count()
        .join(zones, "locationid", "left")
        .groupBy("borough", "slot")
        .agg(F.sum("count").alias("trips"))
        .groupBy("borough")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("slot", "trips"))).alias("week"),
            F.sum("trips").alias("total"),
        )
    )
    pickups = F.zeroifnull(F.try_element_at("week", "slot"))
    return borough_counts.withColumn(
        "slot", F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_WEEK - 1)))
    ).select(
        "borough",
        weekday_name(epoch_day("slot").cast("int")).alias("jour_prisencharge"),
        hour_of_day("slot").alias("heure_prisencharge"),
        pickups.alias("trips"),
        (pickups / F.col("total")).alias("share"),
    )


def top_zones_per_borough(trips: DataFrame, zones: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` busiest pickup zones per borough and month, with their share of the borough's trips."""
    group_keys = ["pickup_month", "borough"]
    rank_window = Window.partitionBy(group_keys).orderBy(F.desc("trips"), "locationid")
    return (
        trips.filter(F.isnotnull(PICKUP))
        .groupBy(
            month_start(PICKUP).alias("pickup_month"),
            F.col("pulocationid").alias("locationid"),
        )
        .agg(F.count("*").alias("trips"))
        .join(zones, "locationid")
        .withColumns(
            {
                "zone_rank": F.row_number().over(rank_window),
                "share": share_of_group_total("trips", *group_keys),
            }
        )
        .filter(F.col("zone_rank") <= k)
        .select(*group_keys, "zone_rank", "locationid", "zone_name", "trips", "share")
    )


def zone_hourly_balance(trips: DataFrame) -> DataFrame:
    """Compute the taxi surplus or shortage (dropoffs minus pickups) per zone and hour, with a daily running total."""

    def build_event(zone_column: str, time_column: str, is_arrival: bool):
        return F.struct(
            F.col(zone_column).alias("locationid"),
            epoch_hour(time_column).alias("hour"),
            F.lit(is_arrival).alias("arrives"),
        )

    events = trips.select(
        F.inline(
            F.array(
                build_event("pulocationid", PICKUP, False),
                build_event("dolocationid", DROPOFF, True),
            )
        )
    )
    hourly_counts = (
        events.dropna()
        .groupBy("locationid", "hour")
        .agg(
            F.count_if(~F.col("arrives")).alias("pickups"),
            F.count_if("arrives").alias("dropoffs"),
        )
    )
    net_arrivals = F.col("dropoffs") - F.col("pickups")
    daily_window = Window.partitionBy("locationid", epoch_day("hour")).orderBy("hour")
    return hourly_counts.select(
        "locationid",
        hour_start("hour").alias("clock_hour"),
        "pickups",
        "dropoffs",
        net_arrivals.alias("net_arrivals"),
        F.sum(net_arrivals).over(daily_window).alias("day_balance"),
    )


def concurrent_trips(trips: DataFrame, longest_hours: int = 24) -> DataFrame:
    """Compute active trips, peak concurrency and occupied seconds per hour.

    Records longer than ``longest_hours`` are excluded as meters left running. Trips are split at hour boundaries,
    so a sweep line can process each hour independently, starting from zero, over at most 3601 timestamps.
    """
    start, end = F.col("start"), F.col("end")
    segments = (
        trips.select(
            epoch_second(PICKUP).alias("start"), epoch_second(DROPOFF).alias("end")
        )
        .filter((end - start).between(1, longest_hours * SECONDS_PER_HOUR))
        .withColumn(
            "hour",
            F.explode(
                F.sequence(
                    F.floor(start / SECONDS_PER_HOUR),
                    F.floor((end - 1) / SECONDS_PER_HOUR),
                )
            ),
        )
    )
    hour_boundary = F.col("hour") * SECONDS_PER_HOUR
    start_event = F.struct(
        F.greatest(start - hour_boundary, F.lit(0)).alias("second"),
        F.lit(1).alias("step"),
    )
    end_event = F.struct(
        F.least(end - hour_boundary, F.lit(SECONDS_PER_HOUR)).alias("second"),
        F.lit(-1).alias("step"),
    )
    deltas = (
        segments.select("hour", F.inline(F.array(start_event, end_event)))
        .groupBy("hour", "second")
        .agg(
            F.sum("step").alias("change"),
            F.count_if(F.col("step") > 0).alias("entered"),
        )
    )
    return (
        deltas.withColumn(
            "under_way",
            F.sum("change").over(Window.partitionBy("hour").orderBy("second")),
        )
        .groupBy("hour")
        .agg(
            hour_start("hour").alias("clock_hour"),
            F.sum("entered").alias("active_trips"),
            F.max("under_way").alias("peak_trips"),
            F.sum(-F.col("change") * F.col("second")).alias("occupied_seconds"),
        )
        .drop("hour")
    )


def demand_spikes(
    trips: DataFrame, threshold: float = 3.0, weeks: int = 4
) -> DataFrame:
    """Detect hourly pickup spikes per zone, relative to the same hour in the previous ``weeks``.

    The score is the excess over that baseline in Poisson standard deviations. An hour is eligible only if the
    city has trips on all its baseline dates, so that missing data isn't mistaken for low demand.
    """
    hourly_counts = aggregate_trips_by_hour(
        trips.dropna(subset=[PICKUP, "pulocationid"]), "pulocationid"
    )
    hourly_counts = hourly_counts.withColumn("day", epoch_day("hour"))
    coverage_window = (
        Window.partitionBy(F.pmod("day", F.lit(7)))
        .orderBy("day")
        .rangeBetween(-7 * weeks, -7)
    )
    eligible_days = (
        hourly_counts.groupBy("day")
        .agg(F.sum("trips").alias("city_trips"))
        .select("day", F.count("city_trips").over(coverage_window).alias("covered"))
        .filter(F.col("covered") == weeks)
    )
    baseline_window = (
        Window.partitionBy("pulocationid", hour_of_week("hour"))
        .orderBy("hour")
        .rangeBetween(-HOURS_PER_WEEK * weeks, -HOURS_PER_WEEK)
    )
    baseline = F.col("baseline")
    return (
        hourly_counts.withColumn(
            "baseline", F.zeroifnull(F.sum("trips").over(baseline_window)) / weeks
        )
        .withColumn("score", (F.col("trips") - baseline) / F.sqrt(baseline + 1))
        .filter(F.col("score") >= threshold)
        .join(eligible_days, "day")
        .select(
            "pulocationid",
            hour_start("hour").alias("pickup_hour"),
            "trips",
            "baseline",
            "score",
        )
    )


def sliding_borough_demand(
    trips: DataFrame, zones: DataFrame, step_minutes: int = 15, steps: int = 4
) -> DataFrame:
    """Aggregate pickups and revenue per borough over sliding wall-clock windows.

    Windows last ``step_minutes * steps`` minutes and slide by ``step_minutes``. Trips are pre-aggregated per step,
    so only the totals are replicated across overlapping windows.
    """
    step_totals = (
        with_pickup_zone(trips.filter(F.isnotnull(PICKUP)), zones, "borough")
        .groupBy(
            "borough", F.floor(epoch_second(PICKUP) / (step_minutes * 60)).alias("step")
        )
        .agg(
            F.min(PICKUP).alias("moment"),
            F.count("*").alias("trips"),
            F.sum("total_amount").alias("revenue"),
        )
    )
    window = F.window(
        "moment", f"{step_minutes * steps} minutes", f"{step_minutes} minutes"
    )
    bounds = [
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
    ]
    window_totals = sum_by_key(
        step_totals.select("borough", window, "trips", "revenue"), "borough", "window"
    )
    return window_totals.select("borough", *bounds, "trips", "revenue")

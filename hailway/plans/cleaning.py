"""Validation, deduplication, and handling of reversals and corrections for raw trip records."""

import operator
from datetime import MAXYEAR, MINYEAR, date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hailway.functions.clock import (
    CITY_TIME_ZONE,
    get_dst_transition_dates,
    midnight,
    to_utc_seconds,
)
from hailway.functions.trips import duration_minutes, pickup_date, pickup_hour
from hailway.operators.groups import filter_to_matching_periods
from hailway.operators.joins import lookup_join
from hailway.schemas import DROPOFF, PICKUP, TRIP_KEY_COLUMNS
from hailway.session import materialize

_MAX_PUSHDOWN_YEARS = 40


def with_trip_status(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add a ``status`` column containing 'ok' or the first validation rule that the record fails."""
    known_zones = zones.select("locationid", F.lit(True).alias("listed")).distinct()

    def is_null_or_negative(column: str):
        return F.isnull(column) | (F.col(column) < 0)

    status = (
        F.when(F.isnull(PICKUP) | F.isnull(DROPOFF), "missing_time")
        .when(F.col(DROPOFF) < F.col(PICKUP), "negative_duration")
        .when(is_null_or_negative("trip_distance"), "bad_distance")
        .when(
            is_null_or_negative("fare_amount") | is_null_or_negative("total_amount"),
            "bad_amount",
        )
        .when(F.isnull("listed"), "unknown_zone")
        .otherwise("ok")
    )
    return (
        lookup_join(trips, known_zones, {"locationid": "pulocationid"})
        .withColumn("status", status)
        .drop("listed")
    )


def deduplicate_trips(trips: DataFrame) -> DataFrame:
    """Deduplicate records across all files, keeping the earliest ``file_month`` and the number of ``copies``."""
    dedup_columns = [name for name in trips.columns if name != "file_month"]
    return trips.groupBy(dedup_columns).agg(
        F.min("file_month").alias("file_month"), F.count("*").alias("copies")
    )


def net_of_reversals(trips: DataFrame) -> DataFrame:
    """Compute daily net trips and revenue, where each reversal cancels one charge of the same trip and amount.

    Charges and reversals are counted per trip and amount instead of being matched one to one, so any number
    of duplicates aggregates to a single row.
    """
    amount = F.col("total_amount")
    transaction_counts = (
        trips.dropna(subset=[PICKUP, "total_amount"])
        .groupBy(*TRIP_KEY_COLUMNS, F.abs(amount).alias("amount"))
        .agg(
            F.count_if(amount >= 0).alias("charges"),
            F.count_if(amount < 0).alias("reversals"),
        )
    )
    charges = F.col("charges")
    reversals = F.col("reversals")
    cancelled = F.least(charges, reversals)
    return transaction_counts.groupBy(pickup_date().alias("pickup_date")).agg(
        F.sum(charges).alias("charges"),
        F.sum(reversals).alias("reversals"),
        F.sum(cancelled).alias("cancelled"),
        F.sum(reversals - cancelled).alias("open_reversals"),
        F.sum(charges - cancelled).alias("net_trips"),
        F.sum((charges - cancelled) * F.col("amount")).alias("net_amount"),
    )


def tip_corrections(trips: DataFrame) -> DataFrame:
    """Find paid trips that were resubmitted with a different tip, treating a null tip as a distinct value.

    Each reversal first cancels a charge of the same amount. The data doesn't identify which remaining charge is the
    correction, so ``overcounted_amount`` assumes that the highest is correct and the marts overcount the rest.
    """
    amount = F.col("amount")
    tip = F.col("tip_amount")
    net_charges = F.col("standing")
    is_reversal = (F.col("total_amount") < 0).eqNullSafe(True)
    bills = (
        trips.filter(F.isnotnull(PICKUP) & ((F.col("fare_amount") > 0) | is_reversal))
        .groupBy(
            *TRIP_KEY_COLUMNS,
            F.abs("fare_amount").alias("fare_amount"),
            F.abs("total_amount").alias("amount")
        )
        .agg(
            F.count_if(~is_reversal).alias("charges"),
            F.greatest(
                F.count_if(~is_reversal) - F.count_if(is_reversal), F.lit(0)
            ).alias("standing"),
            F.min(F.when(~is_reversal, tip)).alias("lowest_tip"),
            F.max(F.when(~is_reversal, tip)).alias("highest_tip"),
            F.some(~is_reversal & tip.isNull()).alias("untipped"),
        )
    )
    overcounted_amount = F.sum(net_charges * amount) - F.max(
        F.when(net_charges > 0, amount)
    )
    return (
        bills.groupBy(*TRIP_KEY_COLUMNS, "fare_amount")
        .agg(
            F.sum("charges").alias("records"),
            F.min("lowest_tip").alias("lowest_tip"),
            F.max("highest_tip").alias("highest_tip"),
            F.zeroifnull(overcounted_amount).alias("overcounted_amount"),
            F.some("untipped").alias("untipped"),
        )
        .filter(
            (F.col("lowest_tip") < F.col("highest_tip"))
            | (F.col("untipped") & F.isnotnull("highest_tip"))
        )
        .drop("untipped")
    )


def clock_change_trips(trips: DataFrame, time_zone: str = CITY_TIME_ZONE) -> DataFrame:
    """Return trips whose wall-clock duration is distorted by a DST transition, with their actual elapsed time.

    Timestamps in the repeated hour are ambiguous, so the shortest non-negative duration is used.
    """
    starts = to_utc_seconds(PICKUP, time_zone)
    ends = to_utc_seconds(DROPOFF, time_zone)
    durations = F.flatten(
        F.transform(
            "starts", lambda start: F.transform("ends", lambda end: end - start)
        )
    )
    elapsed_minutes = (
        F.array_min(F.filter(durations, lambda seconds: seconds >= 0)) / 60
    )
    return (
        trips.filter(_dst_pushdown_filter(trips, time_zone))
        .withColumns({"starts": starts, "ends": ends})
        .select(
            *TRIP_KEY_COLUMNS,
            duration_minutes().alias("clock_minutes"),
            elapsed_minutes.alias("elapsed_minutes")
        )
        .filter(F.col("elapsed_minutes") != F.col("clock_minutes"))
    )


def reissue_diff(trips: DataFrame, reissued_trips: DataFrame) -> DataFrame:
    """Return the records whose counts differ between the original and reissued monthly files.

    Trips have no primary key, so a correction appears as one removed and one added record. Only the reissued months
    of ``trips`` are read. Most hours are unchanged in a reissue, so the two versions are first compared by a
    64-bit checksum per pickup hour, and only records in changed hours are shuffled.
    """
    original_trips = filter_to_matching_periods(trips, reissued_trips, "file_month")
    combined = original_trips.withColumn("side", F.lit(-1)).unionByName(
        reissued_trips.withColumn("side", F.lit(1))
    )
    side = F.col("side")
    hour = F.zeroifnull(pickup_hour())
    # xxhash64 skips nulls, so include a null indicator for each column.
    checksum = F.xxhash64(*trips.columns, *map(F.isnull, trips.columns)).cast(
        "decimal(20)"
    )
    checksum_diffs = combined.groupBy(hour.alias("hour")).agg(
        F.sum(checksum * side).alias("balance")
    )
    changed_hours = materialize(
        checksum_diffs.filter(F.col("balance") != 0).select("hour")
    )

    old_count = F.col("old_copies")
    new_count = F.col("new_copies")
    return (
        lookup_join(combined, changed_hours, {"hour": hour}, "inner")
        .groupBy(trips.columns)
        .agg(
            F.count_if(side < 0).alias("old_copies"),
            F.count_if(side > 0).alias("new_copies"),
        )
        .filter(old_count != new_count)
        .withColumn(
            "change",
            F.when(old_count == 0, "added")
            .when(new_count == 0, "removed")
            .otherwise("recounted"),
        )
    )


def _dst_pushdown_filter(trips: DataFrame, time_zone: str) -> Column:
    """Build a pushdown predicate for trips near a DST transition in the files' years, or outside those years."""
    max_year, min_year = trips.agg(
        F.max(F.year("file_month")), F.min(F.year("file_month"))
    ).first()
    if max_year is None or not MINYEAR + _MAX_PUSHDOWN_YEARS < max_year < MAXYEAR:
        return F.lit(True)
    start = date(max(min_year, max_year - _MAX_PUSHDOWN_YEARS), 1, 1)
    end = date(max_year + 1, 1, 1)
    pickup = F.col(PICKUP)
    dropoff = F.col(DROPOFF)
    day = timedelta(days=1)
    transitions = get_dst_transition_dates(time_zone, start - 2 * day, end + 2 * day)
    conditions = [
        (pickup < midnight(transition + 2 * day))
        & (dropoff >= midnight(transition - day))
        for transition in transitions
    ]
    return reduce(
        operator.or_,
        conditions,
        (pickup < midnight(start)) | (dropoff >= midnight(end)),
    )

"""Weather feed health metrics per place.

Each place's files are reduced to one row per hour before any window function runs, so a window partition is
bounded by the number of hours a 32-bit ``dt`` can represent, regardless of polling frequency.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hailway.functions.clock import hour_start, epoch_second
from hailway.functions.weather import is_late, observed_hour
from hailway.operators.groups import latest_per_key
from hailway.operators.joins import lookup_join
from hailway.operators.json_documents import declared_paths, json_shape, shape_fields
from hailway.operators.quantiles import quantiles_from_counts
from hailway.schemas import READING_COLUMNS, WEATHER_DOCUMENT_SCHEMA
from hailway.session import materialize

# Spike thresholds, larger than any plausible swing within a few hours: in degrees, percent and metres per second.
IMPLAUSIBLE_JUMPS = {"temperature": 10, "humidity": 60, "wind_speed": 20}


def feed_gaps(observations: DataFrame) -> DataFrame:
    """Return each range of missing UTC hours between two observed hours of a place."""
    hour = F.col("hour")
    next_hour = F.col("following")
    return (
        observations.select("place_id", observed_hour().alias("hour"))
        .distinct()
        .withColumn("following", _next_observed_hour())
        .filter(next_hour - hour > 1)
        .select(
            "place_id",
            hour_start(hour + 1).alias("first_missing_hour"),
            hour_start(next_hour - 1).alias("last_missing_hour"),
            (next_hour - hour - 1).alias("missing_hours"),
        )
    )


def feed_latency(observations: DataFrame) -> DataFrame:
    """Compute ingestion latency per place and count the observations late enough to require a mart repair."""
    latency_minutes = (epoch_second("landed_at") - F.unix_seconds("timestamp")) / 60
    latency_counts = materialize(
        observations.groupBy("place_id", latency_minutes.alias("value")).agg(
            F.count("*").alias("copies"),
            F.count_if(is_late()).alias("late"),
            F.max("landed_at").alias("landed_at"),
        )
    )
    quantiles = quantiles_from_counts(
        latency_counts,
        ["place_id"],
        {"median_minutes": 0.5, "p99_minutes": 0.99, "max_minutes": 1},
    )
    totals = latency_counts.groupBy("place_id").agg(
        F.sum("late").alias("late_observations"),
        F.max("landed_at").alias("last_landed"),
    )
    return quantiles.withColumnRenamed("size", "observations").join(totals, "place_id")


def hourly_filled(observations: DataFrame) -> DataFrame:
    """Forward-fill every UTC hour of each place's history with the latest readings as of its end, and their age."""
    return (
        _get_latest_hourly_observations(observations)
        .withColumn("gap", F.zeroifnull(_next_observed_hour() - F.col("hour") - 1))
        .withColumn("hours_stale", F.explode(F.sequence(F.lit(0), "gap")))
        .select(
            "place_id",
            hour_start(F.col("hour") + F.col("hours_stale")).alias("weather_hour"),
            *READING_COLUMNS,
            "hours_stale"
        )
    )


def reading_spikes(
    observations: DataFrame,
    jumps: Mapping[str, float] = IMPLAUSIBLE_JUMPS,
    reach_hours: int = 3,
) -> DataFrame:
    """Return readings that are above both neighbouring hours, or below both, by more than the ``jumps`` threshold.

    Real weather changes persist for a while, so a spike indicates a fault even if the value itself is plausible.
    Each observation is compared with the latest one from the nearest observed hour on each side, provided that
    both are within ``reach_hours``.
    """
    window = _place_window()
    hour = F.col("hour")
    readings = F.struct(*jumps)
    observations = materialize(
        observations.select("place_id", "timestamp", "file_name", *READING_COLUMNS)
    )
    neighbours = _get_latest_hourly_observations(observations).select(
        "place_id",
        "hour",
        F.when(
            hour - F.lag(hour).over(window) <= reach_hours, F.lag(readings).over(window)
        ).alias("earlier"),
        F.when(
            F.lead(hour).over(window) - hour <= reach_hours,
            F.lead(readings).over(window),
        ).alias("later"),
    )
    measure_structs = [
        F.struct(
            F.lit(name).alias("measure"),
            F.col("earlier")[name].cast("double").alias("before"),
            F.col(name).cast("double").alias("reading"),
            F.col("later")[name].cast("double").alias("after"),
            F.lit(float(threshold)).alias("jump"),
        )
        for name, threshold in jumps.items()
    ]
    prev_diff = F.col("reading") - F.col("before")
    next_diff = F.col("reading") - F.col("after")
    threshold = F.col("jump")
    return (
        lookup_join(
            observations,
            materialize(neighbours),
            {"place_id": "place_id", "hour": observed_hour()},
            "inner",
        )
        .select(
            "place_id", "timestamp", "file_name", F.inline(F.array(*measure_structs))
        )
        .filter(
            ((prev_diff > threshold) & (next_diff > threshold))
            | ((prev_diff < -threshold) & (next_diff < -threshold))
        )
        .drop("jump")
    )


def schema_drift(files: DataFrame) -> DataFrame:
    """Report the file count and landing time range of each JSON path and type, and whether the path is declared.

    There are few distinct document shapes, so files are counted per shape before exploding shapes into fields.
    """
    time_range_aggs = [
        F.min("first_landed").alias("first_landed"),
        F.max("last_landed").alias("last_landed"),
    ]
    shapes = files.select(
        json_shape("body").alias("shape"),
        F.col("landed_at").alias("first_landed"),
        F.col("landed_at").alias("last_landed"),
    )
    return (
        shapes.groupBy("shape")
        .agg(F.count("*").alias("files"), *time_range_aggs)
        .select("*", F.inline(shape_fields("shape")))
        .groupBy("path", "json_type")
        .agg(F.sum("files").alias("files"), *time_range_aggs)
        .withColumn(
            "declared", F.col("path").isin(declared_paths(WEATHER_DOCUMENT_SCHEMA))
        )
    )


def archive_inventory(archive: DataFrame) -> DataFrame:
    """Count files, places, bytes and distinct bodies per landing day. Bodies are compared by SHA-256 hash."""
    digests = archive.select(
        "landed_on",
        "place_id",
        F.octet_length("body").cast("long").alias("bytes"),
        F.sha2("body", 256).alias("digest"),
    )
    return digests.groupBy("landed_on").agg(
        F.count("*").alias("files"),
        F.count_distinct("place_id").alias("places"),
        F.sum("bytes").alias("body_bytes"),
        F.max("bytes").alias("largest_body_bytes"),
        F.count_distinct("digest").alias("distinct_bodies"),
    )


def _get_latest_hourly_observations(observations: DataFrame) -> DataFrame:
    readings = observations.select(
        "place_id",
        observed_hour().alias("hour"),
        "timestamp",
        "file_name",
        *READING_COLUMNS
    )
    return latest_per_key(readings, ["place_id", "hour"], ["timestamp", "file_name"])


def _place_window() -> WindowSpec:
    return Window.partitionBy("place_id").orderBy("hour")


def _next_observed_hour() -> Column:
    return F.lead("hour").over(_place_window())

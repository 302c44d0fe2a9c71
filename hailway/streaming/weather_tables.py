"""Streaming jobs that deduplicate and aggregate the weather feed. Results don't depend on file batching or order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hailway import tables
from hailway.functions.aggregates import mean_from_sum_and_count
from hailway.functions.clock import month_label, to_local_time
from hailway.functions.weather import is_wet, observed_date
from hailway.operators.groups import (
    latest_per_key,
    merge_intervals,
    filter_to_matching_periods,
)
from hailway.operators.joins import lookup_join, null_safe_join
from hailway.plans.weather import observations
from hailway.schemas import READING_COLUMNS
from hailway.session import cached
from hailway.sources.batches import THROUGH_BATCH, compact, compaction_is_due
from hailway.sources.lake import Lake
from hailway.sources.merges import merge_aggregates
from hailway.streaming.runner import Batch, StreamOptions, stream_into


def keep_distinct(
    files: DataFrame, lake: Lake, options: StreamOptions = StreamOptions()
) -> StreamingQuery:
    """Append new observations, deduplicated by place, timestamp and readings.

    The target table serves as the deduplication state: each batch is anti-joined against the date partitions it covers.
    """
    table = tables.WEATHER_DISTINCT
    dedup_keys = ["place_id", "timestamp", *READING_COLUMNS]

    def write_batch(batch: Batch) -> None:
        with cached(batch.rows) as batch_df:
            new_df = batch_df.distinct()
            if lake.exists(table):
                existing_df = filter_to_matching_periods(
                    lake.read(table), batch_df, "observed_on"
                )
                new_df = null_safe_join(new_df, existing_df, dedup_keys, "left_anti")
            output_df = new_df.hint("rebalance", "observed_on").withColumn(
                THROUGH_BATCH, F.lit(batch.number).cast("long")
            )
            lake.add_partitions(table, output_df, ["observed_on", THROUGH_BATCH])
        if compaction_is_due(batch.number):
            compact(lake, table, ["observed_on"])

    stream = observations(files).select(
        *dedup_keys, observed_date().alias("observed_on")
    )
    return stream_into(stream, lake, table, write_batch, options)


def keep_latest_revision(
    files: DataFrame, lake: Lake, options: StreamOptions = StreamOptions()
) -> StreamingQuery:
    """Upsert the most recently landed record for each place and observation time, with a version count."""
    table = tables.WEATHER_REVISED

    def merge_revisions(df: DataFrame) -> DataFrame:
        key_columns = ["observed_on", "place_id", "timestamp"]
        return latest_per_key(
            df, key_columns, ["landed_at", "file_name"], versions=F.sum("versions")
        )

    def write_batch(batch: Batch) -> None:
        merge_aggregates(
            lake, table, batch.rows, "observed_on", merge_revisions, batch.write_id
        )

    stream = observations(files).select(
        "place_id",
        "timestamp",
        "file_name",
        "landed_at",
        *READING_COLUMNS,
        F.lit(1).alias("versions"),
        observed_date().alias("observed_on"),
    )
    return stream_into(stream, lake, table, write_batch, options)


def keep_daily_stats(
    files: DataFrame, lake: Lake, options: StreamOptions = StreamOptions()
) -> StreamingQuery:
    """Maintain observation counts, temperature statistics and maximum wind speed per place and UTC day."""
    table = tables.WEATHER_DAILY

    def aggregate_daily(df: DataFrame) -> DataFrame:
        sum_columns = [
            "observations",
            "rainy_observations",
            "temperature_sum",
            "temperature_count",
        ]
        daily_df = df.groupBy("month", "place_id", "observed_on").agg(
            *[F.sum(name).alias(name) for name in sum_columns],
            F.min("min_temperature").alias("min_temperature"),
            F.max("max_temperature").alias("max_temperature"),
            F.max("max_wind_speed").alias("max_wind_speed"),
        )
        return daily_df.withColumn(
            "avg_temperature", mean_from_sum_and_count("temperature")
        )

    def write_batch(batch: Batch) -> None:
        merge_aggregates(
            lake, table, batch.rows, "month", aggregate_daily, batch.write_id
        )

    temperature = F.col("temperature")
    stream = observations(files).select(
        month_label(observed_date()).alias("month"),
        "place_id",
        observed_date().alias("observed_on"),
        F.lit(1).alias("observations"),
        is_wet().cast("int").alias("rainy_observations"),
        temperature.alias("temperature_sum"),
        temperature.isNotNull().cast("int").alias("temperature_count"),
        temperature.alias("min_temperature"),
        temperature.alias("max_temperature"),
        F.col("wind_speed").alias("max_wind_speed"),
    )
    return stream_into(stream, lake, table, write_batch, options)


def keep_current_weather(
    files: DataFrame, lake: Lake, options: StreamOptions = StreamOptions()
) -> StreamingQuery:
    """Maintain each place's latest observation, the start time of its current category, and the previous category.

    Late-arriving data can split the current run of same-category observations at any point, so a state table stores
    the whole run plus the observation before it. Older rows can be evicted: new data only moves that boundary forward.
    """
    state_table = tables.WEATHER_CURRENT_RUNS

    def write_batch(batch: Batch) -> None:
        combined_df = (
            batch.rows.unionByName(lake.read(state_table)).distinct()
            if lake.exists(state_table)
            else batch.rows
        )
        with cached(combined_df):
            boundaries_df = _collect_categories_by_recency(combined_df).select(
                "place_id", F.get("categories", 1)["last"].alias("boundary")
            )
            should_retain = F.isnull("boundary") | (
                _observation_sort_key() >= F.col("boundary")
            )
            retained_df = lookup_join(
                combined_df,
                boundaries_df,
                {"place_id": "place_id"},
                "inner",
                where=should_retain,
            )
            state_df = lake.replace(state_table, retained_df.drop("boundary"))
        current = F.get("categories", 0)
        previous = F.get("categories", 1)
        current_df = _collect_categories_by_recency(state_df).select(
            "place_id",
            current["last"]["timestamp"].alias("timestamp"),
            current["weather_category"].alias("weather_category"),
            current["last"]["temperature"].alias("temperature"),
            current["since"].alias("category_since"),
            previous["weather_category"].alias("previous_category"),
        )
        lake.replace(tables.WEATHER_CURRENT, current_df)

    stream = observations(files).select(
        "place_id", "timestamp", "file_name", "weather_category", "temperature"
    )
    return stream_into(stream, lake, state_table, write_batch, options)


def keep_rain_episodes(
    files: DataFrame,
    lake: Lake,
    options: StreamOptions = StreamOptions(),
    gap_seconds: int = 7200,
) -> StreamingQuery:
    """Sessionize each place's wet observations into rain episodes, with gaps of at most ``gap_seconds``.

    Episodes are partitioned by end month. A batch can only extend or merge episodes that end no earlier than
    ``gap_seconds`` before its oldest observation, so earlier partitions are not rewritten.
    """
    table = tables.RAIN_EPISODES

    def write_batch(batch: Batch) -> None:
        with cached(batch.rows) as intervals_df:
            affected_partitions = []
            if lake.exists(table):
                cutoff = F.timestamp_seconds(
                    F.unix_seconds(F.min("first_observed")) - gap_seconds
                )
                start_month = intervals_df.agg(
                    month_label(to_local_time(cutoff))
                ).first()[0]
                affected_partitions = [
                    partition
                    for partition in lake.partitions(table)
                    if partition >= (start_month,)
                ]
                intervals_df = intervals_df.unionByName(
                    lake.read(table).filter(F.col("month") >= start_month).drop("month")
                )
            episodes_df = _sessionize_episodes(intervals_df, gap_seconds).withColumn(
                "month", month_label(to_local_time("last_observed"))
            )
            lake.replace_partitions(
                table,
                episodes_df,
                ["month"],
                covering=affected_partitions,
                write_id=batch.write_id,
            )

    stream = (
        observations(files)
        .filter(is_wet())
        .select(
            "place_id",
            F.col("timestamp").alias("first_observed"),
            F.col("timestamp").alias("last_observed"),
            F.lit(1).alias("observations"),
            F.col("wind_speed").alias("max_wind_speed"),
        )
    )
    return stream_into(stream, lake, table, write_batch, options)


STREAM_WRITERS = {
    tables.WEATHER_DISTINCT: keep_distinct,
    tables.WEATHER_REVISED: keep_latest_revision,
    tables.WEATHER_DAILY: keep_daily_stats,
    tables.WEATHER_CURRENT: keep_current_weather,
    tables.RAIN_EPISODES: keep_rain_episodes,
}


def _observation_sort_key() -> Column:
    """Return a struct that orders observations by timestamp and file name, with the temperature as payload."""
    return F.struct("timestamp", "file_name", "temperature")


def _collect_categories_by_recency(df: DataFrame) -> DataFrame:
    """Collect each place's ``categories`` (at most four) with their last observation and first timestamp, newest first."""
    return (
        df.groupBy("place_id", "weather_category")
        .agg(
            F.max(_observation_sort_key()).alias("last"),
            F.min("timestamp").alias("since"),
        )
        .groupBy("place_id")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("last", "since", "weather_category")), False
            ).alias("categories")
        )
    )


def _sessionize_episodes(df: DataFrame, gap_seconds: int) -> DataFrame:
    intervals_df = df.withColumns(
        {
            "first": F.unix_seconds("first_observed"),
            "last": F.unix_seconds("last_observed"),
        }
    )
    episodes_df = merge_intervals(
        intervals_df,
        ["place_id"],
        gap_seconds,
        observations=F.sum("observations"),
        max_wind_speed=F.max("max_wind_speed"),
    )
    return episodes_df.select(
        "place_id",
        F.timestamp_seconds("first").alias("first_observed"),
        F.timestamp_seconds("last").alias("last_observed"),
        "observations",
        "max_wind_speed",
    )

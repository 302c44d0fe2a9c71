"""Streaming queries that incrementally update trip aggregates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hailway import tables
from hailway.functions.aggregates import sums_and_counts
from hailway.functions.clock import UTC, month_label
from hailway.functions.trips import duration_minutes, pickup_hour, tip_percentage
from hailway.functions.weather import ALL_CATEGORIES, observed_hour
from hailway.jobs.summary import replace_hours
from hailway.operators.groups import sum_by_key
from hailway.plans.demand import sliding_borough_demand
from hailway.plans.marts import build_summary_rows
from hailway.plans.weather import filter_to_place
from hailway.schemas import PICKUP
from hailway.session import cached
from hailway.sources.lake import Lake
from hailway.sources.merges import merge_aggregates
from hailway.streaming.runner import Batch, StreamOptions, stream_into


def start_borough_demand_stream(
    trips: DataFrame,
    zones: DataFrame,
    lake: Lake,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Start a stream that aggregates pickups and revenue per borough in one-hour windows sliding every 15 minutes."""
    table = tables.BOROUGH_DEMAND

    def aggregate_windows(windows: DataFrame) -> DataFrame:
        return sum_by_key(windows, "month", "borough", "window_start", "window_end")

    def write_batch(batch: Batch) -> None:
        windows = sliding_borough_demand(batch.rows, zones).withColumn(
            "month", month_label(F.col("window_start"))
        )
        merge_aggregates(
            lake, table, windows, "month", aggregate_windows, batch.write_id
        )

    return stream_into(
        trips.select(PICKUP, "pulocationid", "total_amount"),
        lake,
        table,
        write_batch,
        options,
    )


def start_hourly_summary_stream(
    trips: DataFrame,
    weather: DataFrame,
    lake: Lake,
    options: StreamOptions = StreamOptions(),
    time_zone: str = UTC,
    place_id: int | None = None,
) -> StreamingQuery:
    """Start a stream that updates the hourly mart from streaming trips and flattened weather observations.

    A stream-stream join would keep every trip in state, so the streams are unioned and aggregated instead, with
    one state row per calendar hour. Whenever either stream updates an hour, the mart's rows for that hour are
    recomputed, which makes batch writes idempotent.

    ``place_id`` selects the city from a multi-place feed. Without it, a batch containing multiple places fails.
    """
    if place_id is not None:
        weather = filter_to_place(weather, place_id)
    place = (
        F.col("place_id") if "place_id" in weather.columns else F.lit(None).cast("long")
    )

    def write_batch(batch: Batch) -> None:
        with cached(batch.rows) as updated_hours:
            filter_to_place(
                updated_hours.select(F.explode("places").alias("place_id")), place_id
            )
            category_counts = F.map_from_arrays(
                F.lit(ALL_CATEGORIES), F.array(*ALL_CATEGORIES)
            )
            observed_categories = F.explode_outer(
                F.map_filter(category_counts, lambda _, count: count > 0)
            )
            pair_counts = (
                updated_hours.filter(F.col("trips") > 0)
                .select(
                    "*", observed_categories.alias("weather_category", "observations")
                )
                .withColumn(
                    "pairs", F.col("trips") * F.coalesce("observations", F.lit(1))
                )
            )
            replace_hours(updated_hours, build_summary_rows(pair_counts, "pairs"), lake)

    trip_events = trips.select(
        pickup_hour().alias("hour"),
        duration_minutes().alias("minutes"),
        tip_percentage().alias("tip"),
    )
    weather_events = weather.filter(F.isnotnull("timestamp")).select(
        observed_hour(time_zone).alias("hour"), "weather_category", place.alias("place")
    )
    category = F.col("weather_category")
    hourly_totals = (
        trip_events.unionByName(weather_events, allowMissingColumns=True)
        .groupBy("hour")
        .agg(
            F.count_if(category.isNull()).alias("trips"),
            F.array(F.min("place"), F.max("place")).alias("places"),
            *sums_and_counts(minutes="minutes", tip="tip"),
            *[F.count_if(category == name).alias(name) for name in ALL_CATEGORIES],
        )
    )
    return stream_into(
        hourly_totals, lake, tables.SUMMARY, write_batch, options, "update"
    )

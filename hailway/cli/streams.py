"""Streaming commands. Each runs until all available files are processed or, with ``--every``, until stopped."""

from argparse import Namespace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hailway import tables
from hailway.cli.arguments import (
    WEATHER_FEED_ARGS,
    LAKE_ARGS,
    TRIP_ARGS,
    lake_from_args,
)
from hailway.jobs.weather import expose_dimension
from hailway.plans.weather import build_weather_rows
from hailway.sources.lake import Lake
from hailway.sources.trips import stream_trips
from hailway.sources.warehouse import Warehouse
from hailway.sources.weather import stream_weather_files
from hailway.sources.zones import read_zones
from hailway.streaming import trip_tables, weather_load, weather_tables
from hailway.streaming.runner import StreamOptions, log_batch


def load_weather(spark: SparkSession, args: Namespace) -> None:
    """Load newly landed weather files into weather and dim_weather, retrying once on failure, then exit."""
    files = _read_landing_stream(spark, args)
    lake = lake_from_args(spark, args)
    weather_load.run_scheduled_load(
        files,
        lake,
        args.run_no,
        _dimension_view_stream_options(lake),
        record_skipped=True,
    )


def stream_weather(spark: SparkSession, args: Namespace) -> None:
    """Stream weather files into weather and dim_weather."""
    lake = lake_from_args(spark, args)
    default_loader = partial(weather_load.load_weather, record_skipped=True)
    loader = (
        weather_load.load_weather_with_quarantine if args.quarantine else default_loader
    )
    loader(
        _read_landing_stream(spark, args),
        lake,
        _dimension_view_stream_options(lake, args.every),
    ).awaitTermination()


def stream_weather_table(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update one of the derived weather tables."""
    start_writer = weather_tables.STREAM_WRITERS[args.weather_table]
    start_writer(
        _read_landing_stream(spark, args),
        lake_from_args(spark, args),
        StreamOptions(args.every),
    ).awaitTermination()


def stream_demand(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update the sliding-window pickup counts per borough."""
    trips = stream_trips(spark, args.trips)
    zones = read_zones(spark, args.zones)
    trip_tables.start_borough_demand_stream(
        trips, zones, lake_from_args(spark, args), StreamOptions(args.every)
    ).awaitTermination()


def stream_summary(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update the hourly mart from the trip and weather streams instead of rebuilding it."""
    trips = stream_trips(spark, args.trips)
    weather = build_weather_rows(_read_landing_stream(spark, args))
    lake = lake_from_args(spark, args)
    options = StreamOptions(args.every)
    trip_tables.start_hourly_summary_stream(
        trips, weather, lake, options, args.time_zone, args.place
    ).awaitTermination()


def stream_to_warehouse(spark: SparkSession, args: Namespace) -> None:
    """Stream weather files into the warehouse's weather table."""
    files = _read_landing_stream(spark, args)
    warehouse = Warehouse.from_environment(spark)
    options = StreamOptions(args.every)
    weather_load.load_weather_to_warehouse(
        files, warehouse, args.checkpoint, options
    ).awaitTermination()


def _read_landing_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return stream_weather_files(spark, args.weather, args.landing_format)


def _dimension_view_stream_options(
    lake: Lake, trigger_interval: str | None = None
) -> StreamOptions:
    """Return stream options with a callback that logs each batch and creates the dimension view if it is missing.

    The view can only be defined after the first batch has created its underlying table.
    """

    def on_batch(table: str, batch_id: int) -> None:
        log_batch(table, batch_id)
        if not lake.exists(tables.DIM_WEATHER):
            expose_dimension(lake)

    return StreamOptions(trigger_interval, on_batch)


COMMANDS = {
    load_weather: [*WEATHER_FEED_ARGS, *LAKE_ARGS, "--run-no"],
    stream_weather: [*WEATHER_FEED_ARGS, *LAKE_ARGS, "--every", "--quarantine"],
    stream_weather_table: ["weather_table", *WEATHER_FEED_ARGS, *LAKE_ARGS, "--every"],
    stream_demand: [*TRIP_ARGS, *LAKE_ARGS, "--every"],
    stream_summary: [
        "--trips",
        *WEATHER_FEED_ARGS,
        *LAKE_ARGS,
        "--every",
        "--time-zone",
        "--place",
    ],
    stream_to_warehouse: [*WEATHER_FEED_ARGS, "--checkpoint", "--every"],
}

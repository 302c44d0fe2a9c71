"""Batch commands that build and maintain tables."""

from argparse import Namespace
from datetime import timedelta

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from hailway import tables
from hailway.cli.arguments import (
    WEATHER_FEED_ARGS,
    LAKE_ARGS,
    MATCH_ARGS,
    TRIP_ARGS,
    lake_from_args,
    hour_match_from_args,
)
from hailway.functions.clock import to_local_time
from hailway.jobs import (
    cleaning,
    daily,
    facts,
    marts,
    retention,
    summary,
    weather,
    zones,
)
from hailway.operators.groups import collect_distinct_periods
from hailway.sources.trips import read_trips
from hailway.sources.warehouse import Warehouse
from hailway.sources.weather import read_weather_files
from hailway.sources.zones import read_zone_lines, read_zones


def run_daily(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the fact table and then the three marts, retrying a failed step once."""
    warehouse_flags = {
        "publish_to": args.publish,
        "weather_from": args.warehouse_weather,
    }
    kwargs = {
        param: Warehouse.from_environment(spark)
        for param, enabled in warehouse_flags.items()
        if enabled
    }
    daily.run_daily(
        args.trips,
        args.zones,
        lake_from_args(spark, args),
        hour_match_from_args(args),
        **kwargs
    ).show(truncate=False)


def load_facts(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the fact table."""
    facts.load_facts(args.trips, args.zones, lake_from_args(spark, args))


def refresh_marts(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the marts from the stored fact and weather tables."""
    lake = lake_from_args(spark, args)
    if args.hourly_only:
        summary.build_summary(
            lake.read(tables.FACTS),
            lake.read(tables.WEATHER),
            lake,
            hour_match_from_args(args),
        )
    else:
        marts.refresh_marts(lake, hour_match_from_args(args))


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Load the monthly files that are missing from the fact table."""
    facts.backfill(
        read_trips(spark, args.trips),
        read_zones(spark, args.zones),
        lake_from_args(spark, args),
        args.max_months,
    )


def apply_reissue(spark: SparkSession, args: Namespace) -> None:
    """Insert or overwrite fact table months from new or reissued files, and update the marts if they exist."""
    lake = lake_from_args(spark, args)
    reissued_df = read_trips(spark, args.trips)
    has_marts = lake.exists(tables.SUMMARY)
    if has_marts and args.hourly_only:
        summary.merge_reissue(
            reissued_df, lake.read(tables.WEATHER), lake, hour_match_from_args(args)
        )
    facts.replace_months(reissued_df, read_zones(spark, args.zones), lake)
    if has_marts and not args.hourly_only:
        marts.refresh_months(
            lake,
            collect_distinct_periods(reissued_df, "file_month"),
            hour_match_from_args(args),
        )


def apply_late_weather(spark: SparkSession, args: Namespace) -> None:
    """Update the marts with late-arriving weather data loaded since a given time."""
    lake = lake_from_args(spark, args)
    weather_df = lake.read(tables.WEATHER)
    late_df = weather_df.filter(
        to_local_time("loaded_at")
        >= F.lit(args.loaded_since.isoformat()).cast("timestamp_ntz")
    )
    if args.hourly_only:
        summary.merge_late_weather(
            late_df, weather_df, lake, hour_match_from_args(args)
        )
    else:
        marts.refresh_for_weather(lake, late_df, hour_match_from_args(args))


def store_by_date(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the fact table copy organised by pickup date."""
    facts.store_by_pickup_date(
        read_trips(spark, args.trips),
        read_zones(spark, args.zones),
        lake_from_args(spark, args),
    )


def merge_layouts(spark: SparkSession, args: Namespace) -> None:
    """Merge trip files with differing schemas into one table with the declared schema."""
    cleaning.merge_trip_schemas(args.trips, lake_from_args(spark, args))


def clean_trips(spark: SparkSession, args: Namespace) -> None:
    """Split trips into valid and rejected tables, then write a deduplicated copy of the valid trips."""
    lake = lake_from_args(spark, args)
    cleaning.quarantine_trips(
        read_trips(spark, args.trips), read_zones(spark, args.zones), lake
    ).show(args.rows)
    cleaning.write_deduplicated_trips(lake.read(tables.VALID_TRIPS), lake)


def merge_zones(spark: SparkSession, args: Namespace) -> None:
    """Merge a CSV download of the zone lookup into its history table."""
    zones.merge_zone_downloads(
        read_zone_lines(spark, args.zones, args.downloaded_on),
        lake_from_args(spark, args),
    )


def archive_weather(spark: SparkSession, args: Namespace) -> None:
    """Archive the weather files in the landing folder."""
    weather.archive_files(
        read_weather_files(spark, args.weather, args.landing_format),
        lake_from_args(spark, args),
    )


def compact_weather(spark: SparkSession, args: Namespace) -> None:
    """Compact the small batches in the weather tables. Run this while their streams are stopped."""
    weather.compact_weather(lake_from_args(spark, args))


def publish(spark: SparkSession, args: Namespace) -> None:
    """Overwrite a warehouse table with the lake table of the same name."""
    Warehouse.from_environment(spark).replace(
        args.table, lake_from_args(spark, args).read(args.table)
    )


def list_unused(spark: SparkSession, args: Namespace) -> None:
    """Print the orphaned data folders that a retention job can delete."""
    for folder in retention.find_orphaned_folders(
        lake_from_args(spark, args), timedelta(days=args.days)
    ):
        print(folder)


COMMANDS = {
    run_daily: [
        *TRIP_ARGS,
        *LAKE_ARGS,
        *MATCH_ARGS,
        "--publish",
        "--warehouse-weather",
    ],
    load_facts: [*TRIP_ARGS, *LAKE_ARGS],
    refresh_marts: [*LAKE_ARGS, *MATCH_ARGS, "--hourly-only"],
    backfill: [*TRIP_ARGS, *LAKE_ARGS, "--max-months"],
    apply_reissue: [*TRIP_ARGS, *LAKE_ARGS, *MATCH_ARGS, "--hourly-only"],
    apply_late_weather: ["--loaded-since", *LAKE_ARGS, *MATCH_ARGS, "--hourly-only"],
    store_by_date: [*TRIP_ARGS, *LAKE_ARGS],
    merge_layouts: ["--trips", *LAKE_ARGS],
    clean_trips: [*TRIP_ARGS, *LAKE_ARGS, "--rows"],
    merge_zones: ["--zones", "--downloaded-on", *LAKE_ARGS],
    archive_weather: [*WEATHER_FEED_ARGS, *LAKE_ARGS],
    compact_weather: LAKE_ARGS,
    publish: ["table", *LAKE_ARGS],
    list_unused: [*LAKE_ARGS, "--days"],
}

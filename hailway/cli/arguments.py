"""Shared CLI arguments and helpers that build objects from them."""

import os
from argparse import Namespace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from hailway.functions.clock import UTC
from hailway.jobs.reports import REPORTS
from hailway.models.trip_models import MODELS
from hailway.plans.marts import WeatherJoinConfig
from hailway.queries.index import all_queries
from hailway.sources.lake import Lake
from hailway.sources.weather import LANDING_FORMATS
from hailway.streaming.weather_tables import STREAM_WRITERS

LAKE_ARGS = ["--lake", "--database"]
TRIP_ARGS = ["--trips", "--zones"]
WEATHER_FEED_ARGS = ["--weather", "--landing-format"]
MATCH_ARGS = ["--time-zone", "--latest-only", "--place"]
OUTPUT_ARGS = ["--output", "--rows", "--vertical"]


def argument_definitions() -> dict[str, dict]:
    """Return ``add_argument`` kwargs by argument name. The ``WEATHER_PATH`` env var sets the default landing folder."""
    landing_folder = os.environ.get("WEATHER_PATH", "data/weather")
    return {
        "--lake": {
            "required": True,
            "help": "location of the tables, local or in an object store",
        },
        "--database": {
            "default": "hailway",
            "help": "catalog database of the tables (%(default)s)",
        },
        "--trips": {"required": True, "help": "Parquet file, folder or glob of trips"},
        "--zones": {
            "required": True,
            "help": "zone lookup: CSV with a header, or .parquet",
        },
        "--downloaded-on": {
            "required": True,
            "type": date.fromisoformat,
            "help": "date that names the download",
        },
        "--weather": {
            "default": landing_folder,
            "help": "landing folder (%(default)s)",
        },
        "--landing-format": {"choices": LANDING_FORMATS, "default": "json"},
        "--time-zone": {
            "default": UTC,
            "help": "clock on which weather is matched to pickups (%(default)s)",
        },
        "--latest-only": {
            "action": "store_true",
            "help": "match only the last observation of each hour",
        },
        "--place": {
            "type": int,
            "help": "the city, in a feed of several places; files in no subfolder have 0",
        },
        "--publish": {
            "action": "store_true",
            "help": "also replace the four tables in the warehouse",
        },
        "--warehouse-weather": {
            "action": "store_true",
            "help": "take the weather from the warehouse's table",
        },
        "--hourly-only": {
            "action": "store_true",
            "help": "keep only the hourly mart, which is far cheaper",
        },
        "--max-months": {"type": int, "help": "stop after this many monthly files"},
        "--loaded-since": {
            "required": True,
            "type": datetime.fromisoformat,
            "help": "a time in UTC",
        },
        "--days": {
            "type": float,
            "default": 7,
            "help": "leave out what was written more recently (%(default)s)",
        },
        "--run-no": {"type": int, "help": "the scheduler's number for this run"},
        "--every": {
            "help": "keep looking for files at this interval, such as '1 minute'"
        },
        "--quarantine": {
            "action": "store_true",
            "help": "send unusable files to the rejects table",
        },
        "--checkpoint": {
            "required": True,
            "help": "durable folder for the stream's progress",
        },
        "--tolerate": {
            "nargs": "*",
            "default": [],
            "help": "tests that may fail, such as dq_nulls.passenger_count",
        },
        "--store": {
            "action": "store_true",
            "help": "also replace the table of the report's name",
        },
        "--cutoff": {
            "required": True,
            "type": date.fromisoformat,
            "help": "first pickup date that isn't learnt from",
        },
        "--history-days": {
            "type": int,
            "default": 91,
            "help": "most stored days to learn from (%(default)s)",
        },
        "--output": {"help": "new folder to write the result to"},
        "--rows": {"type": int, "default": 50, "help": "rows to print (%(default)s)"},
        "--vertical": {"action": "store_true", "help": "print one value per line"},
        "first": {"type": date.fromisoformat, "help": "first date, such as 2026-01-01"},
        "last": {"type": date.fromisoformat, "help": "last date, included"},
        "table": {"help": "name of a stored table"},
        "weather_table": {"choices": list(STREAM_WRITERS)},
        "model": {"choices": list(MODELS)},
        "model_path": {"help": "folder of the stored model"},
        "report": {
            "choices": list(REPORTS),
            "metavar": "report",
            "help": "one of those below",
        },
        "query": {
            "choices": list(all_queries()),
            "metavar": "query",
            "help": "one of those below",
        },
        "folder": {"help": "folder that holds the input tables"},
    }


def lake_from_args(spark: SparkSession, args: Namespace) -> Lake:
    """Build a ``Lake`` from the parsed ``LAKE_ARGS``."""
    return Lake(spark, args.lake, args.database)


def hour_match_from_args(args: Namespace) -> WeatherJoinConfig:
    """Build a ``WeatherJoinConfig`` from the parsed ``MATCH_ARGS``."""
    return WeatherJoinConfig(args.time_zone, args.latest_only, args.place)


def deliver(df: DataFrame, args: Namespace) -> None:
    """Write ``df`` as Parquet or print its first rows in sorted order, depending on the parsed ``OUTPUT_ARGS``."""
    if args.output:
        df.write.parquet(args.output)
    else:
        df.orderBy(*range(1, len(df.columns) + 1)).show(
            args.rows, truncate=False, vertical=args.vertical
        )

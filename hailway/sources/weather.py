"""Readers for the weather feed.

The feed lands one multi-line JSON document per file, either directly in the landing directory or in a subdirectory
named after the numeric place ID. Readers return one row per file (file_name, place_id, landed_at, body) and
leave parsing to ``plans.weather``, so that a malformed file can still be quarantined or archived intact.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from hailway.functions.clock import to_local_time
from hailway.schemas import PARSED_WEATHER_FILE_SCHEMA, WEATHER_FILE_SCHEMA
from hailway.sources.files import file_stream, list_files, read_small_files

# 'json' is a directory of documents; 'parquet' stores the same documents with one row per file.
LANDING_FORMATS = ("json", "parquet")

# Place ID for files that aren't in a place subdirectory.
DEFAULT_PLACE_ID = 0

_DOCUMENT_SUFFIX = ".json"
_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length LONG, content BINARY"
)


def read_weather_files(
    spark: SparkSession, path: str, landing_format: str = "json"
) -> DataFrame:
    """Read all weather files under ``path``, including zero-byte files."""
    # List before reading so that a file that lands in between isn't mistaken for an empty one.
    listing_df = (
        list_files(spark, path, f"*{_DOCUMENT_SUFFIX}")
        if landing_format == "json"
        else None
    )
    files_df = _read_landed_files(
        spark, lambda session: session.read, path, landing_format
    )
    return files_df if listing_df is None else with_empty_files(files_df, listing_df)


def stream_weather_files(
    spark: SparkSession, path: str, landing_format: str = "json"
) -> DataFrame:
    """Stream each file that lands under ``path`` once. Zero-byte files produce no row; see ``with_empty_files``."""
    return _read_landed_files(
        spark,
        partial(file_stream, small_files=landing_format == "json"),
        path,
        landing_format,
    )


def with_empty_files(files_df: DataFrame, listing_df: DataFrame) -> DataFrame:
    """Add a row with an empty body for each JSON file in ``listing_df`` (path, modified) missing from ``files_df``."""
    json_files = listing_df.filter(F.col("path").endswith(_DOCUMENT_SUFFIX))
    placeholder_df = json_files.select(
        *_file_metadata_columns("path", "modified"), F.lit("").alias("body")
    )
    return files_df.unionByName(placeholder_df.join(files_df, "file_name", "left_anti"))


def stream_parsed_weather(spark: SparkSession, path: str) -> DataFrame:
    """Stream already parsed weather documents from the Parquet files that land under ``path``."""
    return file_stream(spark).schema(PARSED_WEATHER_FILE_SCHEMA).parquet(path)


def _read_landed_files(
    spark: SparkSession,
    reader_factory: Callable[[SparkSession], DataFrameReader | DataStreamReader],
    path: str,
    landing_format: str,
) -> DataFrame:
    if landing_format not in LANDING_FORMATS:
        raise ValueError(
            f"landing_format must be one of {LANDING_FORMATS}, not {landing_format!r}"
        )
    if landing_format == "parquet":
        return reader_factory(spark).schema(WEATHER_FILE_SCHEMA).parquet(path)
    return read_small_files(
        spark, lambda session: _read_documents(reader_factory(session), path)
    )


def _read_documents(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    # The text source returns the same bytes, but initializes a Hadoop record reader and its codecs for every file.
    reader = reader.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    files_df = reader.load(
        path, recursiveFileLookup=True, pathGlobFilter=f"*{_DOCUMENT_SUFFIX}"
    )
    metadata_cols = _file_metadata_columns(
        "_metadata.file_path", "_metadata.file_modification_time"
    )
    return files_df.select(
        *metadata_cols, F.col("content").cast("string").alias("body")
    )


def _file_metadata_columns(encoded_path_col: str, modified_col: str) -> list[Column]:
    place_dir = F.nullif(
        F.regexp_extract(encoded_path_col, r"/(-?[0-9]+)/[^/]+$", 1), F.lit("")
    )
    # Escape "+" first: it is literal in a path, but url_decode would turn it into a space.
    base_name = F.url_decode(
        F.replace(
            F.substring_index(encoded_path_col, "/", -1), F.lit("+"), F.lit("%2B")
        )
    )
    return [
        F.concat_ws("/", place_dir, base_name).alias("file_name"),
        F.coalesce(place_dir.try_cast("long"), F.lit(DEFAULT_PLACE_ID)).alias(
            "place_id"
        ),
        to_local_time(modified_col).alias("landed_at"),
    ]

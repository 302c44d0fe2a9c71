"""Batch and streaming readers for the input tables in a dataset folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from hailway.plans.weather import flatten
from hailway.schemas import PARSED_WEATHER_FILE_SCHEMA
from hailway.sources.trips import read_trips, stream_trips
from hailway.sources.weather import (
    read_weather_files,
    stream_parsed_weather,
    stream_weather_files,
)
from hailway.sources.zones import read_zones


@dataclass(frozen=True)
class Dataset:
    """The input tables under ``folder``, each a Parquet file or directory named ``<table>.parquet``."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def trips(self) -> DataFrame:
        """Read the original monthly trip files."""
        return read_trips(self.spark, self.path("taxi_trips"))

    def reissued_trips(self) -> DataFrame:
        """Read the reissued trip files, each a full replacement for one month."""
        return read_trips(self.spark, self.path("taxi_trips_reissue"))

    def zones(self) -> DataFrame:
        """Read the zone lookup, one row per location id."""
        return read_zones(self.spark, self.path("taxi_zones"))

    def zone_lines(self) -> DataFrame:
        """Read later downloads of the zone lookup, one row per CSV line."""
        return self.spark.read.parquet(self.path("zone_csv_lines"))

    def weather(self) -> DataFrame:
        """Read, flatten and label the weather observations for the city covered by the trips."""
        return flatten(
            self.spark.read.schema(PARSED_WEATHER_FILE_SCHEMA).parquet(
                self.path("weather_obs")
            )
        )

    def weather_files(self) -> DataFrame:
        """Read the raw weather documents for all polled locations."""
        return read_weather_files(self.spark, self.path("weather_files"), "parquet")

    def trip_stream(self) -> DataFrame:
        return stream_trips(self.spark, self._pattern("taxi_trips"))

    def weather_stream(self) -> DataFrame:
        return flatten(stream_parsed_weather(self.spark, self._pattern("weather_obs")))

    def weather_file_stream(self) -> DataFrame:
        return stream_weather_files(
            self.spark, self._pattern("weather_files"), "parquet"
        )

    def _pattern(self, table: str) -> str:
        # The streaming file source treats a plain path as a directory; a glob also matches a single file.
        return self.path(f"{{{table}}}")

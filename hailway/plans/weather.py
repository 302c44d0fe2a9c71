"""Parse weather documents into labelled observations. Parsing and labelling also work on streaming DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from hailway.functions.clock import CITY_TIME_ZONE, to_local_time
from hailway.functions.weather import (
    body_length,
    has_content,
    is_wet,
    observed_hour,
    weather_category,
)
from hailway.operators.groups import latest_per_key
from hailway.operators.json_documents import parse_objects
from hailway.schemas import READING_COLUMNS, WEATHER_DOCUMENT_SCHEMA

# Read the measures as strings to distinguish a type mismatch from a missing value.
_RAW_MEASURES_SCHEMA = (
    StructType()
    .add("main", StructType().add("temp", StringType()).add("humidity", StringType()))
    .add("wind", StructType().add("speed", StringType()))
)


def flatten(documents: DataFrame) -> DataFrame:
    """Flatten the nested fields into readings, timestamp, category, and UTC hour and weekday (Sunday is 1)."""
    readings = documents.withColumns(
        {
            "temperature": F.col("main.temp"),
            "humidity": F.col("main.humidity"),
            "wind_speed": F.col("wind.speed"),
            "condition": F.get("weather.main", 0),
            "timestamp": F.timestamp_seconds("dt"),
        }
    )
    utc_time = to_local_time("timestamp")
    return readings.drop(*WEATHER_DOCUMENT_SCHEMA.names).withColumns(
        {
            "weather_category": weather_category(),
            "observation_hour": F.hour(utc_time),
            "day_of_week": F.dayofweek(utc_time),
        }
    )


def build_weather_rows(files: DataFrame) -> DataFrame:
    """Build one weather table row per non-blank file. All readings are null if the file isn't valid JSON."""
    return flatten(
        _parse_weather_files(files.filter(has_content())).drop("body", "well_formed")
    )


def observations(files: DataFrame) -> DataFrame:
    """Return the weather rows with a non-null timestamp."""
    return build_weather_rows(files).filter(F.isnotnull("timestamp"))


def with_file_status(files: DataFrame) -> DataFrame:
    """Flatten every file, keeping its body, and add a ``status``: 'ok' or the first validation failure."""
    has_null_measure = (
        F.isnull("temperature") | F.isnull("humidity") | F.isnull("wind_speed")
    )
    flattened = flatten(_parse_weather_files(files)).withColumn(
        "written", F.when(has_null_measure, F.from_json("body", _RAW_MEASURES_SCHEMA))
    )
    has_type_mismatch = (
        (F.isnotnull("written.main.temp") & F.isnull("temperature"))
        | (F.isnotnull("written.main.humidity") & F.isnull("humidity"))
        | (F.isnotnull("written.wind.speed") & F.isnull("wind_speed"))
    )
    status = (
        F.when(~has_content(), "empty")
        .when(~F.col("well_formed"), "malformed")
        .when(F.isnull("timestamp"), "no_time")
        .when(has_type_mismatch, "bad_type")
        .when(F.isnull("condition"), "no_condition")
        .otherwise("ok")
    )
    return flattened.withColumn("status", status).drop("written", "well_formed")


def filter_to_place(weather: DataFrame, place_id: int | None) -> DataFrame:
    """Filter to ``place_id``. If it is None, return all rows, raising ``ValueError`` if they span multiple places."""
    if place_id is not None:
        return weather.filter(F.col("place_id") == place_id)
    if "place_id" in weather.columns:
        min_id, max_id = weather.agg(F.min("place_id"), F.max("place_id")).first()
        if min_id != max_id:
            raise ValueError(
                f"the weather is that of several places, such as {min_id} and {max_id}; name the city's"
            )
    return weather


def latest_per_hour(weather: DataFrame, time_zone: str) -> DataFrame:
    """Return the latest observation per ``hour`` in ``time_zone``, breaking ties by the greatest file name."""
    readings = weather.filter(F.isnotnull("timestamp")).select(
        observed_hour(time_zone).alias("hour"),
        "timestamp",
        "file_name",
        *READING_COLUMNS,
        "weather_category",
    )
    return latest_per_key(readings, ["hour"], ["timestamp", "file_name"])


def local_hourly_weather(
    weather: DataFrame, time_zone: str = CITY_TIME_ZONE
) -> DataFrame:
    """Return the latest observation per local ``hour``, with a ``wet`` flag."""
    return latest_per_hour(weather, time_zone).withColumn("wet", is_wet())


def _parse_weather_files(files: DataFrame) -> DataFrame:
    parsed = parse_objects(
        files.withColumn("body_chars", body_length()), "body", WEATHER_DOCUMENT_SCHEMA
    )
    # Any non-object element makes the whole array parse as null, although only the first element is needed.
    first_condition = F.when(
        F.col("well_formed"), F.get_json_object("body", "$.weather[0].main")
    )
    fallback = F.array(
        F.struct(first_condition.alias("main"), F.lit(None).cast("int").alias("id"))
    )
    return parsed.withColumn("weather", F.coalesce("weather", fallback))

"""Batch jobs over the raw weather files for all locations."""

from pyspark.sql import DataFrame, SparkSession

from hailway.jobs.weather import archive_files, store_hourly_weather
from hailway.plans import feed
from hailway.plans.weather import observations
from hailway.queries.dataset import Dataset
from hailway.queries.definitions import WITH_FEED
from hailway.sources.lake import Lake


def weather_feed_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find ranges of consecutive hours with no valid observations for each location."""
    return feed.feed_gaps(observations(Dataset(spark, folder).weather_files()))


WEATHER_FEED_GAPS_SQL = f"""{WITH_FEED}
SELECT place_id,
    lag(covered) OVER (PARTITION BY place_id ORDER BY covered) + INTERVAL 1 HOUR AS first_missing_hour,
    covered - INTERVAL 1 HOUR AS last_missing_hour, datediff('hour', first_missing_hour, covered) AS missing_hours
FROM (SELECT DISTINCT place_id, date_trunc('hour', timestamp) AS covered FROM observations)
QUALIFY missing_hours > 0"""


def weather_feed_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the latency from observation time to file arrival for each location."""
    return feed.feed_latency(observations(Dataset(spark, folder).weather_files()))


WEATHER_FEED_LATENCY_SQL = f"""{WITH_FEED}
SELECT place_id, count(*) AS observations, median(delay) AS median_minutes, quantile_cont(delay, 0.99) AS p99_minutes,
    max(delay) AS max_minutes, count(*) FILTER (landed_at > timestamp + INTERVAL 1 HOUR) AS late_observations,
    max(landed_at) AS last_landed
FROM (SELECT *, (floor(epoch(landed_at)) - epoch(timestamp)) / 60 AS delay FROM observations) GROUP BY place_id"""


def weather_hourly_filled(spark: SparkSession, folder: str) -> DataFrame:
    """Write an hourly weather dimension per location, forward-filling missing hours."""
    return store_hourly_weather(
        Dataset(spark, folder).weather_files(), Lake.scratch(spark)
    )


WEATHER_HOURLY_FILLED_SQL = f"""{WITH_FEED},
grid AS (
    SELECT place_id,
        unnest(generate_series(date_trunc('hour', min(timestamp)), max(timestamp), INTERVAL 1 HOUR)) AS weather_hour
    FROM observations GROUP BY place_id),
winners AS (FROM observations QUALIFY file_name = max(file_name) OVER (PARTITION BY place_id, timestamp))
SELECT grid.place_id, weather_hour, temperature, humidity, wind_speed, condition,
    datediff('hour', date_trunc('hour', timestamp), weather_hour) AS hours_stale
FROM grid ASOF JOIN winners ON grid.place_id = winners.place_id AND weather_hour + INTERVAL 1 HOUR > timestamp"""


def weather_reading_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Detect spikes relative to the previous and next hourly readings, which suggest a faulty sensor."""
    return feed.reading_spikes(observations(Dataset(spark, folder).weather_files()))


WEATHER_READING_SPIKES_SQL = f"""{WITH_FEED},
readings AS (
    FROM (
        SELECT place_id, timestamp, file_name, date_trunc('hour', timestamp) AS top, temperature, humidity, wind_speed
        FROM observations)
    UNPIVOT INCLUDE NULLS (reading FOR measure IN (temperature, humidity, wind_speed))),
hourly AS (
    FROM readings
    QUALIFY row_number() OVER (PARTITION BY place_id, measure, top ORDER BY timestamp DESC, file_name DESC) = 1),
sides AS (
    SELECT place_id, measure, top, lag(reading) OVER series AS before, lead(reading) OVER series AS after
    FROM hourly WINDOW series AS (PARTITION BY place_id, measure ORDER BY top)
    QUALIFY lag(top) OVER series >= top - INTERVAL 3 HOUR AND lead(top) OVER series <= top + INTERVAL 3 HOUR)
SELECT place_id, timestamp, file_name, measure, before, reading, after
FROM readings JOIN sides USING (place_id, measure, top)
JOIN (VALUES ('temperature', 10), ('humidity', 60), ('wind_speed', 20)) jumps(measure, jump) USING (measure)
WHERE abs(reading - before) > jump AND abs(reading - after) > jump AND (reading > before) = (reading > after)"""


def weather_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Detect schema drift by comparing the raw documents' fields and types with the declared schema."""
    return feed.schema_drift(Dataset(spark, folder).weather_files())


def weather_file_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the raw files into a lossless archive by landing date and return file statistics per date."""
    return feed.archive_inventory(
        archive_files(Dataset(spark, folder).weather_files(), Lake.scratch(spark))
    )


WEATHER_FILE_COMPACTION_SQL = """
SELECT landed_at::DATE AS landed_on, count(*) AS files, count(DISTINCT place_id) AS places,
    sum(strlen(body))::BIGINT AS body_bytes, max(strlen(body)) AS largest_body_bytes,
    count(DISTINCT body) AS distinct_bodies
FROM weather_files GROUP BY ALL"""

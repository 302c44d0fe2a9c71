"""Queries that build and refresh the data marts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hailway import tables
from hailway.functions.clock import CITY_TIME_ZONE
from hailway.functions.weather import is_late
from hailway.jobs import summary
from hailway.jobs.facts import load_facts, replace_months
from hailway.jobs.marts import MARTS, build_enriched, refresh_marts, refresh_months
from hailway.jobs.reconcile import table_totals
from hailway.jobs.weather import append_weather
from hailway.operators.groups import collect_distinct_periods
from hailway.operators.joins import null_safe_join
from hailway.plans import marts
from hailway.plans.facts import trip_facts
from hailway.queries.dataset import Dataset
from hailway.queries.definitions import (
    CORRECTED_TRIPS,
    HIGH_VALUE_GROUPS,
    WITH_CITY,
    build_city_ctes,
    build_hourly_summary_sql,
)
from hailway.schemas import TRIP_KEY_COLUMNS
from hailway.session import materialize
from hailway.sources.lake import Lake


def trip_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Join each row of the fact table to every stored weather observation in its pickup hour."""
    return build_enriched(_create_lake_with_sources(Dataset(spark, folder)))


TRIP_ENRICHED_SQL = f"{WITH_CITY} FROM pairs"


def trip_summary_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Build the hourly mart: trip count, mean duration and mean tip percentage per weather category."""
    dataset = Dataset(spark, folder)
    return summary.store_summary(
        marts.trip_summary_per_hour(dataset.trips(), dataset.weather()),
        Lake.scratch(spark),
    )


TRIP_SUMMARY_PER_HOUR_SQL = f"{WITH_CITY} {build_hourly_summary_sql()}"


def high_value_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Build the mart of passenger-count groups that exceed the trip, spend and tip thresholds."""
    dataset = Dataset(spark, folder)
    return Lake.scratch(spark).replace(
        tables.HIGH_VALUE,
        marts.high_value_customers(dataset.trips(), dataset.weather()),
    )


HIGH_VALUE_CUSTOMERS_SQL = f"{WITH_CITY} {HIGH_VALUE_GROUPS}"


def marts_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Fully refresh all three marts from the stored source tables and return totals for each."""
    lake = _create_lake_with_sources(Dataset(spark, folder))
    refresh_marts(lake)
    return table_totals(lake, MARTS).drop("rows_without_borough")


_MART_TOTALS = f"""
SELECT 'trip_enriched' AS table_name, count(*) AS row_count, count(*) AS trips, sum(total_amount) AS amount
FROM pairs
UNION ALL SELECT 'trip_summary_per_hour', count(*), coalesce(sum(total_trips), 0)::BIGINT, NULL
FROM ({build_hourly_summary_sql()})
UNION ALL SELECT 'high_value_customers', count(*), coalesce(sum(total_trips), 0)::BIGINT, sum(total_spent)
FROM ({HIGH_VALUE_GROUPS})"""

MARTS_REFRESH_SQL = f"{WITH_CITY} {_MART_TOTALS}"


def marts_month_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Build all three marts, then incrementally refresh the reissued months without reading the others."""
    dataset = Dataset(spark, folder)
    lake = _create_lake_with_sources(dataset)
    reissued_trips = dataset.reissued_trips()
    refresh_marts(lake)
    replace_months(reissued_trips, dataset.zones(), lake)
    refresh_months(lake, collect_distinct_periods(reissued_trips, "file_month"))
    return table_totals(lake, MARTS).drop("rows_without_borough")


MARTS_MONTH_REFRESH_SQL = (
    f"WITH {build_city_ctes(trips=CORRECTED_TRIPS)} {_MART_TOTALS}"
)


def trip_summary_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Build the hourly mart, then update only the hours affected by the reissued files."""
    dataset = Dataset(spark, folder)
    lake = Lake.scratch(spark)
    weather = dataset.weather()
    summary.build_summary(dataset.trips(), weather, lake)
    summary.merge_reissue(dataset.reissued_trips(), weather, lake)
    return summary.read_summary(lake)


TRIP_SUMMARY_INCREMENTAL_SQL = (
    f"WITH {build_city_ctes(trips=CORRECTED_TRIPS)} {build_hourly_summary_sql()}"
)


def trip_summary_late_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Build the hourly mart from on-time weather, merge late-arriving files, and compare the trip counts."""
    dataset = Dataset(spark, folder)
    lake = Lake.scratch(spark)
    weather = dataset.weather()
    join_keys = ["pickup_hour", "weather_category"]
    initial_summary = summary.build_summary(
        dataset.trips(), weather.filter(~is_late()), lake
    )
    previous_counts = materialize(
        initial_summary.select(*join_keys, F.col("total_trips").alias("previous_trips"))
    )
    summary.merge_late_weather(weather.filter(is_late()), weather, lake)
    return null_safe_join(
        summary.read_summary(lake), previous_counts, join_keys, "left"
    ).fillna(0, "previous_trips")


TRIP_SUMMARY_LATE_WEATHER_SQL = f"""{WITH_CITY},
punctual_pairs AS (
    FROM facts LEFT JOIN (FROM weather WHERE landed_at <= timestamp + INTERVAL 1 HOUR)
        ON date_trunc('hour', tpep_pickup_datetime) = date_trunc('hour', timestamp))
SELECT repaired.*, coalesce(previous.total_trips, 0) AS previous_trips
FROM ({build_hourly_summary_sql()}) repaired LEFT JOIN ({build_hourly_summary_sql("punctual_pairs")}) previous
    ON repaired.pickup_hour IS NOT DISTINCT FROM previous.pickup_hour
    AND repaired.weather_category IS NOT DISTINCT FROM previous.weather_category"""


def trip_enriched_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich the facts with only the latest observation of each hour to avoid join fan-out."""
    dataset = Dataset(spark, folder)
    facts = trip_facts(dataset.trips(), dataset.zones())
    enriched = marts.trip_enriched(
        facts, dataset.weather(), marts.WeatherJoinConfig(latest_only=True)
    )
    return Lake.scratch(spark).replace(tables.ENRICHED_LATEST, enriched)


TRIP_ENRICHED_LATEST_SQL = f"""{WITH_CITY}
SELECT facts.*, temperature, humidity, wind_speed, condition, weather_category
FROM facts LEFT JOIN (
    SELECT *, date_trunc('hour', timestamp) AS clock_hour FROM weather
    QUALIFY row_number() OVER (PARTITION BY clock_hour ORDER BY timestamp DESC, file_name DESC) = 1
) ON clock_hour = date_trunc('hour', tpep_pickup_datetime)"""


def trip_summary_local_time(
    spark: SparkSession, folder: str, time_zone: str = CITY_TIME_ZONE
) -> DataFrame:
    """Compute the hourly mart with weather timestamps converted to the trips' local time zone."""
    dataset = Dataset(spark, folder)
    return marts.trip_summary_per_hour(
        dataset.trips(), dataset.weather(), marts.WeatherJoinConfig(time_zone)
    )


TRIP_SUMMARY_LOCAL_TIME_SQL = f"""{WITH_CITY},
local_pairs AS (
    FROM facts LEFT JOIN weather ON date_trunc('hour', tpep_pickup_datetime) = date_trunc('hour', local_time))
{build_hourly_summary_sql("local_pairs")}"""


def trip_weather_asof(spark: SparkSession, folder: str) -> DataFrame:
    """As-of join each trip to the latest weather observation in the three hours up to its pickup."""
    dataset = Dataset(spark, folder)
    return marts.with_weather_asof(
        dataset.trips().select(TRIP_KEY_COLUMNS), dataset.weather()
    )


TRIP_WEATHER_ASOF_SQL = f"""{WITH_CITY}
SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
    local_time AS observed_at, temperature, humidity, wind_speed, condition
FROM (SELECT *, row_number() OVER () AS trip FROM taxi_trips)
LEFT JOIN weather ON tpep_pickup_datetime BETWEEN local_time AND local_time + INTERVAL 3 HOUR
QUALIFY row_number() OVER (PARTITION BY trip ORDER BY local_time DESC, timestamp DESC, file_name DESC) = 1"""


def dashboard_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Write the dashboard's cube of totals by borough, hour of day and weather category."""
    dataset = Dataset(spark, folder)
    cube = marts.dashboard_cube(dataset.trips(), dataset.zones(), dataset.weather())
    return Lake.scratch(spark).replace(tables.DASHBOARD, cube)


DASHBOARD_CUBE_SQL = f"""{WITH_CITY}
SELECT grouping(borough, heure_prisencharge, weather_category)::INT AS rolled_up,
    borough, heure_prisencharge, weather_category,
    count(*) AS trips, sum(total_amount) AS total_amount, sum(tip_amount) AS tip_amount
FROM local_trips WHERE tpep_pickup_datetime IS NOT NULL
GROUP BY CUBE (borough, heure_prisencharge, weather_category) HAVING count(*) > 0"""


def _create_lake_with_sources(dataset: Dataset) -> Lake:
    lake = Lake.scratch(dataset.spark)
    load_facts(dataset.path("taxi_trips"), dataset.path("taxi_zones"), lake)
    append_weather(dataset.weather(), lake, batch_id=0)
    return lake

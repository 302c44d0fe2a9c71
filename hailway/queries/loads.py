"""Queries that load the fact and dimension tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hailway import tables
from hailway.jobs import facts, reconcile
from hailway.jobs.weather import append_weather, expose_dimension
from hailway.jobs.zones import merge_zone_downloads
from hailway.plans.zones import pickups_by_version
from hailway.queries.dataset import Dataset
from hailway.queries.definitions import (
    CORRECTED_TRIPS,
    WITH_CITY,
    ZONE_RECORDS,
    build_city_ctes,
)
from hailway.sources.lake import Lake
from hailway.sources.zones import parse_zone_lines


def fact_taxi_trips_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load all trips into the fact table, with pickup zone and derived columns."""
    dataset = Dataset(spark, folder)
    return facts.load_facts(
        dataset.path("taxi_trips"), dataset.path("taxi_zones"), Lake.scratch(spark)
    )


FACT_TAXI_TRIPS_LOAD_SQL = f"{WITH_CITY} FROM facts"


def fact_month_replace(spark: SparkSession, folder: str) -> DataFrame:
    """Load the fact table, then overwrite the months that have reissued files."""
    dataset = Dataset(spark, folder)
    lake = Lake.scratch(spark)
    facts.load_facts(dataset.path("taxi_trips"), dataset.path("taxi_zones"), lake)
    return facts.replace_months(dataset.reissued_trips(), dataset.zones(), lake)


FACT_MONTH_REPLACE_SQL = f"WITH {build_city_ctes(trips=CORRECTED_TRIPS)} FROM facts"


def fact_backfill_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill all but the last month of the fact table, resume the backfill, and return monthly totals."""
    dataset = Dataset(spark, folder)
    lake = Lake.scratch(spark)
    trips, zones = dataset.trips(), dataset.zones()
    facts.backfill(
        trips,
        zones,
        lake,
        max_months=max(len(facts.missing_months(trips, lake)) - 1, 0),
    )
    facts.backfill(trips, zones, lake)
    return reconcile.facts_by_month(lake.read(tables.FACTS))


FACT_BACKFILL_RESUME_SQL = f"""{WITH_CITY}
SELECT file_month, count(*) AS rows_loaded, count(*) - count(borough) AS rows_without_borough,
    sum(total_amount) AS total_amount,
    min(tpep_pickup_datetime) AS first_pickup, max(tpep_pickup_datetime) AS last_pickup
FROM facts GROUP BY ALL"""


def fact_date_range_read(
    spark: SparkSession,
    folder: str,
    first: date = date(2026, 1, 1),
    last: date = date(2026, 1, 31),
) -> DataFrame:
    """Write the facts by pickup date and read back an inclusive date range."""
    dataset = Dataset(spark, folder)
    lake = Lake.scratch(spark)
    facts.store_by_pickup_date(dataset.trips(), dataset.zones(), lake)
    return facts.read_pickup_dates(lake, first, last)


FACT_DATE_RANGE_READ_SQL = f"""{WITH_CITY}
SELECT *, tpep_pickup_datetime::DATE AS pickup_date
FROM facts WHERE pickup_date BETWEEN DATE '2026-01-01' AND DATE '2026-01-31'"""


def dim_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Write the city's weather observations and expose them as the weather dimension."""
    lake = Lake.scratch(spark)
    append_weather(Dataset(spark, folder).weather(), lake, batch_id=0)
    return expose_dimension(lake)


DIM_WEATHER_SQL = f"{WITH_CITY} SELECT * EXCLUDE (landed_at, local_time) FROM weather"


def zone_lookup_load(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the CSV downloads of the zone lookup into typed records."""
    return parse_zone_lines(Dataset(spark, folder).zone_lines()).drop("well_quoted")


ZONE_LOOKUP_LOAD_SQL = f"SELECT * EXCLUDE (well_quoted) FROM {ZONE_RECORDS}"


def zone_history(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the downloads of the zone lookup into an SCD type 2 dimension."""
    return merge_zone_downloads(
        Dataset(spark, folder).zone_lines(), Lake.scratch(spark)
    )


ZONE_HISTORY_SQL = f"""WITH
downloads AS (
    SELECT downloaded_on, row_number() OVER (ORDER BY downloaded_on) AS n FROM zone_csv_lines GROUP BY downloaded_on),
listings AS (
    FROM {ZONE_RECORDS} JOIN downloads USING (downloaded_on)
    WHERE well_quoted AND locationid IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY n, locationid)),
runs AS (
    SELECT locationid, borough, zone_name, service_zone, run, min(downloaded_on) AS valid_from, max(n) AS last_n
    FROM (
        SELECT *, n - row_number() OVER (PARTITION BY locationid, borough, zone_name, service_zone ORDER BY n) AS run
        FROM listings)
    GROUP BY ALL)
SELECT locationid, valid_from, downloaded_on AS valid_to,
    (row_number() OVER (PARTITION BY locationid ORDER BY valid_from))::INT AS version,
    borough, zone_name, service_zone
FROM runs LEFT JOIN downloads ON n = last_n + 1"""


def zone_version_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate pickups and revenue by zone version, using the name and borough as of the pickup date."""
    return pickups_by_version(
        Dataset(spark, folder).trips(), zone_history(spark, folder)
    )


ZONE_VERSION_TRIPS_SQL = f"""
SELECT pulocationid, version, valid_from, valid_to, borough, zone_name, count(*) AS trips, sum(total_amount) AS revenue
FROM taxi_trips LEFT JOIN ({ZONE_HISTORY_SQL}) ON locationid = pulocationid
    AND tpep_pickup_datetime >= valid_from AND tpep_pickup_datetime < coalesce(valid_to, 'infinity')
GROUP BY ALL"""

"""Queries for input previews, data quality checks, audits and cleaning."""

from pyspark.sql import DataFrame, SparkSession

from hailway.functions.clock import CITY_TIME_ZONE
from hailway.jobs.cleaning import quarantine_trips, write_deduplicated_trips
from hailway.plans import audits, cleaning, quality
from hailway.plans.facts import trip_facts
from hailway.queries.dataset import Dataset
from hailway.queries.definitions import WITH_CITY
from hailway.schemas import CHARGE_COLUMNS, PICKUP, TRIP_SCHEMA
from hailway.sources.lake import Lake


def trip_preview(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Return the first ``n`` trips ordered by pickup time."""
    return quality.preview(Dataset(spark, folder).trips(), n, order_by=[PICKUP])


TRIP_PREVIEW_SQL = f"""
SELECT (row_number() OVER (ORDER BY tpep_pickup_datetime, {", ".join(TRIP_SCHEMA.names)}))::INT AS row_no, *
FROM taxi_trips QUALIFY row_no <= 10"""


def trip_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the nulls in every column of the raw trips."""
    return quality.null_counts(
        spark.read.parquet(Dataset(spark, folder).path("taxi_trips"))
    )


TRIP_NULL_COUNTS_SQL = "SELECT count(*) - count(COLUMNS(*)) FROM taxi_trips"


def dq_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Check that the natural keys of trips, weather and zones are non-null and unique."""
    dataset = Dataset(spark, folder)
    return quality.key_tests(dataset.trips(), dataset.weather(), dataset.zones())


DQ_DUPLICATE_KEYS_SQL = """WITH keys AS (
    SELECT 'taxi_trips' AS table_name, vendorid || '|' || tpep_pickup_datetime || '|' || tpep_dropoff_datetime
        || '|' || pulocationid || '|' || dolocationid AS key
    FROM taxi_trips
    UNION ALL SELECT 'weather_obs', dt::VARCHAR FROM weather_obs
    UNION ALL SELECT 'taxi_zones', locationid::VARCHAR FROM taxi_zones)
SELECT table_name, count(copies) AS total_rows, count(copies) - count(key) AS null_key_rows,
    count(DISTINCT key) FILTER (copies > 1) AS repeated_keys, count(key) - count(DISTINCT key) AS surplus_rows,
    count(copies) = count(DISTINCT key) AS passed
FROM (VALUES ('taxi_trips'), ('weather_obs'), ('taxi_zones')) tested(table_name)
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY table_name, key) AS copies FROM keys) USING (table_name)
GROUP BY table_name"""


def dq_nulls(
    spark: SparkSession, folder: str, allowed_share: float = 0.01
) -> DataFrame:
    """Check the null rate of the enriched trip columns that the marts depend on."""
    dataset = Dataset(spark, folder)
    return quality.null_tests(
        trip_facts(dataset.trips(), dataset.zones()), dataset.weather(), allowed_share
    )


DQ_NULLS_SQL = f"""{WITH_CITY},
tested AS (
    SELECT tpep_pickup_datetime, passenger_count, total_amount, borough, duree_trajet, pourcentage_pourboire,
        temperature, humidity, wind_speed, weather_category
    FROM pairs)
SELECT column_name, total_rows, null_rows, null_rows / nullif(total_rows, 0) AS null_share,
    null_rows * 100 <= total_rows AS passed
FROM (SELECT count(*) AS total_rows, count(*) - count(COLUMNS(*)) FROM tested)
UNPIVOT (null_rows FOR column_name IN (COLUMNS(* EXCLUDE (total_rows))))"""


def dq_metric_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Check the main trip and weather metrics against their allowed ranges."""
    dataset = Dataset(spark, folder)
    return quality.range_tests(dataset.trips(), dataset.weather())


DQ_METRIC_RANGES_SQL = f"""{WITH_CITY},
rules(rule_name, low, high) AS (VALUES
    ('duration', 0, 1440), ('trip_distance', 0, 200), ('fare_amount', 0, NULL), ('tip_percentage', 0, 100),
    ('passenger_count', 1, 6), ('payment_type', 0, 6),
    ('temperature', -60, 60), ('humidity', 0, 100), ('wind_speed', 0, NULL)),
metrics AS (
    FROM (
        SELECT duree_trajet AS duration, trip_distance, fare_amount, pourcentage_pourboire AS tip_percentage,
            passenger_count, payment_type
        FROM facts
        UNION ALL BY NAME SELECT temperature, humidity, wind_speed FROM weather)
    UNPIVOT (value FOR rule_name IN (COLUMNS(*))))
SELECT rule_name, count(value) AS checked,
    count(*) FILTER (value < low) AS too_low, count(*) FILTER (value > high) AS too_high,
    min(value) AS min_value, max(value) AS max_value, too_low + too_high = 0 AS passed
FROM rules LEFT JOIN metrics USING (rule_name) GROUP BY rule_name"""


def dq_month_drift(
    spark: SparkSession, folder: str, allowed_shift: float = 0.1
) -> DataFrame:
    """Check each monthly file's metrics for distribution drift from the previous file."""
    return quality.drift_tests(Dataset(spark, folder).trips(), allowed_shift)


DQ_MONTH_DRIFT_SQL = f"""{WITH_CITY},
binned AS (
    SELECT file_month, metric, floor(sign(value) * ln(abs(value) + 1) * 8) AS bin
    FROM (
        SELECT file_month, duree_trajet AS duration, pourcentage_pourboire AS tip_percentage, trip_distance,
            fare_amount, passenger_count, payment_type
        FROM facts)
    UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE (file_month))))),
bins AS (
    SELECT file_month, metric, sum(own) AS n, sum(1 - own) AS m,
        sum(n) OVER test AS trips, sum(m) OVER test AS trips_month_before
    FROM (
        SELECT *, 1 AS own FROM binned
        UNION ALL SELECT (SELECT min(file_month) FROM taxi_trips WHERE file_month > binned.file_month), metric, bin, 0
        FROM binned)
    GROUP BY file_month, metric, bin WINDOW test AS (PARTITION BY file_month, metric))
SELECT *, shift <= 0.1 AS passed
FROM (
    SELECT file_month, metric, sum(n)::BIGINT AS trips, sum(m)::BIGINT AS trips_month_before,
        sum(abs(n / trips - m / trips_month_before)) / 2 AS shift
    FROM bins WHERE trips > 0 AND trips_month_before > 0 GROUP BY file_month, metric)"""


def dq_zone_references(spark: SparkSession, folder: str) -> DataFrame:
    """List the zone IDs referenced by trips but missing from the lookup table."""
    dataset = Dataset(spark, folder)
    return audits.unlisted_zones(dataset.trips(), dataset.zones())


DQ_ZONE_REFERENCES_SQL = """
SELECT trip_end, locationid, count(*) AS trips,
    min(file_month) AS first_file_month, max(file_month) AS last_file_month
FROM (
    SELECT 'pickup' AS trip_end, pulocationid AS locationid, file_month FROM taxi_trips
    UNION ALL SELECT 'dropoff', dolocationid, file_month FROM taxi_trips)
ANTI JOIN taxi_zones USING (locationid) GROUP BY ALL"""


def trip_file_month_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the trips in each monthly file by actual pickup month."""
    return audits.file_month_audit(Dataset(spark, folder).trips())


TRIP_FILE_MONTH_AUDIT_SQL = """
SELECT file_month, pickup_month,
    CASE sign(datediff('month', file_month, pickup_month))
        WHEN 0 THEN 'in_month' WHEN -1 THEN 'earlier' WHEN 1 THEN 'later' ELSE 'unknown' END AS timing,
    count(*) AS trips, count(*) / sum(count(*)) OVER (PARTITION BY file_month) AS share
FROM (SELECT file_month, date_trunc('month', tpep_pickup_datetime)::DATE AS pickup_month FROM taxi_trips)
GROUP BY file_month, pickup_month"""


def trip_billing_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile billed totals against the sum of their charges, per monthly file and vendor."""
    return audits.billing_audit(Dataset(spark, folder).trips())


TRIP_BILLING_AUDIT_SQL = f"""
SELECT file_month, vendorid, count(gap) AS bills,
    count(*) FILTER (gap > 0.005) AS overbilled, count(*) FILTER (gap < -0.005) AS underbilled,
    coalesce(sum(gap) FILTER (gap > 0.005), 0) AS overbilled_amount,
    coalesce(-sum(gap) FILTER (gap < -0.005), 0) AS underbilled_amount
FROM (SELECT *, total_amount - list_sum([0, {", ".join(CHARGE_COLUMNS)}]) AS gap FROM taxi_trips) GROUP BY ALL"""


def hour_join_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the weather join for fan-out and unmatched trips in each hour."""
    dataset = Dataset(spark, folder)
    return audits.hour_join_audit(dataset.trips(), dataset.weather())


HOUR_JOIN_AUDIT_SQL = f"""{WITH_CITY}
SELECT date_trunc('hour', coalesce(tpep_pickup_datetime, timestamp)) AS clock_hour,
    count(tpep_pickup_datetime) AS trips, count(timestamp) AS observations,
    count(DISTINCT timestamp) AS distinct_times, trips * greatest(observations, 1) AS enriched_rows,
    if(observations > 1, coalesce(sum(total_amount), 0) * (observations - 1), 0) AS excess_amount,
    CASE WHEN trips = 0 THEN 'no_trips' WHEN observations = 0 THEN 'no_weather'
         WHEN observations = 1 THEN 'single' ELSE 'multiplied' END AS status
FROM (FROM taxi_trips UNION ALL BY NAME FROM weather)
WHERE clock_hour IS NOT NULL GROUP BY clock_hour"""


def weather_category_audit(spark: SparkSession, folder: str) -> DataFrame:
    """List the raw conditions mapped to each weather category, with their enriched trip counts."""
    dataset = Dataset(spark, folder)
    return audits.category_audit(dataset.trips(), dataset.weather())


WEATHER_CATEGORY_AUDIT_SQL = f"""{WITH_CITY}
SELECT condition, weather_category, weather_category = 'Orageux' AS by_default,
    count(DISTINCT file_name) AS observations, count(file_month) AS enriched_rows
FROM weather LEFT JOIN taxi_trips ON date_trunc('hour', timestamp) = date_trunc('hour', tpep_pickup_datetime)
GROUP BY ALL"""


def trip_quarantine_load(spark: SparkSession, folder: str) -> DataFrame:
    """Split the raw trips into validated and rejected tables, and return totals for both."""
    dataset = Dataset(spark, folder)
    return quarantine_trips(dataset.trips(), dataset.zones(), Lake.scratch(spark))


TRIP_QUARANTINE_LOAD_SQL = """
SELECT file_month,
    CASE WHEN tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL THEN 'missing_time'
         WHEN tpep_dropoff_datetime < tpep_pickup_datetime THEN 'negative_duration'
         WHEN coalesce(trip_distance, -1) < 0 THEN 'bad_distance'
         WHEN coalesce(fare_amount, -1) < 0 OR coalesce(total_amount, -1) < 0 THEN 'bad_amount'
         WHEN locationid IS NULL THEN 'unknown_zone' ELSE 'ok' END AS status,
    count(*) AS trips, sum(total_amount) AS total_amount
FROM taxi_trips LEFT JOIN taxi_zones ON locationid = pulocationid GROUP BY ALL"""


def trip_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate trip records within and across files, and write the result."""
    return write_deduplicated_trips(Dataset(spark, folder).trips(), Lake.scratch(spark))


TRIP_DEDUP_SQL = """
SELECT * EXCLUDE (file_month), min(file_month) AS file_month, count(*) AS copies FROM taxi_trips GROUP BY ALL"""


def trip_reversal_netting(spark: SparkSession, folder: str) -> DataFrame:
    """Offset reversals against their charges to compute net daily trips and revenue."""
    return cleaning.net_of_reversals(Dataset(spark, folder).trips())


TRIP_REVERSAL_NETTING_SQL = """WITH
records AS (
    SELECT tpep_pickup_datetime::DATE AS pickup_date, total_amount, total_amount < 0 AS reversal,
        (vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid, abs(total_amount)) AS trip
    FROM taxi_trips WHERE tpep_pickup_datetime IS NOT NULL AND total_amount IS NOT NULL),
numbered AS (SELECT *, row_number() OVER (PARTITION BY trip, reversal) AS copy FROM records),
matched AS (SELECT *, count(*) OVER (PARTITION BY trip, copy) = 2 AS paired FROM numbered)
SELECT pickup_date, count(*) FILTER (NOT reversal) AS charges, count(*) FILTER (reversal) AS reversals,
    count(*) FILTER (reversal AND paired) AS cancelled, reversals - cancelled AS open_reversals,
    charges - cancelled AS net_trips, sum(if(reversal OR paired, 0, total_amount)) AS net_amount
FROM matched GROUP BY pickup_date"""


def trip_tip_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """List the trips that were redelivered with a different tip amount."""
    return cleaning.tip_corrections(Dataset(spark, folder).trips())


TRIP_TIP_CORRECTIONS_SQL = """WITH
records AS (
    SELECT * REPLACE (abs(fare_amount) AS fare_amount), coalesce(total_amount < 0, false) AS reversal,
        (vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
         abs(fare_amount), abs(total_amount)) AS bill
    FROM taxi_trips WHERE tpep_pickup_datetime IS NOT NULL AND (fare_amount > 0 OR total_amount < 0)),
matched AS (
    SELECT *, row_number() OVER (PARTITION BY bill, reversal) > sum(reversal::INT) OVER (PARTITION BY bill) AS stands
    FROM records)
SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid, fare_amount,
    count(*) AS records, min(tip_amount) AS lowest_tip, max(tip_amount) AS highest_tip,
    coalesce(sum(total_amount) FILTER (stands) - max(total_amount) FILTER (stands), 0) AS overcounted_amount
FROM matched WHERE NOT reversal
GROUP BY ALL HAVING count(DISTINCT [tip_amount]) > 1"""


def trip_clock_changes(
    spark: SparkSession, folder: str, time_zone: str = CITY_TIME_ZONE
) -> DataFrame:
    """List the trips whose duration is off by an hour due to a DST transition, with their elapsed time."""
    return cleaning.clock_change_trips(Dataset(spark, folder).trips(), time_zone)


TRIP_CLOCK_CHANGES_SQL = f"""{WITH_CITY},
readings AS (
    SELECT *, unnest([4, 4, 5, 5]) AS behind_at_pickup, unnest([4, 5, 4, 5]) AS behind_at_dropoff
    FROM (SELECT *, row_number() OVER () AS trip FROM facts))
SELECT * EXCLUDE (trip)
FROM (
    SELECT trip, vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
        duree_trajet AS clock_minutes,
        min(duree_trajet + 60 * (behind_at_dropoff - behind_at_pickup)) AS elapsed_minutes
    FROM readings
    WHERE timezone('America/New_York', timezone('UTC', tpep_pickup_datetime + to_hours(behind_at_pickup)))
            = tpep_pickup_datetime
        AND timezone('America/New_York', timezone('UTC', tpep_dropoff_datetime + to_hours(behind_at_dropoff)))
            = tpep_dropoff_datetime
        AND duree_trajet + 60 * (behind_at_dropoff - behind_at_pickup) >= 0
    GROUP BY ALL)
WHERE elapsed_minutes <> clock_minutes"""


def trip_reissue_diff(spark: SparkSession, folder: str) -> DataFrame:
    """List the records that reissued monthly files add or remove, or whose duplicate count they change."""
    dataset = Dataset(spark, folder)
    return cleaning.reissue_diff(dataset.trips(), dataset.reissued_trips())


TRIP_REISSUE_DIFF_SQL = """
SELECT *, CASE WHEN old_copies = 0 THEN 'added' WHEN new_copies = 0 THEN 'removed' ELSE 'recounted' END AS change
FROM (
    SELECT * EXCLUDE (issue), count(*) FILTER (issue = 1) AS old_copies, count(*) FILTER (issue = 2) AS new_copies
    FROM (
        SELECT *, 1 AS issue FROM taxi_trips WHERE file_month IN (SELECT file_month FROM taxi_trips_reissue)
        UNION ALL SELECT *, 2 FROM taxi_trips_reissue)
    GROUP BY ALL)
WHERE old_copies <> new_copies"""

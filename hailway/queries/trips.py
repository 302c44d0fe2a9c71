"""Reports on durations, tips, payments and demand."""

from pyspark.sql import DataFrame, SparkSession

from hailway.plans import demand, trip_reports
from hailway.queries.dataset import Dataset
from hailway.queries.definitions import HIGH_VALUE_GROUPS, WITH_CITY


def duration_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Compute duration statistics for short, medium, long and all trips."""
    return trip_reports.duration_distribution(Dataset(spark, folder).trips())


DURATION_DISTRIBUTION_SQL = f"""{WITH_CITY}
SELECT duration_class, count(*) AS trips, min(m) AS min_minutes, quantile_cont(m, 0.25) AS q1_minutes,
    median(m) AS median_minutes, quantile_cont(m, 0.75) AS q3_minutes, max(m) AS max_minutes, avg(m) AS avg_minutes
FROM (
    SELECT duree_trajet AS m,
        unnest(['all', CASE WHEN m < 10 THEN 'short' WHEN m > 30 THEN 'long' ELSE 'medium' END]) AS duration_class
    FROM facts WHERE m IS NOT NULL)
GROUP BY ALL"""


def duration_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median, p90 and p99 trip duration for each pickup zone."""
    return trip_reports.duration_quantiles_by_zone(Dataset(spark, folder).trips())


def tip_by_distance_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the trip count and average tip percentage per distance bucket."""
    return trip_reports.tip_by_distance(Dataset(spark, folder).trips())


TIP_BY_DISTANCE_BUCKET_SQL = f"""{WITH_CITY}
SELECT categorie_distance, count(*) AS trips, avg(pourcentage_pourboire) AS avg_tip_percentage
FROM facts GROUP BY ALL"""


def distance_tip_corr(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the correlation between trip distance and tip percentage."""
    return trip_reports.distance_tip_correlation(Dataset(spark, folder).trips())


DISTANCE_TIP_CORR_SQL = f"""{WITH_CITY}
SELECT count(*) AS pairs, nullif(corr(trip_distance, pourcentage_pourboire), 'NaN') AS correlation
FROM facts WHERE trip_distance IS NOT NULL AND pourcentage_pourboire IS NOT NULL"""


def payment_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report trip share and tip metrics by month and payment type."""
    return trip_reports.payment_mix(Dataset(spark, folder).trips())


PAYMENT_MIX_SQL = f"""{WITH_CITY}
SELECT date_trunc('month', tpep_pickup_datetime)::DATE AS pickup_month, type_paiement, count(*) AS trips,
    count(*) / sum(count(*)) OVER (PARTITION BY pickup_month) AS share,
    count(*) FILTER (tip_amount > 0) AS tipped_trips, sum(total_amount) AS total_amount,
    avg(pourcentage_pourboire) AS avg_tip_percentage
FROM facts GROUP BY pickup_month, type_paiement"""


def daily_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Report daily trips, passengers and revenue, with rolling 7-day and week-over-week trip metrics."""
    return trip_reports.daily_kpis(Dataset(spark, folder).trips())


DAILY_KPIS_SQL = f"""{WITH_CITY},
dates AS (
    SELECT tpep_pickup_datetime::DATE AS pickup_date, count(*) AS trips,
        sum(if(passenger_count >= 1, passenger_count, 1))::BIGINT AS passengers,
        sum(total_amount) AS revenue, avg(duree_trajet) AS avg_trip_duration
    FROM facts WHERE pickup_date IS NOT NULL GROUP BY ALL)
SELECT *,
    (SELECT sum(trips)::BIGINT FROM dates WHERE d.pickup_date - pickup_date BETWEEN 0 AND 6) AS trips_7d,
    coalesce((SELECT trips FROM dates WHERE d.pickup_date - pickup_date = 7), 0) AS trips_week_before,
    trips / (SELECT trips FROM dates WHERE d.pickup_date - pickup_date = 7) AS week_ratio
FROM dates d"""


def trip_stratified_sample(
    spark: SparkSession, folder: str, rate: float = 0.01, seed: int = 0
) -> DataFrame:
    """Draw a reproducible, weighted, stratified sample that covers every borough and monthly file."""
    dataset = Dataset(spark, folder)
    return trip_reports.exploration_sample(dataset.trips(), dataset.zones(), rate, seed)


def busiest_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the hours of the day by pickups."""
    return demand.busiest_hours(Dataset(spark, folder).trips())


BUSIEST_HOURS_SQL = f"""{WITH_CITY}
SELECT heure_prisencharge, count(*) AS trips, count(*) / sum(count(*)) OVER () AS share,
    (row_number() OVER (ORDER BY count(*) DESC, heure_prisencharge))::INT AS hour_rank
FROM facts WHERE heure_prisencharge IS NOT NULL GROUP BY heure_prisencharge"""


def high_value_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the hours of the day by pickups of high-value passenger groups."""
    dataset = Dataset(spark, folder)
    return demand.high_value_by_hour(dataset.trips(), dataset.weather())


HIGH_VALUE_BY_HOUR_SQL = f"""{WITH_CITY}
SELECT heure_prisencharge, count(*) AS trips,
    (row_number() OVER (ORDER BY count(*) DESC, heure_prisencharge))::INT AS hour_rank
FROM facts SEMI JOIN ({HIGH_VALUE_GROUPS}) USING (passenger_count)
WHERE heure_prisencharge IS NOT NULL GROUP BY heure_prisencharge"""


def weekday_hour_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Build a zero-filled weekday-by-hour grid of pickup counts for each borough."""
    dataset = Dataset(spark, folder)
    return demand.weekly_grid(dataset.trips(), dataset.zones())


WEEKDAY_HOUR_DEMAND_SQL = f"""{WITH_CITY},
pickups AS (
    SELECT borough, jour_prisencharge, heure_prisencharge, 1 AS trip FROM facts WHERE heure_prisencharge IS NOT NULL),
grid AS (
    SELECT *, unnest(range(24))::INT AS heure_prisencharge
    FROM (
        SELECT DISTINCT borough,
            unnest(['Lundi', 'Mardi', 'Mercredi', 'Jeudi', 'Vendredi', 'Samedi', 'Dimanche']) AS jour_prisencharge
        FROM pickups))
SELECT borough, jour_prisencharge, heure_prisencharge, count(trip) AS trips,
    count(trip) / sum(count(trip)) OVER (PARTITION BY borough) AS share
FROM (FROM pickups UNION ALL BY NAME FROM grid) GROUP BY borough, jour_prisencharge, heure_prisencharge"""


def top_zones_per_borough(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Return the top ``k`` pickup zones by trip count for each borough and month."""
    dataset = Dataset(spark, folder)
    return demand.top_zones_per_borough(dataset.trips(), dataset.zones(), k)


TOP_ZONES_PER_BOROUGH_SQL = """
SELECT date_trunc('month', tpep_pickup_datetime)::DATE AS pickup_month, borough,
    (row_number() OVER (PARTITION BY pickup_month, borough ORDER BY count(*) DESC, locationid))::INT AS zone_rank,
    locationid, zone_name, count(*) AS trips,
    count(*) / sum(count(*)) OVER (PARTITION BY pickup_month, borough) AS share
FROM taxi_trips JOIN taxi_zones ON locationid = pulocationid WHERE pickup_month IS NOT NULL
GROUP BY pickup_month, borough, locationid, zone_name QUALIFY zone_rank <= 5"""


def zone_hourly_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute net arrivals (dropoffs minus pickups) per zone and hour, with a daily running total."""
    return demand.zone_hourly_balance(Dataset(spark, folder).trips())


ZONE_HOURLY_BALANCE_SQL = """
SELECT locationid, clock_hour, count(*) FILTER (step < 0) AS pickups, count(*) FILTER (step > 0) AS dropoffs,
    sum(step)::BIGINT AS net_arrivals,
    (sum(sum(step)) OVER (PARTITION BY locationid, clock_hour::DATE ORDER BY clock_hour))::BIGINT AS day_balance
FROM (
    SELECT pulocationid AS locationid, date_trunc('hour', tpep_pickup_datetime) AS clock_hour, -1 AS step
    FROM taxi_trips
    UNION ALL SELECT dolocationid, date_trunc('hour', tpep_dropoff_datetime), 1 FROM taxi_trips)
WHERE locationid IS NOT NULL AND clock_hour IS NOT NULL GROUP BY locationid, clock_hour"""


def concurrent_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Compute peak concurrent trips and total occupied time per hour."""
    return demand.concurrent_trips(Dataset(spark, folder).trips())


CONCURRENT_TRIPS_SQL = """WITH
spans AS (
    SELECT floor(epoch(tpep_pickup_datetime))::BIGINT AS began, floor(epoch(tpep_dropoff_datetime))::BIGINT AS ended
    FROM taxi_trips WHERE ended - began BETWEEN 1 AND 86400),
busy AS (
    SELECT top, count(*) AS active_trips,
        sum(least(ended, top + 3600) - greatest(began, top))::BIGINT AS occupied_seconds
    FROM (SELECT *, unnest(range(floor(began / 3600)::BIGINT * 3600, ended, 3600)) AS top FROM spans)
    GROUP BY top),
levels AS (
    SELECT instant, sum(sum(step)) OVER (ORDER BY instant) AS under_way
    FROM (
        SELECT began AS instant, 1 AS step FROM spans
        UNION ALL SELECT ended, -1 FROM spans UNION ALL SELECT top, 0 FROM busy)
    GROUP BY instant)
SELECT make_timestamp(top * 1000000) AS clock_hour, active_trips, max(under_way)::BIGINT AS peak_trips,
    occupied_seconds
FROM busy JOIN levels ON floor(instant / 3600) * 3600 = top GROUP BY ALL"""


def demand_spikes(
    spark: SparkSession, folder: str, threshold: float = 3.0
) -> DataFrame:
    """Detect hourly pickup spikes per zone against a baseline of the same hour in the previous four weeks."""
    return demand.demand_spikes(Dataset(spark, folder).trips(), threshold)


DEMAND_SPIKES_SQL = """WITH
counts AS (
    SELECT pulocationid, date_trunc('hour', tpep_pickup_datetime) AS pickup_hour, count(*) AS trips
    FROM taxi_trips WHERE pulocationid IS NOT NULL AND pickup_hour IS NOT NULL GROUP BY ALL),
comparisons AS (SELECT *, pickup_hour - to_days(unnest([7, 14, 21, 28])) AS earlier FROM counts)
SELECT c.pulocationid, c.pickup_hour, c.trips, avg(coalesce(past.trips, 0)) AS baseline,
    (c.trips - baseline) / sqrt(baseline + 1) AS score
FROM comparisons c LEFT JOIN counts past ON past.pulocationid = c.pulocationid AND past.pickup_hour = c.earlier
WHERE c.earlier::DATE IN (SELECT pickup_hour::DATE FROM counts)
GROUP BY c.pulocationid, c.pickup_hour, c.trips HAVING count(*) = 4 AND score >= 3"""

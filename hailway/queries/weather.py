"""Reports on how weather affects trips."""

from pyspark.sql import DataFrame, SparkSession

from hailway.plans import weather_effects, weather_reports
from hailway.queries.dataset import Dataset
from hailway.queries.definitions import WITH_CITY


def temp_at_peaks(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean temperature for each of the three busiest hours of the day."""
    dataset = Dataset(spark, folder)
    return weather_reports.temperature_at_peaks(dataset.trips(), dataset.weather())


TEMP_AT_PEAKS_SQL = f"""{WITH_CITY},
peaks AS (
    SELECT heure_prisencharge, (row_number() OVER (ORDER BY count(*) DESC, heure_prisencharge))::INT AS hour_rank,
        count(*) AS trips
    FROM facts WHERE heure_prisencharge IS NOT NULL GROUP BY heure_prisencharge QUALIFY hour_rank <= 3)
SELECT peaks.*, count(temperature) AS readings, avg(temperature) AS avg_temperature
FROM peaks JOIN pairs USING (heure_prisencharge) GROUP BY ALL"""


def weather_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Report trip counts by weather category and wind speed bucket."""
    dataset = Dataset(spark, folder)
    return weather_reports.weather_impact(dataset.trips(), dataset.weather())


WEATHER_IMPACT_SQL = f"""{WITH_CITY}
SELECT weather_category,
    CASE WHEN wind_speed >= 10 THEN '>=10' WHEN wind_speed >= 5 THEN '5-10' WHEN wind_speed < 5 THEN '<5' END
        AS wind_class,
    count(*) AS total_trips, count(DISTINCT date_trunc('hour', tpep_pickup_datetime)) AS hours,
    avg(temperature) AS avg_temperature, avg(humidity) AS avg_humidity, avg(wind_speed) AS avg_wind_speed
FROM pairs GROUP BY ALL"""


def behaviour_by_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Compare volume, duration, tips and spending across weather categories."""
    dataset = Dataset(spark, folder)
    return weather_reports.behaviour_by_weather(dataset.trips(), dataset.weather())


BEHAVIOUR_BY_WEATHER_SQL = f"""{WITH_CITY}
SELECT weather_category, count(*) AS total_trips, avg(duree_trajet) AS avg_trip_duration,
    avg(pourcentage_pourboire) AS avg_tip_percentage, avg(total_amount) AS avg_total_amount
FROM pairs GROUP BY ALL"""


def tip_by_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each weather category's mean tip percentage with the overall mean."""
    dataset = Dataset(spark, folder)
    return weather_reports.tip_by_weather(dataset.trips(), dataset.weather())


TIP_BY_WEATHER_SQL = f"""{WITH_CITY}
SELECT *, avg_tip_percentage - overall_tip_percentage AS difference
FROM (
    SELECT weather_category, count(*) AS total_trips, avg(pourcentage_pourboire) AS avg_tip_percentage,
        (SELECT avg(pourcentage_pourboire) FROM pairs) AS overall_tip_percentage
    FROM pairs GROUP BY weather_category)"""


def rain_uplift_by_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each zone's pickup uplift during rain, relative to comparable dry hours."""
    dataset = Dataset(spark, folder)
    return weather_effects.rain_uplift_by_zone(
        dataset.trips(), dataset.zones(), dataset.weather()
    )


RAIN_UPLIFT_BY_ZONE_SQL = f"""{WITH_CITY},
dry_slots AS (SELECT slot, count(*) AS dry_hours FROM local_hours WHERE NOT wet GROUP BY slot),
dry_means AS (
    SELECT pulocationid, slot, count(*) / dry_hours AS mean
    FROM local_trips JOIN dry_slots USING (slot) WHERE NOT wet GROUP BY pulocationid, slot, dry_hours),
expected AS (
    SELECT pulocationid AS locationid, sum(mean) AS trips
    FROM local_hours JOIN dry_means USING (slot) WHERE wet GROUP BY ALL),
observed AS (
    SELECT pulocationid AS locationid, count(*) AS trips
    FROM local_trips JOIN dry_slots USING (slot) WHERE wet GROUP BY ALL)
SELECT locationid, zone_name, coalesce(observed.trips, 0) AS wet_trips,
    coalesce(expected.trips, 0) AS expected_trips, wet_trips / expected.trips AS uplift
FROM taxi_zones LEFT JOIN observed USING (locationid) LEFT JOIN expected USING (locationid)"""


def rain_spell_trips(spark: SparkSession, folder: str) -> DataFrame:
    """List the city's runs of consecutive rainy hours, with trip counts before, during and after each."""
    dataset = Dataset(spark, folder)
    return weather_effects.rain_spell_trips(dataset.trips(), dataset.weather())


RAIN_SPELL_TRIPS_SQL = f"""{WITH_CITY},
spells AS (
    SELECT min(clock_hour) AS spell_start, max(clock_hour) + INTERVAL 1 HOUR AS spell_end, count(*) AS hours
    FROM (
        SELECT clock_hour, clock_hour - to_hours(row_number() OVER (ORDER BY clock_hour)) AS spell
        FROM local_hours WHERE wet)
    GROUP BY spell),
pickups AS (SELECT tpep_pickup_datetime AS t FROM taxi_trips)
SELECT *,
    (SELECT count(*) FROM pickups WHERE t >= spell_start AND t < spell_end) AS trips,
    (SELECT count(*) FROM pickups WHERE date_trunc('hour', t) = spell_start - INTERVAL 1 HOUR) AS trips_hour_before,
    (SELECT count(*) FROM pickups WHERE date_trunc('hour', t) = spell_end) AS trips_hour_after,
    (SELECT count(*) FROM pickups WHERE t >= spell_start - INTERVAL 7 DAY AND t < spell_end - INTERVAL 7 DAY)
        AS trips_week_before
FROM spells"""


def speed_by_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Compare median speeds in wet and dry hours, by borough and hour of the day."""
    dataset = Dataset(spark, folder)
    return weather_effects.speed_by_weather(
        dataset.trips(), dataset.zones(), dataset.weather()
    )


SPEED_BY_WEATHER_SQL = f"""{WITH_CITY}
SELECT borough, heure_prisencharge, wet, count(*) AS trips,
    median(trip_distance * 1.609e0 / (duree_trajet / 60)) AS median_kmh
FROM local_trips WHERE duree_trajet > 0 AND trip_distance > 0 AND wet IS NOT NULL GROUP BY ALL"""


def weather_demand_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlate hourly pickups with temperature, humidity and wind, before and after removing weekly seasonality."""
    dataset = Dataset(spark, folder)
    return weather_effects.demand_correlation(dataset.trips(), dataset.weather())


WEATHER_DEMAND_CORRELATION_SQL = f"""{WITH_CITY},
demands AS (
    SELECT local_hours.*, count(file_month) AS demand
    FROM local_hours LEFT JOIN taxi_trips ON clock_hour = date_trunc('hour', tpep_pickup_datetime) GROUP BY ALL),
series AS (
    SELECT measure, reading, demand, reading - avg(reading) OVER usual AS x, demand - avg(demand) OVER usual AS y
    FROM demands UNPIVOT (reading FOR measure IN (temperature, humidity, wind_speed))
    WINDOW usual AS (PARTITION BY measure, slot))
SELECT measure, count(reading) AS hours, nullif(corr(reading, demand), 'NaN') AS correlation,
    nullif(corr(x, y), 'NaN') AS adjusted_correlation
FROM (VALUES ('temperature'), ('humidity'), ('wind_speed')) measures(measure) LEFT JOIN series USING (measure)
GROUP BY measure"""

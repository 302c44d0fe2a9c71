"""Shared common table expressions (CTEs) and SQL fragments for the DuckDB reference queries."""

_WEATHER_CATEGORY_EXPR = """CASE WHEN condition = 'Clear' THEN 'Clair' WHEN condition = 'Clouds' THEN 'Nuageux'
                    WHEN condition IN ('Rain', 'Drizzle') THEN 'Pluvieux' ELSE 'Orageux' END"""

_WEATHER_LABEL_EXPRS = f"""{_WEATHER_CATEGORY_EXPR} AS weather_category,
    hour(timestamp)::INT AS observation_hour, (dayofweek(timestamp) + 1)::INT AS day_of_week"""

# All trips, with each reissued monthly file replacing the original.
CORRECTED_TRIPS = """(
    FROM taxi_trips_reissue
    UNION ALL FROM taxi_trips WHERE file_month NOT IN (SELECT file_month FROM taxi_trips_reissue))"""

# Parsed records from all downloads of the zone lookup.
ZONE_RECORDS = r"""(
    SELECT downloaded_on, line_no,
        try_cast(regexp_extract(fields[1], '^ *([+-]?[0-9]+) *$', 1) AS INT) AS locationid,
        fields[2] AS borough, fields[3] AS zone_name, fields[4] AS service_zone,
        regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)*') AS well_quoted
    FROM (
        SELECT *, [nullif(if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f), '')
                   FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
        FROM zone_csv_lines WHERE line_no <> 1 AND trim(line_text, ' ') <> ''))"""


def build_city_ctes(trips: str = "taxi_trips", zones: str = "taxi_zones") -> str:
    """Build the ``facts``, ``weather``, ``pairs``, ``local_hours`` and ``local_trips`` CTEs.

    ``pairs`` joins facts to weather by date and hour. ``local_hours`` holds the latest observation per local
    hour, and ``local_trips`` joins facts to it.
    """
    return f"""
facts AS (
    SELECT t.*, z.borough, z.zone_name, z.service_zone,
        CASE WHEN trip_distance * 1.609e0 <= 2 THEN '0-2 km'
             WHEN trip_distance * 1.609e0 <= 5 THEN '2-5 km' ELSE '>5 km' END AS categorie_distance,
        (floor(epoch(tpep_dropoff_datetime)) - floor(epoch(tpep_pickup_datetime))) / 60 AS duree_trajet,
        if(fare_amount > 0, tip_amount / fare_amount * 100, 0) AS pourcentage_pourboire,
        hour(tpep_pickup_datetime)::INT AS heure_prisencharge,
        ['Lundi', 'Mardi', 'Mercredi', 'Jeudi', 'Vendredi', 'Samedi', 'Dimanche'][isodow(tpep_pickup_datetime)]
            AS jour_prisencharge,
        if(payment_type BETWEEN 0 AND 6,
           ['Flex Fare trip', 'Credit card', 'Cash', 'No charge', 'Dispute', 'Unknown', 'Voided trip']
               [payment_type + 1],
           'Other/Unknown') AS type_paiement
    FROM {trips} t LEFT JOIN {zones} z ON z.locationid = t.pulocationid),
weather AS (
    SELECT *, {_WEATHER_LABEL_EXPRS},
        timezone('America/New_York', timezone('UTC', timestamp)) AS local_time
    FROM (
        SELECT file_name, landed_at, o.main['temp'] AS temperature, o.main['humidity'] AS humidity,
            o.wind['speed'] AS wind_speed, o.weather[1]['main'] AS condition,
            make_timestamp(dt * 1000000::BIGINT) AS timestamp
        FROM weather_obs o)),
pairs AS (
    SELECT facts.*, temperature, humidity, wind_speed, condition, weather_category
    FROM facts LEFT JOIN weather
        ON tpep_pickup_datetime::DATE = timestamp::DATE AND heure_prisencharge = observation_hour),
local_hours AS (
    SELECT date_trunc('hour', local_time) AS clock_hour, temperature, humidity, wind_speed, weather_category,
        weather_category = 'Pluvieux' AS wet, isodow(local_time) * 24 + hour(local_time) AS slot
    FROM weather WHERE timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY clock_hour ORDER BY timestamp DESC, file_name DESC) = 1),
local_trips AS (
    FROM facts LEFT JOIN local_hours ON clock_hour = date_trunc('hour', tpep_pickup_datetime))"""


def build_hourly_summary_sql(pairs: str = "pairs") -> str:
    """Build the SQL that aggregates a relation of trip-weather pairs into the hourly mart."""
    return f"""
SELECT date_trunc('hour', tpep_pickup_datetime) AS pickup_hour, weather_category, count(*) AS total_trips,
    avg(duree_trajet) AS avg_trip_duration, avg(pourcentage_pourboire) AS avg_tip_percentage
FROM {pairs} GROUP BY ALL"""


HIGH_VALUE_GROUPS = """
FROM (
    SELECT passenger_count, count(*) AS total_trips, sum(total_amount) AS total_spent,
        avg(pourcentage_pourboire) AS avg_tip_percentage
    FROM pairs GROUP BY ALL)
WHERE passenger_count IS NOT NULL AND total_trips > 10 AND total_spent > 300 AND avg_tip_percentage > 15"""


def _json_value(path: str, json_types: str, sql_type: str) -> str:
    return f"if(json_type(document, '{path}') IN ({json_types}), try_cast(document ->> '{path}' AS {sql_type}), NULL)"


_JSON_INTEGER_TYPES = "'BIGINT', 'UBIGINT'"
_JSON_NUMERIC_TYPES = f"{_JSON_INTEGER_TYPES}, 'DOUBLE'"

WITH_CITY = f"WITH {build_city_ctes()}"

# ``documents`` holds all weather files, ``feed`` the non-blank ones, and ``observations`` those with a timestamp.
WITH_FEED = rf"""WITH
documents AS (
    SELECT *,
        {_json_value("$.main.temp", _JSON_NUMERIC_TYPES, "DOUBLE")} AS temperature,
        {_json_value("$.main.humidity", _JSON_INTEGER_TYPES, "INT")} AS humidity,
        {_json_value("$.wind.speed", _JSON_NUMERIC_TYPES, "DOUBLE")} AS wind_speed,
        document ->> '$.weather[0].main' AS condition,
        make_timestamp({_json_value("$.dt", _JSON_INTEGER_TYPES, "INT")} * 1000000::BIGINT) AS timestamp
    FROM (SELECT *, if(try(json_type(body)) = 'OBJECT', body, NULL) AS document FROM weather_files)),
feed AS (SELECT *, {_WEATHER_LABEL_EXPRS} FROM documents WHERE regexp_matches(body, '\S')),
observations AS (FROM feed WHERE timestamp IS NOT NULL)"""

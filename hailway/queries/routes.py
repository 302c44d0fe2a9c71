"""Reports on routes and the zone-to-zone network."""

from pyspark.sql import DataFrame, SparkSession

from hailway import tables
from hailway.plans import network, routes
from hailway.queries.dataset import Dataset
from hailway.queries.definitions import WITH_CITY
from hailway.sources.lake import Lake


def route_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Build the origin-destination matrix of trip counts, travel times and fares."""
    dataset = Dataset(spark, folder)
    return routes.route_stats(dataset.trips(), dataset.zones())


ROUTE_STATS_SQL = f"""{WITH_CITY}
SELECT pulocationid, dolocationid, facts.zone_name AS pickup_zone, destination.zone_name AS dropoff_zone,
    count(*) AS trips, median(duree_trajet) FILTER (duree_trajet > 0) AS median_minutes,
    quantile_cont(duree_trajet, 0.9) FILTER (duree_trajet > 0) AS p90_minutes,
    avg(trip_distance * 1.609e0) AS avg_km, avg(fare_amount) AS avg_fare
FROM facts LEFT JOIN taxi_zones destination ON locationid = dolocationid
WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL GROUP BY ALL"""


def fare_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find high fare outliers using each route's interquartile range (IQR)."""
    return routes.fare_outliers(Dataset(spark, folder).trips())


FARE_OUTLIERS_SQL = """
SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid, fare_amount,
    count(*) OVER route AS route_trips, quantile_cont(fare_amount, 0.25) OVER route AS route_q1,
    quantile_cont(fare_amount, 0.75) OVER route AS route_q3, route_q3 + 3 * (route_q3 - route_q1) AS fare_limit
FROM taxi_trips WHERE fare_amount > 0 AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL
WINDOW route AS (PARTITION BY pulocationid, dolocationid)
QUALIFY route_trips >= 5 AND fare_amount - fare_limit > 0.001"""


def frequent_routes_approx(
    spark: SparkSession, folder: str, support: float = 0.002
) -> DataFrame:
    """Find the routes whose share of all trips is at least ``support``."""
    return routes.frequent_routes(Dataset(spark, folder).trips(), support)


FREQUENT_ROUTES_APPROX_SQL = """
SELECT pulocationid, dolocationid, count(*) AS trips, (sum(count(*)) OVER ())::BIGINT AS total_trips
FROM taxi_trips WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
GROUP BY pulocationid, dolocationid QUALIFY trips * 500 >= total_trips"""


def distinct_routes_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Write daily route sketches and use them to estimate distinct routes per day, per month and overall."""
    sketches = routes.daily_route_sketches(Dataset(spark, folder).trips())
    return routes.estimate_distinct_routes(
        Lake.scratch(spark).replace(tables.ROUTE_SKETCHES, sketches)
    )


def zone_flow_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the zones by long-run visit probability in a random walk over passenger flows."""
    dataset = Dataset(spark, folder)
    return network.zone_flow_rank(dataset.trips(), dataset.zones())


def zone_travel_times(
    spark: SparkSession, folder: str, min_trips: int = 3
) -> DataFrame:
    """Fill in the zone-to-zone travel times using multi-hop paths over observed routes."""
    dataset = Dataset(spark, folder)
    return network.zone_travel_times(dataset.trips(), dataset.zones(), min_trips)


def zone_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Detect zone communities: service areas whose trips are mostly internal."""
    dataset = Dataset(spark, folder)
    return network.zone_communities(dataset.trips(), dataset.zones())

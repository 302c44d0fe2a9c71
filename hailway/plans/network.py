"""Graph analysis of taxi zones. Trips are aggregated into edges once; iterations read only the edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailway.functions.trips import duration_seconds
from hailway.operators.graphs import page_rank, refine_communities, shortest_paths
from hailway.operators.quantiles import exact_quantiles
from hailway.schemas import ROUTE_COLUMNS
from hailway.session import materialize


def zone_flow_rank(
    trips: DataFrame, zones: DataFrame, damping: float = 0.85
) -> DataFrame:
    """Compute each zone's PageRank, weighted by trip count, along with its outbound and inbound trips."""
    edges = _get_known_zone_edges(
        trips.groupBy(ROUTE_COLUMNS).agg(F.count("*").alias("weight")), zones
    )
    scores = page_rank(zones.select(F.col("locationid").alias("node")), edges, damping)

    def sum_edge_weights(endpoint: str, alias: str) -> DataFrame:
        return edges.groupBy(F.col(endpoint).alias("locationid")).agg(
            F.sum("weight").alias(alias)
        )

    return (
        zones.select("locationid", "zone_name")
        .join(sum_edge_weights("source", "trips_out"), "locationid", "left")
        .join(sum_edge_weights("target", "trips_in"), "locationid", "left")
        .fillna(0)
        .join(scores.withColumnRenamed("node", "locationid"), "locationid")
    )


def zone_travel_times(
    trips: DataFrame, zones: DataFrame, min_trips: int = 3
) -> DataFrame:
    """Compute shortest paths between zones over routes with at least ``min_trips``, weighted by median duration."""
    # Medians in seconds are multiples of 0.5, so sums along a path are exact.
    seconds = duration_seconds()
    interzone_trips = trips.filter(
        (seconds > 0) & (F.col("pulocationid") != F.col("dolocationid"))
    )
    medians = exact_quantiles(interzone_trips, ROUTE_COLUMNS, seconds, {"weight": 0.5})
    edges = _get_known_zone_edges(medians.filter(F.col("size") >= min_trips), zones)
    return (
        shortest_paths(edges)
        .join(edges.withColumnRenamed("weight", "direct"), ["source", "target"], "left")
        .select(
            F.col("source").alias("from_locationid"),
            F.col("target").alias("to_locationid"),
            (F.col("weight") / 60).alias("best_minutes"),
            (F.col("direct") / 60).alias("direct_minutes"),
        )
    )


def zone_communities(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Detect communities of zones that trips mostly stay within, each labelled with its smallest zone id.

    The search starts from the boroughs and only increases modularity, so the result never scores below them.
    """
    pair_counts = (
        trips.filter(F.col("pulocationid") != F.col("dolocationid"))
        .groupBy(
            F.least(*ROUTE_COLUMNS).alias("pulocationid"),
            F.greatest(*ROUTE_COLUMNS).alias("dolocationid"),
        )
        .agg(F.count("*").alias("weight"))
    )
    forward_edges = _get_known_zone_edges(pair_counts, zones)
    edges = forward_edges.union(forward_edges.select("target", "source", "weight"))
    boroughs = zones.select(
        F.col("locationid").alias("node"), F.xxhash64("borough").alias("community")
    )
    communities = refine_communities(edges, boroughs)
    labels = communities.groupBy("community").agg(F.min("node").alias("name"))
    return communities.join(labels, "community").select(
        F.col("node").alias("locationid"),
        F.col("strength").alias("linked_trips"),
        F.col("name").alias("community"),
        "modularity",
    )


def _get_known_zone_edges(routes: DataFrame, zones: DataFrame) -> DataFrame:
    zone_ids = zones.select("locationid")
    edges = routes.select(*ROUTE_COLUMNS, "weight").toDF("source", "target", "weight")
    known_edges = edges.join(zone_ids.toDF("source"), "source").join(
        zone_ids.toDF("target"), "target"
    )
    return materialize(known_edges.select(edges.columns))

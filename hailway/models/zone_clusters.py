"""Cluster zones by their hour-of-day demand profile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailway.functions.clock import HOURS_PER_DAY
from hailway.schemas import PICKUP
from hailway.session import cached, materialize

# K-means initialisation depends on partitioning, so the partition count is fixed for reproducibility.
_PARTITIONS = 2


def zone_demand_clusters(
    trips: DataFrame,
    zones: DataFrame,
    k: int = 5,
    min_trips: int = 24,
    restarts: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Group zones with at least ``min_trips`` into ``k`` clusters by their hourly pickup distribution.

    Each cluster's id is its smallest zone id, and ``distance`` is a zone's Euclidean distance from the centroid.
    K-means is run to convergence ``restarts`` times, and the lowest-cost run with the fewest empty clusters is kept.
    """
    profiles = materialize(
        _build_daily_profiles(trips, zones).filter(F.col("trips") >= min_trips)
    )
    if profiles.select("profile").distinct().count() <= k:
        members = profiles.withColumn("cluster", F.col("profile"))
    else:
        members = _run_k_means(profiles, k, range(seed, seed + restarts))
    centroids = members.groupBy("cluster").agg(
        F.min("locationid").alias("cluster_id"),
        F.array(
            *[F.avg(F.get("profile", hour)) for hour in range(HOURS_PER_DAY)]
        ).alias("centre"),
    )
    squared_diffs = F.zip_with(
        "profile", "centre", lambda share, mean_share: (share - mean_share) ** 2
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return members.join(centroids, "cluster").select(
        "locationid", "trips", "cluster_id", distance.alias("distance")
    )


def _build_daily_profiles(trips: DataFrame, zones: DataFrame) -> DataFrame:
    zone_counts = (
        trips.filter(F.isnotnull(PICKUP))
        .groupBy(
            F.col("pulocationid").alias("locationid"), F.hour(PICKUP).alias("hour")
        )
        .count()
        .join(zones.select("locationid"), "locationid")
        .groupBy("locationid")
        .agg(
            F.sum("count").alias("trips"),
            F.map_from_entries(F.collect_list(F.struct("hour", "count"))).alias("day"),
        )
    )
    hours = F.sequence(F.lit(0), F.lit(HOURS_PER_DAY - 1))
    profile = F.transform(
        hours, lambda hour: F.zeroifnull(F.try_element_at("day", hour)) / F.col("trips")
    )
    return zone_counts.select("locationid", "trips", profile.alias("profile"))


def _run_k_means(profiles: DataFrame, k: int, seeds: range) -> DataFrame:
    points = profiles.withColumn("features", array_to_vector(F.col("profile")))
    # Use k initialisation steps, because a step may find only one new centroid when a few profiles are outliers.
    k_means = KMeans(k=k, initSteps=k, tol=0, maxIter=500, predictionCol="cluster")
    with cached(
        points.repartition(_PARTITIONS, "locationid").sortWithinPartitions("locationid")
    ) as sorted_points:
        models = [k_means.setSeed(seed).fit(sorted_points) for seed in seeds]
        best_model = min(
            models,
            key=lambda m: (
                m.summary.clusterSizes.count(0),
                round(m.summary.trainingCost, 9),
            ),
        )
    return best_model.transform(points).drop("features")

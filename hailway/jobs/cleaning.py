"""Jobs that unify trip schemas, validate trips and deduplicate them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailway import tables
from hailway.plans.cleaning import deduplicate_trips, with_trip_status
from hailway.session import overridden, get_shuffle_partitions
from hailway.sources.lake import Lake
from hailway.sources.trips import read_mixed_trips

RECORDS_PER_TASK = 250_000
_SHUFFLED_RECORD_BYTES = 64


def merge_trip_schemas(trips_path: str, lake: Lake) -> DataFrame:
    """Unify the schemas of the files under ``trips_path``, then overwrite and return the merged trips table."""
    return lake.replace(
        tables.MERGED_TRIPS, read_mixed_trips(lake.spark, trips_path), ["file_month"]
    )


def quarantine_trips(trips: DataFrame, zones: DataFrame, lake: Lake) -> DataFrame:
    """Overwrite the valid and rejected trip tables, and return totals by file month and status."""
    status_df = with_trip_status(trips, zones)
    valid_table = tables.VALID_TRIPS
    rejected_table = tables.REJECTED_TRIPS
    target_table = F.when(F.col("status") == "ok", valid_table).otherwise(
        rejected_table
    )
    lake.split(
        status_df,
        target_table,
        {valid_table: trips.columns, rejected_table: status_df.columns},
    )
    return (
        lake.read(valid_table)
        .withColumn("status", F.lit("ok"))
        .unionByName(lake.read(rejected_table))
        .groupBy("file_month", "status")
        .agg(F.count("*").alias("trips"), F.sum("total_amount").alias("total_amount"))
    )


def write_deduplicated_trips(
    trips: DataFrame, lake: Lake, records_per_task: int = RECORDS_PER_TASK
) -> DataFrame:
    """Deduplicate ``trips``, then overwrite and return the distinct trips table.

    Nearly all records are distinct, so each task holds its entire input in memory on both sides of the shuffle. Both
    stages therefore target about ``records_per_task`` records per task, though a Parquet row group is never split.
    """
    spark = trips.sparkSession
    num_tasks = trips.count() // records_per_task + 1
    with (
        overridden(
            spark,
            "spark.sql.files.minPartitionNum",
            max(num_tasks, spark.sparkContext.defaultParallelism),
        ),
        overridden(
            spark,
            "spark.sql.shuffle.partitions",
            max(num_tasks, get_shuffle_partitions(spark)),
        ),
        overridden(
            spark,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes",
            records_per_task * _SHUFFLED_RECORD_BYTES,
        ),
    ):
        return lake.replace(tables.DISTINCT_TRIPS, deduplicate_trips(trips))

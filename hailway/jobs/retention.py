"""Find files orphaned by table overwrites. Deleting them is left to the lake's owner."""

from datetime import timedelta

from pyspark.sql import SparkSession

from hailway.sources import files
from hailway.sources.lake import Lake


def find_orphaned_folders(lake: Lake, older_than: timedelta) -> list[str]:
    """Return the data folders that are no longer referenced by any table in ``lake``.

    Excludes writes more recent than ``older_than``, each table's latest write (a job may still point the table
    at it), and all folders of tables that are not registered in this catalog.
    """
    spark, root = lake.spark, f"{lake.location}/"
    table_names = [
        table.name
        for table in spark.catalog.listTables(lake.database)
        if not table.isTemporary
    ]
    active_folders = {
        folder for table in table_names for folder in lake.data_folders(table)
    }
    expired_writes = []
    for table_dir in {
        folder.removeprefix(root).split("/")[0]
        for folder in active_folders
        if folder.startswith(root)
    }:
        latest = lake.complete_writes(f"{table_dir}/*")[-1:]
        expired_writes += [
            write
            for write in lake.complete_writes(f"{table_dir}/*", older_than)
            if write not in latest
        ]
    return sorted(
        {
            folder
            for write in expired_writes
            for folder in _list_data_folders(spark, write)
        }
        - active_folders
    )


def _list_data_folders(spark: SparkSession, folder: str) -> list[str]:
    if partitions := files.find(spark, f"{folder}/*=*"):
        return [
            leaf
            for partition in partitions
            for leaf in _list_data_folders(spark, partition)
        ]
    return [folder] if files.path_has_data(spark, f"{folder}/*.parquet") else []

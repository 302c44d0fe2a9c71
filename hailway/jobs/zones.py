"""Maintain the zone lookup's history table."""

from pyspark.sql import DataFrame

from hailway import tables
from hailway.plans.zones import zone_history
from hailway.sources.lake import Lake


def merge_zone_downloads(csv_lines: DataFrame, lake: Lake) -> DataFrame:
    """Merge the CSV lines of one or more downloads into the history table, and return it.

    Downloads are partitioned by date and the history is rebuilt from all of them, so the merge is idempotent and
    handles out-of-order downloads.
    """
    lake.replace_partitions(tables.ZONE_DOWNLOADS, csv_lines, ["downloaded_on"])
    return lake.replace(
        tables.ZONE_HISTORY, zone_history(lake.read(tables.ZONE_DOWNLOADS))
    )

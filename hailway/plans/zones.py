"""Zone lookup history as a type 2 slowly changing dimension (SCD)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hailway.functions.trips import pickup_date
from hailway.operators.groups import sum_by_key, latest_per_key
from hailway.schemas import ZONE_ATTRIBUTE_COLUMNS
from hailway.sources.zones import parse_zone_lines


def zone_history(csv_lines: DataFrame) -> DataFrame:
    """Build the SCD type 2 dimension, one row per zone version, from the CSV lines of all downloads.

    A version ends when the zone's attributes change or the zone is missing from a download. ``valid_to`` is
    that download's date, or null for the current version. Duplicate ids within a download keep the last line.
    """
    downloads = (
        csv_lines.select("downloaded_on")
        .distinct()
        .withColumn(
            "next_download",
            F.lead("downloaded_on").over(Window.orderBy("downloaded_on")),
        )
    )
    records = parse_zone_lines(csv_lines).filter(
        F.col("well_quoted") & F.isnotnull("locationid")
    )
    snapshots = latest_per_key(
        records, ["locationid", "downloaded_on"], ["line_no"]
    ).join(downloads, "downloaded_on")

    zone_window = Window.partitionBy("locationid").orderBy("downloaded_on")
    attributes = F.struct(*ZONE_ATTRIBUTE_COLUMNS)
    in_previous_download = (
        F.lag("next_download").over(zone_window).eqNullSafe(F.col("downloaded_on"))
    )
    is_unchanged = F.lag(attributes).over(zone_window).eqNullSafe(attributes)
    return (
        snapshots.withColumn("opens_run", ~(in_previous_download & is_unchanged))
        .withColumn("version", F.count_if("opens_run").over(zone_window).cast("int"))
        .groupBy("locationid", "version", *ZONE_ATTRIBUTE_COLUMNS)
        .agg(
            F.min("downloaded_on").alias("valid_from"),
            F.max_by("next_download", "downloaded_on").alias("valid_to"),
        )
        .select(
            "locationid", "valid_from", "valid_to", "version", *ZONE_ATTRIBUTE_COLUMNS
        )
    )


def pickups_by_version(trips: DataFrame, history: DataFrame) -> DataFrame:
    """Aggregate pickups and revenue by the zone version that was valid on the pickup date.

    The fact table uses the current lookup for all trips; this point-in-time join uses the name and borough as
    of the pickup date. Pickups that match no version are grouped into one row per zone with a null version.
    """
    daily_totals = trips.groupBy("pulocationid", pickup_date().alias("day")).agg(
        F.count("*").alias("trips"), F.sum("total_amount").alias("revenue")
    )
    day = F.col("day")
    in_validity_range = (day >= F.col("valid_from")) & (
        F.isnull("valid_to") | (day < F.col("valid_to"))
    )
    group_keys = [
        "pulocationid",
        "version",
        "valid_from",
        "valid_to",
        "borough",
        "zone_name",
    ]
    joined = daily_totals.join(
        history,
        (F.col("pulocationid") == F.col("locationid")) & in_validity_range,
        "left",
    )
    return sum_by_key(joined.select(*group_keys, "trips", "revenue"), *group_keys)

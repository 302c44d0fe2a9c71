"""Tests for batch job output after reruns, interruptions and malformed input."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from hailway import tables
from hailway.jobs.cleaning import quarantine_trips, write_deduplicated_trips
from hailway.jobs.zones import merge_zone_downloads
from hailway.plans.marts import trip_summary_per_hour
from hailway.plans.zones import zone_history
from hailway.queries.marts import TRIP_SUMMARY_INCREMENTAL_SQL
from tests.compare import assert_same_rows
from tests.samples import NOON, trip


def get_table_files(lake, table):
    return set(lake.read(table).inputFiles())


def test_quarantine_routes_each_trip_unchanged_to_exactly_one_table(awkward, lake):
    for _ in range(2):
        quarantine_trips(awkward.trips(), awkward.zones(), lake)
    all_trips = lake.read(tables.VALID_TRIPS).unionByName(
        lake.read(tables.REJECTED_TRIPS).drop("status")
    )
    assert_same_rows(all_trips, awkward.trips())


def test_zone_download_merge_is_order_independent_and_idempotent(awkward, lake):
    lines = awkward.zone_lines()
    is_second_download = F.col("downloaded_on") == date(2025, 10, 8)
    merge_zone_downloads(lines.filter(~is_second_download), lake)
    for _ in range(2):
        assert_same_rows(
            merge_zone_downloads(lines.filter(is_second_download), lake),
            zone_history(lines),
        )


def test_deduplication_scales_task_count_with_input_size(dataset, lake, as_if_large):
    records = [trip(NOON + timedelta(seconds=second)) for second in range(2000)]
    deduplicated = write_deduplicated_trips(
        dataset(taxi_trips=records + records[:10]).trips(), lake, records_per_task=50
    )
    assert sorted(deduplicated.groupBy("copies").count().collect()) == [
        (1, 1990),
        (2, 10),
    ]
    rows_per_file = (
        deduplicated.select(F.input_file_name().alias("file")).groupBy("file").count()
    )
    assert rows_per_file.agg(F.max("count")).first()[0] < 100

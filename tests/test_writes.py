"""Tests that partitioned writes avoid sorting, so tasks do not buffer or spill rows."""

import pytest
from pyspark.sql import functions as F
from hailway.queries.index import all_queries
from hailway.session import overridden
from tests.writes import capture_partitioned_write_plans


def test_writes_all_rows_when_partitions_exceed_open_file_limit(spark, lake):
    written_df = lake.replace(
        "numbers",
        spark.range(0, 120, 1, 1).withColumn("part", F.col("id") % 40),
        ["part"],
    )
    assert sorted(written_df.collect()) == [
        (number, number % 40) for number in range(120)
    ]
    assert len(written_df.inputFiles()) == 40


def test_overlapping_overrides_restore_original_config(spark):
    key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(key)
    first = overridden(spark, key, 7)
    second = overridden(spark, key, 9)
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(key) == "9"
    assert spark.conf.get(key) == original_value


@pytest.mark.parametrize(
    "query",
    [
        "trip_quarantine_load",
        "trip_enriched",
        "fact_month_replace",
        "fact_taxi_trips_load",
        "marts_refresh",
        "marts_month_refresh",
    ],
)
def test_partitioned_write_plans_have_no_sort(awkward, monkeypatch, query):
    plans = capture_partitioned_write_plans(monkeypatch)
    all_queries()[query](awkward.spark, awkward.folder)
    assert plans and not [plan for plan in plans if "Sort [" in plan]

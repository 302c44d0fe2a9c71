"""Tests for streaming queries with out-of-order data, restarts and failures."""

import json
import os
import queue
import random
from datetime import datetime, timedelta

import pytest

from hailway import tables
from hailway.plans.weather import flatten
from hailway.sources.weather import stream_weather_files
from hailway.streaming import weather_tables
from tests.compare import assert_same_rows, run_sql
from tests.samples import NOON, edge_case_tables, document, weather_file, write_table


class LandingDirectory:
    """Landing directory for one table's incoming Parquet files."""

    def __init__(self, root, table):
        self.table, self.folder = table, root / table
        self.folder.mkdir()
        self.path = str(self.folder)

    def deliver(self, rows):
        write_table(
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet",
            self.table,
            rows,
        )


@pytest.fixture
def landing(tmp_path):
    return LandingDirectory(tmp_path, "weather_files")


@pytest.fixture
def files(spark, landing):
    return stream_weather_files(spark, landing.path, "parquet")


def shuffled_thirds(table):
    rows = edge_case_tables()[table]
    random.Random(3).shuffle(rows)
    return rows[0::3], rows[1::3], rows[2::3]


def assert_matches_sql(df, sql, data):
    expected = run_sql(sql, data.folder)
    assert expected.num_rows > 0
    assert_same_rows(df.select(expected.column_names), expected)


def test_late_file_shortens_current_weather_run(lake, landing, files):
    def ingest_and_get_current_run(**hours):
        landing.deliver(
            [
                weather_file(f"{h}", document(NOON + timedelta(hours=h), condition))
                for condition in hours
                for h in hours[condition]
            ]
        )
        weather_tables.keep_current_weather(files, lake).awaitTermination()
        row = lake.read(tables.WEATHER_CURRENT).first()
        return row.timestamp - row.category_since, row.previous_category

    assert ingest_and_get_current_run(Clouds=[0, 1], Clear=[2, 3, 5, 6]) == (
        timedelta(hours=4),
        "Nuageux",
    )
    assert ingest_and_get_current_run(Rain=[4]) == (timedelta(hours=1), "Pluvieux")
    assert lake.read(tables.WEATHER_CURRENT_RUNS).count() == 3


def test_late_file_merges_episodes_across_month_boundary(lake, landing, files):
    def ingest_and_get_episode_sizes(condition, *hours):
        midnight = datetime(2026, 1, 1)
        landing.deliver(
            [
                weather_file(f"{h}", document(midnight + timedelta(hours=h), condition))
                for h in hours
            ]
        )
        weather_tables.keep_rain_episodes(files, lake).awaitTermination()
        return sorted(
            row.observations for row in lake.read(tables.RAIN_EPISODES).collect()
        )

    assert ingest_and_get_episode_sizes("Rain", -2, 2, 3) == [1, 2]
    assert ingest_and_get_episode_sizes("Clear", 1) == [1, 2]
    assert ingest_and_get_episode_sizes("Drizzle", 0) == [4]


def test_small_files_share_partitions_regardless_of_session_config(spark, tmp_path):
    session = spark.newSession()
    landing_dir = tmp_path / "landed"
    partition_ids = []
    session.conf.set("spark.sql.files.openCostInBytes", "4m")
    cores = session.sparkContext.defaultParallelism
    landing_dir.mkdir()
    for number in range(100 * cores):
        (landing_dir / f"{number}.json").write_text("{}")
    writer = stream_weather_files(session, str(landing_dir)).writeStream.option(
        "checkpointLocation", str(tmp_path / "state")
    )
    writer = writer.foreachBatch(
        lambda df, _: partition_ids.extend(
            df.selectExpr("spark_partition_id()").collect()
        )
    )
    writer.trigger(availableNow=True).start()
    assert session.streams.awaitAnyTermination(120)
    assert len(partition_ids) == 100 * cores and len(set(partition_ids)) <= cores + 1
    assert session.conf.get("spark.sql.files.openCostInBytes") == "4m"

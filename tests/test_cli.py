"""End-to-end tests for the CLI commands on raw landing files."""

import json
from datetime import timedelta

import pytest

from hailway import cli, tables
from hailway.sources.warehouse import Warehouse
from tests.failures import FAILURE_MESSAGE, inject_call_failures
from tests.samples import NOON, ZONE_HEADER, document, trip, write_table


@pytest.fixture
def run(spark, lake, tmp_path, monkeypatch):
    """Return a function that runs a CLI command, filling in the location options it accepts."""
    feed_dir = tmp_path / "feed"
    trips_dir = tmp_path / "trips"
    feed_dir.mkdir()
    trips_dir.mkdir()
    (feed_dir / "noon.json").write_text(json.dumps(document(NOON, "Rain"), indent=4))
    rows = [trip(NOON + timedelta(minutes=n), total_amount=30.0) for n in range(12)]
    write_table(trips_dir / "trips_2026-01.parquet", "taxi_trips", rows)
    (tmp_path / "zones.csv").write_text(f'{ZONE_HEADER}\n1,"North","Old Town","Core"\n')
    monkeypatch.setenv("WEATHER_PATH", str(feed_dir))
    locations = {
        "--lake": lake.location,
        "--database": lake.database,
        "--trips": trips_dir,
        "--zones": tmp_path / "zones.csv",
        "--checkpoint": tmp_path / "checkpoint",
    }

    def run_command(command, *extra_args):
        accepted_options = next(
            names
            for job, names in cli.COMMANDS.items()
            if job.__name__ == command.replace("-", "_")
        )
        return cli.main(
            [
                command,
                *[
                    f"{name}={locations[name]}"
                    for name in accepted_options
                    if name in locations
                ],
                *extra_args,
            ],
            spark,
        )

    return run_command


def test_daily_pipeline_from_landing_files_to_warehouse(
    run, lake, warehouse, monkeypatch, capsys
):
    monkeypatch.setenv("HAILWAY_JDBC_URL", warehouse.url)
    for command in (
        "load-weather",
        "run-daily",
        "check",
        f"publish {tables.HIGH_VALUE}",
        "stream-to-warehouse",
    ):
        assert run(*command.split()) == 0
    assert tuple(warehouse.read(tables.HIGH_VALUE).first()) == (1, 12, 360.0, 20.0)
    assert (
        warehouse.read(tables.WEATHER).count()
        == lake.read(tables.DIM_WEATHER).count()
        == 1
    )
    capsys.readouterr()
    run("show", tables.SUMMARY, "--vertical")
    assert "Pluvieux" in capsys.readouterr().out


@pytest.mark.parametrize(
    "scope", [[], ["--hourly-only"]], ids=["all marts", "hourly only"]
)
def test_corrections_propagate_to_marts(run, lake, tmp_path, scope):
    for command in (
        ["stream-weather", "--quarantine"],
        ["backfill"],
        ["refresh-marts", *scope],
    ):
        run(*command)
    write_table(tmp_path / "reissue.parquet", "taxi_trips", [trip()] * 5)
    run("apply-reissue", f"--trips={tmp_path / 'reissue.parquet'}", *scope)
    (tmp_path / "feed" / "late.json").write_text(json.dumps(document(NOON, "Clear")))
    run("load-weather")
    run("compact-weather")
    run("apply-late-weather", "--loaded-since=2020-01-01T00:00", *scope)
    counts = {
        row.weather_category: row.total_trips
        for row in lake.read(tables.SUMMARY).collect()
    }
    assert counts == {"Pluvieux": 5, "Clair": 5}
    assert lake.exists(tables.ENRICHED) == (not scope)
    assert run("check", "--tolerate", "dq_duplicate_keys.taxi_trips") == 1
    assert (
        run(
            "check",
            "--tolerate",
            "dq_duplicate_keys.taxi_trips",
            "dq_duplicate_keys.weather_obs",
        )
        == 0
    )


def test_extracts_date_range_and_lists_superseded_partitions(
    spark, run, tmp_path, capsys
):
    for command in (["store-by-date"], ["store-by-date"], ["list-unused", "--days=0"]):
        run(*command)
    assert capsys.readouterr().out.count("/pickup_date=2026-01-05\n") == 1
    run("extract-dates", "2026-01-05", "2026-01-05", f"--output={tmp_path / 'extract'}")
    assert spark.read.parquet(str(tmp_path / "extract")).count() == 12


@pytest.mark.parametrize(
    ("command", "table", "rows"),
    [
        (["load-facts"], tables.FACTS, 12),
        (["merge-layouts"], tables.MERGED_TRIPS, 12),
        (["clean-trips"], tables.DISTINCT_TRIPS, 12),
        (["archive-weather"], tables.WEATHER_ARCHIVE, 1),
        (["stream-weather-table", tables.RAIN_EPISODES], tables.RAIN_EPISODES, 1),
        (["stream-demand"], tables.BOROUGH_DEMAND, 4),
        (["stream-summary"], tables.SUMMARY, 1),
    ],
)
def test_command_writes_target_table(run, lake, command, table, rows):
    assert run(*command) == 0
    assert lake.read(table).count() == rows


def test_zone_history_tracks_changes_across_downloads(run, lake, tmp_path):
    run("merge-zones", "--downloaded-on=2026-01-01")
    (tmp_path / "zones.csv").write_bytes(
        f"{ZONE_HEADER}\r\n1,South,Old Town,Core\r\n".encode()
    )
    run("merge-zones", "--downloaded-on=2026-01-09")
    history = lake.read(tables.ZONE_HISTORY).orderBy("version").collect()
    assert [(row.valid_from.day, row.borough, row.service_zone) for row in history] == [
        (1, "North", "Core"),
        (9, "South", "Core"),
    ]


def test_restored_files_can_be_reloaded(run, lake, tmp_path):
    run("archive-weather")
    run(
        "restore-weather",
        "2000-01-01",
        "2999-01-01",
        f"--output={tmp_path / 'restored'}",
    )
    run(
        "load-weather", f"--weather={tmp_path / 'restored'}", "--landing-format=parquet"
    )
    assert [
        (row.file_name, row.condition) for row in lake.read(tables.WEATHER).collect()
    ] == [("noon.json", "Rain")]


def test_zero_byte_file_is_rejected_and_archived(spark, run, lake, tmp_path):
    (tmp_path / "feed" / "nothing.json").touch()
    run("stream-weather", "--quarantine")
    run("archive-weather")
    run(
        "restore-weather",
        "2000-01-01",
        "2999-01-01",
        f"--output={tmp_path / 'restored'}",
    )
    assert lake.read(tables.WEATHER_REJECTS).select(
        "file_name", "status"
    ).collect() == [("nothing.json", "empty")]
    assert ("nothing.json", "") in spark.read.parquet(
        str(tmp_path / "restored")
    ).select("file_name", "body").collect()


@pytest.mark.parametrize("command", ["run-daily", "stream-summary"])
def test_feed_with_multiple_places_requires_place_option(run, lake, tmp_path, command):
    (tmp_path / "feed" / "7").mkdir()
    (tmp_path / "feed" / "7" / "noon.json").write_text(
        json.dumps(document(NOON, "Clear"))
    )
    run("load-weather")
    with pytest.raises(Exception, match="several places, such as 0 and 7"):
        run(command)
    run(command, "--place=7")
    assert lake.read(tables.SUMMARY).select(
        "weather_category", "total_trips"
    ).collect() == [("Clair", 12)]


def test_daily_run_publishes_with_one_retry_per_table(run, warehouse, monkeypatch):
    monkeypatch.setenv("HAILWAY_JDBC_URL", warehouse.url)
    run("stream-to-warehouse")
    calls = inject_call_failures(monkeypatch, Warehouse, "replace", 1, 2, 4)
    with pytest.raises(RuntimeError, match=FAILURE_MESSAGE):
        run("run-daily", "--publish", "--warehouse-weather")
    run("run-daily", "--publish", "--warehouse-weather")
    expected_attempts = (
        [tables.FACTS] * 3 + [tables.ENRICHED] * 2 + [tables.SUMMARY, tables.HIGH_VALUE]
    )
    assert [call[1] for call in calls] == expected_attempts
    assert warehouse.read(tables.SUMMARY).select(
        "weather_category", "total_trips"
    ).collect() == [("Pluvieux", 12)]


def test_reissue_is_diffed_against_stored_trips(spark, run, tmp_path):
    run("load-facts")
    write_table(tmp_path / "reissue.parquet", "taxi_trips", [trip(total_amount=30.0)])
    run(
        "diff-reissue",
        f"--trips={tmp_path / 'reissue.parquet'}",
        f"--output={tmp_path / 'diff'}",
    )
    assert [
        row.change for row in spark.read.parquet(str(tmp_path / "diff")).collect()
    ] == ["removed"] * 11


def test_reports_and_models_run_on_stored_tables(spark, run, lake, tmp_path):
    model_path = str(tmp_path / "model")
    predictions_path = str(tmp_path / "predictions")
    for command in (
        "load-weather",
        "load-facts",
        "report dashboard_cube --store",
        "forecast 2026-01-06 2026-01-07",
    ):
        run(*command.split())
    run("train", "duration", model_path, "--cutoff=2026-01-06")
    run(
        "predict",
        "duration",
        model_path,
        "--cutoff=2026-01-01",
        f"--output={predictions_path}",
    )
    assert [row.trips for row in lake.read(tables.DASHBOARD).collect()] == [12] * 8
    forecast = [
        row.predicted_trips for row in lake.read(tables.DEMAND_FORECAST).collect()
    ]
    assert len(forecast) == 48
    # The stored month has twelve trips over two working days, and the forecast covers two more working days.
    assert sum(forecast) == pytest.approx(12)
    assert [
        round(row.predicted_minutes)
        for row in spark.read.parquet(predictions_path).collect()
    ] == [10] * 12


def test_query_writes_its_result(spark, run, small, tmp_path):
    run("query", "busiest_hours", small.folder, f"--output={tmp_path / 'result'}")
    assert spark.read.parquet(str(tmp_path / "result")).count() == 24

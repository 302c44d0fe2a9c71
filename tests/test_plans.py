"""Test the physical plan properties that determine whether a job scales to much larger inputs."""

import re

import pytest

from hailway import session
from hailway.models import forecast
from hailway.operators import quantiles
from hailway.plans import marts
from hailway.plans.cleaning import with_trip_status
from hailway.plans.facts import trip_facts
from hailway.plans.weather import with_file_status
from hailway.queries import models, quality, routes, trips, weather
from hailway.schemas import DROPOFF, PICKUP


@pytest.fixture
def plan(capsys):
    """Return a function that captures a DataFrame's physical plan: one operator per line, then operator details."""

    def get_physical_plan(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


def operators(plan_text):
    """Return the operator names bottom-up from the scans, with each operator after all of its inputs."""
    return re.findall(r"^\(\d+\) (\w+)", plan_text, re.MULTILINE)


def get_scanned_trip_columns(plan_text):
    scans = re.findall(r"taxi_trips\.parquet\]\n(?:.*\n)*?ReadSchema: (.*)", plan_text)
    return [set(re.findall(r"(\w+):", schema)) for schema in scans]


def test_trips_are_enriched_and_validated_without_a_shuffle(small, plan):
    facts = trip_facts(small.trips(), small.zones())
    assert "Exchange" not in operators(
        plan(marts.trip_enriched(facts, small.weather()))
    )
    for df in (
        marts.with_weather_asof(facts, small.weather()),
        with_trip_status(small.trips(), small.zones()),
    ):
        assert {name for name in operators(plan(df)) if "Join" in name} == {
            "BroadcastHashJoin"
        }
        assert "BuildLeft" not in plan(df)


def test_lookup_above_threshold_is_not_broadcast(small, plan, as_if_large):
    plan_text = plan(trip_facts(small.trips(), small.zones()))
    broadcast_columns = re.findall(r"BroadcastExchange\nInput.*: (.*)", plan_text)
    assert "SortMergeJoin" in operators(plan_text)
    assert set(re.findall(r"(\w+)#", "".join(broadcast_columns))) == {
        "_hot_key_locationid",
        "_salts",
    }


def test_hourly_mart_prunes_columns_and_aggregates_before_shuffle(small, plan):
    plan_text = plan(marts.trip_summary_per_hour(small.trips(), small.weather()))
    assert get_scanned_trip_columns(plan_text) == [
        {PICKUP, DROPOFF, "fare_amount", "tip_amount"}
    ]
    assert operators(plan_text)[:4] == ["Scan", "Project", "HashAggregate", "Exchange"]


@pytest.mark.parametrize(
    "query",
    [
        quality.dq_nulls,
        quality.dq_metric_ranges,
        quality.dq_month_drift,
        quality.dq_zone_references,
        quality.hour_join_audit,
        trips.concurrent_trips,
        trips.daily_kpis,
        trips.high_value_by_hour,
        trips.top_zones_per_borough,
        trips.weekday_hour_demand,
        trips.zone_hourly_balance,
        weather.behaviour_by_weather,
        weather.temp_at_peaks,
        weather.tip_by_weather,
        weather.weather_impact,
    ],
)
def test_report_scans_trips_once_and_aggregates_before_shuffle(small, plan, query):
    plan_text = plan(query(small.spark, small.folder))
    operator_names = operators(plan_text)
    assert len(get_scanned_trip_columns(plan_text)) == 1
    assert operator_names[operator_names.index("Exchange") - 1] == "HashAggregate"
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin"} & set(operator_names)


def test_filters_are_pushed_down_to_parquet_scan(small, plan):
    plan_text = plan(routes.fare_outliers(small.spark, small.folder))
    assert re.search(r"PushedFilters: .*GreaterThan\(fare_amount", plan_text)


@pytest.fixture
def stored_plans(plan, monkeypatch):
    """Return a function that records the plans of the DataFrames a module materializes to shared storage."""

    def capture_plans(module):
        plans = []
        monkeypatch.setattr(
            module,
            "materialize",
            lambda df: plans.append(plan(df)) or session.materialize(df),
        )
        return plans

    return capture_plans


def test_time_range_filters_are_pushed_down_to_parquet_scan(small, plan, stored_plans):
    plans = stored_plans(forecast)
    models.hourly_demand_forecast(small.spark, small.folder)
    for plan_text in (
        plans[0],
        plan(quality.trip_clock_changes(small.spark, small.folder)),
    ):
        assert re.search(rf"PushedFilters: .*LessThan\({PICKUP}", plan_text)
    assert f"LessThanOrEqual({PICKUP}" in plan(
        quality.trip_preview(small.spark, small.folder)
    )


def test_route_stats_scans_trips_twice(small, plan, stored_plans):
    plans = stored_plans(quantiles)
    plans.append(plan(routes.route_stats(small.spark, small.folder)))
    assert len(get_scanned_trip_columns("".join(plans))) == 2


def test_weather_files_are_parsed_without_python_udfs_or_a_shuffle(small, plan):
    operator_names = operators(plan(with_file_status(small.weather_files())))
    assert set(operator_names) <= {"Scan", "ColumnarToRow", "Project", "Generate"}

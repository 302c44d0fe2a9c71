"""Run reports on the stored fact and weather tables."""

import inspect
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailway import tables
from hailway.jobs.facts import read_facts, stored_trips
from hailway.models import tipping, weather_effect, zone_clusters
from hailway.operators.groups import latest_per_key
from hailway.plans import (
    audits,
    cleaning,
    demand,
    feed,
    marts,
    network,
    quality,
    routes,
    trip_reports,
    weather_effects,
    weather_reports,
)
from hailway.plans.weather import filter_to_place
from hailway.schemas import ZONE_ATTRIBUTE_COLUMNS
from hailway.sources.lake import Lake
from hailway.sources.zones import read_zones

# Each report shares its name with the query that runs it on a dataset folder.
REPORTS = {
    "dq_duplicate_keys": quality.key_tests,
    "dq_nulls": quality.null_tests,
    "dq_metric_ranges": quality.range_tests,
    "dq_month_drift": quality.drift_tests,
    "dq_zone_references": audits.unlisted_zones,
    "trip_file_month_audit": audits.file_month_audit,
    "trip_billing_audit": audits.billing_audit,
    "hour_join_audit": audits.hour_join_audit,
    "weather_category_audit": audits.category_audit,
    "trip_reversal_netting": cleaning.net_of_reversals,
    "trip_tip_corrections": cleaning.tip_corrections,
    "trip_clock_changes": cleaning.clock_change_trips,
    "weather_feed_gaps": feed.feed_gaps,
    "weather_feed_latency": feed.feed_latency,
    "weather_reading_spikes": feed.reading_spikes,
    "weather_hourly_filled": feed.hourly_filled,
    "dashboard_cube": marts.dashboard_cube,
    "duration_distribution": trip_reports.duration_distribution,
    "duration_quantiles_approx": trip_reports.duration_quantiles_by_zone,
    "tip_by_distance_bucket": trip_reports.tip_by_distance,
    "distance_tip_corr": trip_reports.distance_tip_correlation,
    "payment_mix": trip_reports.payment_mix,
    "daily_kpis": trip_reports.daily_kpis,
    "trip_stratified_sample": trip_reports.exploration_sample,
    "busiest_hours": demand.busiest_hours,
    "high_value_by_hour": demand.high_value_by_hour,
    "weekday_hour_demand": demand.weekly_grid,
    "top_zones_per_borough": demand.top_zones_per_borough,
    "zone_hourly_balance": demand.zone_hourly_balance,
    "concurrent_trips": demand.concurrent_trips,
    "demand_spikes": demand.demand_spikes,
    "temp_at_peaks": weather_reports.temperature_at_peaks,
    "weather_impact": weather_reports.weather_impact,
    "behaviour_by_weather": weather_reports.behaviour_by_weather,
    "tip_by_weather": weather_reports.tip_by_weather,
    "rain_uplift_by_zone": weather_effects.rain_uplift_by_zone,
    "rain_spell_trips": weather_effects.rain_spell_trips,
    "speed_by_weather": weather_effects.speed_by_weather,
    "weather_demand_correlation": weather_effects.demand_correlation,
    "route_stats": routes.route_stats,
    "fare_outliers": routes.fare_outliers,
    "frequent_routes_approx": routes.frequent_routes,
    "zone_flow_rank": network.zone_flow_rank,
    "zone_travel_times": network.zone_travel_times,
    "zone_communities": network.zone_communities,
    "zone_demand_clusters": zone_clusters.zone_demand_clusters,
    "tip_weather_bootstrap": tipping.tip_intervals,
    "tip_weather_regression": tipping.tip_regression,
    "weather_causal_effect": weather_effect.weather_effect,
}


@dataclass(frozen=True)
class ReportInputs:
    """Provides the input DataFrames for reports on a lake. ``place_id`` filters the weather to one place."""

    lake: Lake
    zones_path: str
    place_id: int | None = None

    def facts(self) -> DataFrame:
        return read_facts(self.lake)

    def trips(self) -> DataFrame:
        return stored_trips(self.lake)

    def zone_records(self) -> DataFrame:
        """Return the raw zone lookup, including any invalid or duplicate ids."""
        return read_zones(self.lake.spark, self.zones_path)

    def zones(self) -> DataFrame:
        """Return the zone lookup deduplicated to one row per non-null id."""
        return latest_per_key(
            self.zone_records().filter(F.isnotnull("locationid")),
            ["locationid"],
            ZONE_ATTRIBUTE_COLUMNS,
        )

    def weather(self) -> DataFrame:
        """Return the city's weather. Fails if the feed covers multiple places and ``place_id`` is not set."""
        return filter_to_place(self.lake.read(tables.WEATHER), self.place_id)

    def observations(self) -> DataFrame:
        """Return weather rows with a non-null timestamp for ``place_id``, or for all places if it is not set."""
        weather_df = (
            self.lake.read(tables.WEATHER) if self.place_id is None else self.weather()
        )
        return weather_df.filter(F.isnotnull("timestamp"))


def run_report(name: str, inputs: ReportInputs) -> DataFrame:
    """Run one of the ``REPORTS`` with default settings, resolving its DataFrame parameters by name from ``inputs``."""
    report_fn = REPORTS[name]
    parameters = inspect.signature(report_fn).parameters.values()
    return report_fn(
        *[
            getattr(inputs, param.name)()
            for param in parameters
            if param.annotation is DataFrame
        ]
    )

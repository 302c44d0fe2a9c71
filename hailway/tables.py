"""Names of the stored tables."""

MERGED_TRIPS = "trips_merged"
FACTS = "fact_taxi_trips"
FACTS_BY_DATE = "fact_taxi_trips_by_date"
VALID_TRIPS = "trips_validated"
REJECTED_TRIPS = "trips_rejected"
DISTINCT_TRIPS = "trips_distinct"

ZONE_DOWNLOADS = "zone_downloads"
ZONE_HISTORY = "zone_history"

WEATHER = "weather"
DIM_WEATHER = "dim_weather"
WEATHER_REJECTS = "weather_rejects"
WEATHER_SKIPPED = "weather_skipped"
WEATHER_ARCHIVE = "weather_archive"
WEATHER_HOURLY = "weather_hourly_filled"
WEATHER_DISTINCT = "weather_distinct"
WEATHER_REVISED = "weather_revised"
WEATHER_DAILY = "weather_daily"
WEATHER_CURRENT = "weather_current"
WEATHER_CURRENT_RUNS = "weather_current_runs"
RAIN_EPISODES = "rain_episodes"

ENRICHED = "trip_enriched"
ENRICHED_TOTALS = "trip_enriched_totals"
ENRICHED_LATEST = "trip_enriched_latest"
SUMMARY = "trip_summary_per_hour"
SUMMARY_TOTALS = "trip_totals_per_hour"
HIGH_VALUE = "high_value_customers"

DASHBOARD = "dashboard_cube"
BOROUGH_DEMAND = "borough_demand"
ROUTE_SKETCHES = "route_sketches"
DEMAND_FORECAST = "demand_forecast"

"""Test the business rules against hand-written expected values."""

from datetime import date, datetime, timedelta

import pytest
from hailway.plans import (
    audits,
    cleaning,
    feed,
    marts,
    quality,
    trip_reports,
    weather_effects,
)
from hailway.plans.facts import trip_facts, with_features
from hailway.plans.weather import build_weather_rows
from hailway.plans.zones import pickups_by_version
from hailway.schemas import DROPOFF
from tests.compare import assert_same_rows
from tests.samples import NOON, document, observation, trip, weather_file, zone


def collect_feature_values(dataset, column, trips):
    return [
        row[column]
        for row in with_features(dataset(taxi_trips=trips).trips()).collect()
    ]


def test_distance_categories(dataset):
    categories = {
        None: ">5 km",
        -3.0: "0-2 km",
        1.24: "0-2 km",
        1.25: "2-5 km",
        3.1: "2-5 km",
        3.11: ">5 km",
    }
    trips = [trip(trip_distance=miles) for miles in categories]
    assert collect_feature_values(dataset, "categorie_distance", trips) == list(
        categories.values()
    )


def test_tip_percentage_requires_positive_fare(dataset):
    cases = {
        (10.0, 2.0): 20.0,
        (10.0, None): None,
        (0.0, 5.0): 0.0,
        (-2.0, 5.0): 0.0,
        (None, None): 0.0,
    }
    trips = [trip(fare_amount=fare, tip_amount=tip) for fare, tip in cases]
    assert collect_feature_values(dataset, "pourcentage_pourboire", trips) == list(
        cases.values()
    )


def test_payment_labels(dataset):
    known_labels = [
        "Flex Fare trip",
        "Credit card",
        "Cash",
        "No charge",
        "Dispute",
        "Unknown",
        "Voided trip",
    ]
    trips = [trip(payment_type=code) for code in [*range(7), 7, -1, None]]
    assert (
        collect_feature_values(dataset, "type_paiement", trips)
        == known_labels + ["Other/Unknown"] * 3
    )


def test_weekday_names(dataset):
    trips = [*[trip(NOON + timedelta(days=days)) for days in range(7)], trip(None)]
    weekdays = ["Lundi", "Mardi", "Mercredi", "Jeudi", "Vendredi", "Samedi", "Dimanche"]
    assert collect_feature_values(dataset, "jour_prisencharge", trips) == [
        *weekdays,
        None,
    ]


def test_duration_uses_wall_clock_timestamps_floored_to_seconds(dataset):
    cases = {
        ("2026-01-05 12:00:00.900", "2026-01-05 12:01:00.100"): 1,
        ("1969-12-31 23:59:00.500", "1970-01-01 00:01:00.500"): 2,
        ("2026-03-08 01:30:00", "2026-03-08 03:30:00"): 120,
        ("2025-11-02 01:50:00", "2025-11-02 01:05:00"): -45,
    }
    trips = [
        trip(datetime.fromisoformat(start)) | {DROPOFF: datetime.fromisoformat(end)}
        for start, end in cases
    ]
    assert collect_feature_values(dataset, "duree_trajet", trips) == list(
        cases.values()
    )


def test_weather_categories_require_exact_match(dataset):
    known_categories = {
        "Clear": "Clair",
        "Clouds": "Nuageux",
        "Rain": "Pluvieux",
        "Drizzle": "Pluvieux",
    }
    categories = known_categories | dict.fromkeys(
        ["Snow", "rain", "Clear ", None], "Orageux"
    )
    weather = (
        dataset(weather_obs=[observation(NOON, condition) for condition in categories])
        .weather()
        .collect()
    )
    assert {row.condition: row.weather_category for row in weather} == categories
    assert {(row.observation_hour, row.day_of_week) for row in weather} == {(12, 2)}


@pytest.mark.parametrize(
    ("match", "conditions"),
    [
        (marts.WeatherJoinConfig(), ["Clear", "Rain"]),
        (marts.WeatherJoinConfig(latest_only=True), ["Rain"]),
        (marts.WeatherJoinConfig("America/New_York"), ["Snow"]),
        (marts.WeatherJoinConfig("Asia/Tokyo"), [None]),
    ],
)
def test_weather_join_config_determines_matched_observations(
    dataset, match, conditions
):
    minutes_after_noon = {"Clear": 0, "Rain": 59, "Snow": 300}
    data = dataset(
        taxi_trips=[trip(NOON + timedelta(minutes=30))],
        taxi_zones=[zone(1)],
        weather_obs=[
            observation(NOON + timedelta(minutes=m), name)
            for name, m in minutes_after_noon.items()
        ],
    )
    enriched = marts.trip_enriched(
        trip_facts(data.trips(), data.zones()), data.weather(), match
    )
    assert [
        row.condition for row in enriched.orderBy("condition").collect()
    ] == conditions


def test_weather_join_filters_by_place_id(dataset):
    files = [
        weather_file("here", document(NOON, "Rain"), 1),
        weather_file("there", document(NOON), 2),
    ]
    data = dataset(taxi_trips=[trip()], weather_files=files)
    enriched = marts.trip_enriched(
        data.trips(),
        build_weather_rows(data.weather_files()),
        marts.WeatherJoinConfig(place_id=1),
    )
    assert [row.condition for row in enriched.collect()] == ["Rain"]


@pytest.mark.parametrize(
    "match",
    [
        marts.WeatherJoinConfig(),
        marts.WeatherJoinConfig("America/New_York", latest_only=True),
    ],
)
def test_hourly_mart_matches_summary_of_enriched_trips(awkward, match):
    trips = awkward.trips()
    weather = awkward.weather()
    enriched = marts.trip_enriched(with_features(trips), weather, match)
    expected = marts.summary_from_enriched_totals(marts.enriched_totals(enriched))
    assert_same_rows(marts.trip_summary_per_hour(trips, weather, match), expected)


def test_high_value_thresholds_are_exclusive(dataset):
    def make_trips(passengers, size=12, total=26.0, tip=16.0):
        return [
            trip(
                passenger_count=passengers,
                total_amount=total,
                fare_amount=100.0,
                tip_amount=tip,
            )
        ] * size

    trips = (
        make_trips(0)
        + make_trips(1, size=10, total=99.0)
        + make_trips(2, total=25.0)
        + make_trips(3, tip=15.0)
        + make_trips(None)
    )
    data = dataset(taxi_trips=trips + make_trips(4, tip=None))
    assert [
        tuple(row)
        for row in marts.high_value_customers(data.trips(), data.weather()).collect()
    ] == [(0, 12, 312.0, 16.0)]


def test_correlation_with_a_constant_is_null(dataset):
    data = dataset(
        taxi_trips=[trip(trip_distance=0.1, tip_amount=float(tip)) for tip in range(7)]
    )
    assert tuple(trip_reports.distance_tip_correlation(data.trips()).first()) == (
        7,
        None,
    )


def test_adjusted_correlation_is_null_when_weather_repeats_weekly(dataset):
    hours = [
        (NOON + timedelta(weeks=week, hours=hour), week, hour)
        for week in range(3)
        for hour in range(2)
    ]
    data = dataset(
        taxi_trips=[
            trip(timestamp)
            for timestamp, week, hour in hours
            for _ in range(week + 5 * hour)
        ],
        weather_obs=[
            observation(timestamp + timedelta(hours=5), temp=0.1 + 0.6 * hour)
            for timestamp, _, hour in hours
        ],
    )
    row = (
        weather_effects.demand_correlation(data.trips(), data.weather())
        .filter("measure = 'temperature'")
        .first()
    )
    assert row.correlation > 0.9
    assert row.adjusted_correlation is None


def test_null_rate_threshold_is_inclusive(dataset):
    data = dataset(
        taxi_trips=[trip(passenger_count=None)] * 7
        + [trip(total_amount=None)] * 8
        + [trip()] * 85
    )
    report = quality.null_tests(
        trip_facts(data.trips(), data.zones()), data.weather(), allowed_share=0.07
    )
    passed = {row.column_name: row.passed for row in report.collect()}
    assert (passed["passenger_count"], passed["total_amount"]) == (True, False)


def test_ranges_can_be_overridden(dataset):
    data = dataset(taxi_trips=[trip(minutes=10), trip(minutes=11)])
    report = quality.range_tests(
        data.trips(), data.weather(), duration=quality.Range(0, 10)
    )
    assert [
        (row.rule_name, row.too_high) for row in report.filter("NOT passed").collect()
    ] == [("duration", 1)]
    with pytest.raises(ValueError, match="durations"):
        quality.range_tests(data.trips(), data.weather(), durations=quality.Range())


def test_null_counts_and_preview_handle_special_characters_in_column_names(spark):
    df = spark.sql(
        "FROM VALUES (2, ''), (NULL, NULL), (NULL, ' ') AS t(`a.b`, `durée (min)`)"
    )
    assert quality.null_counts(df).first().asDict() == {"a.b": 2, "durée (min)": 1}
    assert [tuple(row) for row in quality.preview(df, 2).collect()] == [
        (1, 2, ""),
        (2, None, " "),
    ]


def test_preview_breaks_ties_at_row_limit(spark):
    df = spark.sql("FROM VALUES (3, 0), (2, 9), (2, 7), (1, 5), (2, 8) AS t(a, b)")
    assert [tuple(row) for row in quality.preview(df, 2).collect()] == [
        (1, 1, 5),
        (2, 2, 7),
    ]


def test_drift_check_detects_unit_change(dataset):
    def make_monthly_trips(month, unit_factor):
        return [
            trip(trip_distance=miles * unit_factor, file_month=date(2025, month, 1))
            for miles in (1.0, 3.0, 9.0)
        ]

    report = quality.drift_tests(
        dataset(
            taxi_trips=make_monthly_trips(9, 1)
            + make_monthly_trips(10, 1) * 2
            + make_monthly_trips(11, 1.609)
        ).trips()
    )
    assert report.count() == 12
    assert [row[:2] for row in report.filter("NOT passed").collect()] == [
        (date(2025, 11, 1), "trip_distance")
    ]


def test_elapsed_duration_across_dst_transitions(dataset):
    cases = {
        ("2025-11-02 01:50", "2025-11-02 01:05"): 15,
        ("2025-11-02 00:50", "2025-11-02 02:10"): 140,
        ("2026-03-08 01:55", "2026-03-08 03:05"): 10,
        ("2025-11-02 00:30", "2025-11-03 00:15"): 1485,
        ("2025-10-28 12:00", "2025-11-07 12:00"): 14_460,
        ("1968-10-27 00:50", "1968-10-27 02:10"): 140,
        ("2101-03-13 01:55", "2101-03-13 03:05"): 10,
        ("2025-10-28 12:00", "2026-04-01 12:00"): None,
        ("2025-11-02 01:05", "2025-11-02 01:50"): None,
        ("2025-11-02 01:50", "2025-11-02 02:10"): None,
        ("2025-11-02 09:00", "2025-11-02 08:30"): None,
        ("2026-03-08 02:30", "2026-03-08 04:00"): None,
    }
    trips = [
        trip(datetime.fromisoformat(start)) | {DROPOFF: datetime.fromisoformat(end)}
        for start, end in cases
    ]
    actual = cleaning.clock_change_trips(dataset(taxi_trips=trips).trips()).collect()
    assert [row.elapsed_minutes for row in actual] == [
        minutes for minutes in cases.values() if minutes
    ]


def test_reissue_diff_detects_values_swapped_between_rows_or_columns(dataset):
    original = [
        trip(extra=1.0),
        trip(None, vendorid=1, tip_amount=1.0),
        trip(None, vendorid=2, tip_amount=3.0),
    ]
    reissued = [
        trip(mta_tax=1.0),
        trip(None, vendorid=1, tip_amount=3.0),
        trip(None, vendorid=2, tip_amount=1.0),
    ]
    data = dataset(taxi_trips=original, taxi_trips_reissue=reissued)
    changes = [
        row.change
        for row in cleaning.reissue_diff(data.trips(), data.reissued_trips()).collect()
    ]
    assert sorted(changes) == ["added"] * 3 + ["removed"] * 3


def test_flags_spikes_but_not_sustained_changes(dataset):
    temperatures = {
        0: 5.0,
        1: 30.0,
        2: 6.0,
        3: 5.0,
        4: -9.0,
        5: -8.0,
        9: 20.0,
        10: -8.0,
        11: None,
        12: 9.0,
        13: -8.0,
    }
    files = [
        weather_file(f"{h}", document(NOON + timedelta(hours=h), temp=temp))
        for h, temp in temperatures.items()
    ]
    spikes = feed.reading_spikes(
        build_weather_rows(dataset(weather_files=files).weather_files())
    )
    assert [row[2:] for row in spikes.collect()] == [
        ("1", "temperature", 5.0, 30.0, 6.0)
    ]


def test_flags_spike_followed_by_valid_reading_in_same_hour(dataset):
    temperatures = {0: 5.0, 70: 55.0, 100: 5.5, 120: 6.0}
    files = [
        weather_file(f"{m}", document(NOON + timedelta(minutes=m), temp=temp))
        for m, temp in temperatures.items()
    ]
    spikes = feed.reading_spikes(
        build_weather_rows(dataset(weather_files=files).weather_files())
    )
    assert [row[2:] for row in spikes.collect()] == [
        ("70", "temperature", 5.0, 55.0, 6.0)
    ]


def test_drift_check_compares_across_missing_months(dataset):
    trips = [trip(file_month=date(2025, 9, 1))] * 2 + [
        trip(trip_distance=9.0, file_month=date(2025, 12, 1))
    ]
    failed = quality.drift_tests(dataset(taxi_trips=trips).trips()).filter("NOT passed")
    assert [tuple(row) for row in failed.collect()] == [
        (date(2025, 12, 1), "trip_distance", 1, 2, 1.0, False)
    ]


def test_tip_corrections_handle_reversals_and_null_tips(dataset):
    charge = {"tip_amount": 2.0, "total_amount": 12.0}
    corrected = {"tip_amount": 3.0, "total_amount": 13.0}
    reversal = {"fare_amount": -10.0, "tip_amount": -2.0, "total_amount": -12.0}
    records = {
        1: [charge, reversal, corrected],
        2: [charge, corrected],
        3: [{"tip_amount": None, "total_amount": 10.0}, corrected],
        4: [charge, charge, reversal],
    }
    trips = [
        trip(vendorid=vendor, **record)
        for vendor in records
        for record in records[vendor]
    ]
    corrections = cleaning.tip_corrections(dataset(taxi_trips=trips).trips())
    assert {row.vendorid: row[-4:] for row in corrections.collect()} == {
        1: (2, 2.0, 3.0, 0.0),
        2: (2, 2.0, 3.0, 12.0),
        3: (2, 3.0, 3.0, 10.0),
    }


def test_billing_audit_sums_overcharges_and_undercharges_separately(dataset):
    totals = [12.0, 12.004, 13.5, 14.0, 11.0, None]
    audit = audits.billing_audit(
        dataset(taxi_trips=[trip(total_amount=total) for total in totals]).trips()
    )
    assert [row[2:] for row in audit.collect()] == [(5, 2, 1, 3.5, 1.0)]


def test_zone_version_includes_valid_from_and_excludes_valid_to(spark, dataset):
    history = spark.sql(
        """FROM VALUES (1, DATE '2026-01-02', DATE '2026-01-05', 1, 'North', 'Old'),
                       (1, DATE '2026-01-05', NULL, 2, 'South', 'New')
           AS t(locationid, valid_from, valid_to, version, borough, zone_name)"""
    )
    pickups = [
        datetime(2026, 1, 1),
        datetime(2026, 1, 4, 23, 59),
        datetime(2026, 1, 5),
        datetime(2027, 1, 1),
    ]
    totals = pickups_by_version(
        dataset(taxi_trips=[trip(pickup) for pickup in pickups]).trips(), history
    )
    assert {row.borough: row[-2:] for row in totals.collect()} == {
        None: (1, 12),
        "North": (1, 12),
        "South": (2, 24),
    }


def test_feed_latency_in_minutes(dataset):
    files = [
        weather_file(f"{m}", document(NOON), landed_at=NOON + timedelta(minutes=m))
        for m in (2, 60, 160)
    ]
    row = feed.feed_latency(
        build_weather_rows(dataset(weather_files=files).weather_files())
    ).first()
    assert tuple(row) == (
        1,
        3,
        60,
        pytest.approx(158),
        160,
        1,
        NOON + timedelta(minutes=160),
    )

"""Test the models on holdout trips, against brute-force references, and on synthetic data with known results."""

from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from hailway.models import trip_models
from hailway.models.forecast import Period, forecast_accuracy, forecast_demand
from hailway.models.weather_effect import weather_effect
from hailway.queries import models
from hailway.queries.definitions import WITH_CITY
from hailway.schemas import DROPOFF, PICKUP
from tests.compare import assert_same_rows, run_sql
from tests.samples import NOON, observation, trip, zone

PLAUSIBLE_TRIP_FILTER = (
    "duree_trajet BETWEEN 1 AND 180 AND trip_distance > 0 AND trip_distance <= 200"
)
CARD_TIP_FILTER = "payment_type = 1 AND fare_amount > 0 AND tip_amount IS NOT NULL"
TRIP_KEY_SQL = (
    "vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid"
)
HOLDOUT_FILTER = "tpep_pickup_datetime >= '2026-01-01'"


def select(data, sql):
    return run_sql(f"{WITH_CITY} {sql}", data.folder)


@pytest.mark.runs("trip_duration_model", on=["medium"])
def test_duration_model_beats_median_baseline_on_holdout(medium, result):
    predictions = result.toPandas()
    train_stats = select(
        medium,
        f"SELECT median(duree_trajet) FROM facts WHERE {PLAUSIBLE_TRIP_FILTER} AND NOT {HOLDOUT_FILTER}",
    )
    actual = predictions.actual_minutes
    median = train_stats[0][0].as_py()
    assert (actual - predictions.predicted_minutes).abs().mean() <= 0.45 * (
        actual - median
    ).abs().mean()


@pytest.mark.runs("generous_tip_model", on=["medium"])
def test_tip_model_auc_and_calibration_on_holdout(result):
    scored = result.toPandas()
    num_positive = scored.generous.sum()
    num_negative = (~scored.generous).sum()
    auc = (
        scored.probability.rank()[scored.generous].mean() - (num_positive + 1) / 2
    ) / num_negative
    assert auc >= 0.68
    # The observed rate of generous tips itself varies by up to 0.04 from month to month.
    assert scored.probability.mean() == pytest.approx(scored.generous.mean(), abs=0.06)


def test_saved_tip_model_reproduces_training_positive_rate(small, tmp_path):
    features = trip_models.build_trip_features(
        small.trips(), small.zones(), small.weather()
    )
    trip_models.train_tip_model(features, str(tmp_path / "model"))
    scored = trip_models.predict_generous_tips(
        features, str(tmp_path / "model")
    ).toPandas()
    assert scored.probability.mean() == pytest.approx(scored.generous.mean(), abs=0.003)


@pytest.mark.runs("trip_duration_model", on=["awkward"])
def test_duration_model_scores_all_holdout_trips_despite_missing_features(
    awkward, result
):
    durations = result.toArrow()
    holdout_sql = f"SELECT {TRIP_KEY_SQL}, trip_distance, duree_trajet AS actual_minutes FROM facts WHERE {HOLDOUT_FILTER}"
    assert_same_rows(
        durations.drop_columns("predicted_minutes"),
        select(awkward, f"{holdout_sql} AND {PLAUSIBLE_TRIP_FILTER}"),
    )
    assert all(
        1 <= minutes <= 180 for minutes in durations["predicted_minutes"].to_pylist()
    )


@pytest.mark.runs("generous_tip_model", on=["awkward"])
def test_tip_model_scores_all_holdout_card_trips_despite_missing_features(
    awkward, result
):
    tips = result.toArrow()
    holdout_sql = f"SELECT {TRIP_KEY_SQL}, pourcentage_pourboire > 15 AS generous FROM facts WHERE {HOLDOUT_FILTER}"
    assert_same_rows(
        tips.drop_columns("probability"),
        select(awkward, f"{holdout_sql} AND {CARD_TIP_FILTER}"),
    )
    assert all(0 <= probability <= 1 for probability in tips["probability"].to_pylist())


@pytest.fixture(scope="module")
def one_later_trip(dataset):
    return dataset(taxi_trips=[trip()])


@pytest.mark.runs("trip_duration_model", "generous_tip_model", on=["one_later_trip"])
def test_models_fall_back_to_priors_without_training_data(name, result):
    assert result.first()[-1] == pytest.approx(
        {"trip_duration_model": 15, "generous_tip_model": 0.5}[name]
    )


def test_training_raises_when_not_converged(small, tmp_path, monkeypatch):
    monkeypatch.setattr(trip_models, "MOST_ITERATIONS", 2)
    features = trip_models.build_trip_features(
        small.trips(), small.zones(), small.weather()
    )
    with pytest.raises(trip_models.NotConvergedError):
        trip_models.train_duration_model(features, str(tmp_path / "model"))


def test_weather_effect_is_stable_under_tighter_tolerance(medium):
    inputs = medium.trips(), medium.zones(), medium.weather()
    default_effect, refined_effect = (
        weather_effect(*inputs, **kwargs)
        .where("scope = 'city' AND weather = 'any' AND measure = 'trips'")
        .first()
        .effect
        for kwargs in ({}, {"tolerance": 1e-10})
    )
    assert default_effect == pytest.approx(refined_effect, rel=1e-5)


def test_features_do_not_leak_trip_outcomes(awkward):
    trips = awkward.trips()
    masked_trips = trips.withColumns(
        {
            name: F.lit(None)
            for name in (DROPOFF, "tip_amount", "total_amount", "fare_amount")
        }
    )
    zones = awkward.zones()
    weather = awkward.weather()
    assert_same_rows(
        *(
            trip_models.build_trip_features(df, zones, weather).drop(*trips.columns)
            for df in (trips, masked_trips)
        )
    )


@pytest.mark.runs("hourly_demand_forecast", on=["medium"])
def test_forecast_beats_zone_mean_baseline(medium, result):
    forecast = result.toPandas()
    sql = """SELECT locationid, count(*) FILTER (year(tpep_pickup_datetime) = 2025) / (92 * 24) AS mean,
            count(*) FILTER (date_trunc('month', tpep_pickup_datetime) = '2026-01-01') AS january
        FROM taxi_zones LEFT JOIN taxi_trips ON locationid = pulocationid GROUP BY ALL"""
    zones = select(medium, sql).to_pandas().set_index("locationid")
    assert (
        len(forecast)
        == len(forecast.drop_duplicates(["locationid", "pickup_hour"]))
        == len(zones) * 744
    )
    assert (
        forecast.groupby("locationid").actual_trips.sum().to_dict()
        == zones.january.to_dict()
    )
    assert (forecast.predicted_trips >= 0).all()
    baseline_sse = (
        (forecast.actual_trips - forecast.locationid.map(zones["mean"])) ** 2
    ).sum()
    assert (
        (forecast.actual_trips - forecast.predicted_trips) ** 2
    ).sum() <= 0.97 * baseline_sse


def test_forecast_accuracy_aggregates_by_borough(spark, dataset):
    zones = dataset(taxi_zones=[zone(1), zone(2), zone(3, None)]).zones()
    forecast = spark.sql(
        """FROM VALUES (1, 0, 1e0), (1, 4, 3e0), (2, 10, 10e0), (2, 6, 8e0), (3, 0, 0e0)
        AS t(locationid, actual_trips, predicted_trips)"""
    )
    assert {
        row.borough: row[1:] for row in forecast_accuracy(forecast, zones).collect()
    } == {
        "North": pytest.approx((20, 22, (6 / 4) ** 0.5, 1 - 6 / 16, 6 / 20)),
        None: (0, 0, 0, None, None),
    }


def test_forecast_uses_only_training_period_trips(awkward):
    periods = Period(date(2025, 10, 10), date(2025, 12, 31)), Period(
        date(2026, 1, 1), date(2026, 1, 2)
    )
    trips = awkward.trips()
    train_trips = trips.where(
        F.col(PICKUP).cast("date").between(periods[0].first, periods[0].last)
    )
    zones = awkward.zones()
    weather = awkward.weather()
    assert_same_rows(
        *(
            forecast_demand(df, zones, weather, *periods).drop("actual_trips")
            for df in (trips, train_trips)
        )
    )


@pytest.mark.runs("zone_demand_clusters", on=["small", "awkward"])
def test_clusters_are_compact_and_deterministic(data, result):
    sql = "SELECT locationid, heure_prisencharge FROM facts JOIN taxi_zones ON locationid = pulocationid"
    counts = (
        select(data, sql)
        .to_pandas()
        .value_counts()
        .unstack(fill_value=0)
        .loc[lambda df: df.sum(axis=1) >= 24]
    )
    profiles = counts.div(counts.sum(axis=1), axis=0)
    assignments = result.toPandas().set_index("locationid").loc[profiles.index]
    centroids = profiles.groupby(assignments.cluster_id).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert result.count() == len(profiles)
    assert assignments.trips.to_dict() == counts.sum(axis=1).to_dict()
    assert [
        assignments.index[assignments.cluster_id == label].min()
        for label in centroids.index
    ] == list(centroids.index)
    assert len(centroids) == 5
    np.testing.assert_allclose(assignments.distance, distances.min(axis=1), atol=1e-9)
    assert (assignments.distance**2).sum() <= 0.75 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()
    assert_same_rows(models.zone_demand_clusters(data.spark, data.folder), result)


def test_equal_profiles_share_a_cluster(spark, dataset):
    pickups = [(1, 8, 24), (2, 8, 48), (3, 22, 24), (4, 22, 23)]
    trips = [
        trip(NOON.replace(hour=hour), pulocationid=zone_id)
        for zone_id, hour, count in pickups
        for _ in range(count)
    ]
    data = dataset(
        taxi_trips=trips, taxi_zones=[zone(zone_id) for zone_id in range(1, 5)]
    )
    actual = sorted(
        map(tuple, models.zone_demand_clusters(spark, data.folder).collect())
    )
    assert actual == [(1, 24, 1, 0), (2, 48, 1, 0), (3, 24, 3, 0)]


def test_skewed_profiles_produce_no_empty_clusters(spark, dataset):
    trips = []
    for zone_id, late_count in enumerate([0, 1, 2, 30, 900, 27_000]):
        trips += [trip(NOON.replace(hour=8), pulocationid=zone_id)] * (
            27_000 - late_count
        )
        trips += [trip(NOON.replace(hour=9), pulocationid=zone_id)] * late_count
    data = dataset(taxi_trips=trips, taxi_zones=[zone(n) for n in range(6)])
    assert (
        len(
            {
                row.cluster_id
                for row in models.zone_demand_clusters(spark, data.folder).collect()
            }
        )
        == 5
    )


@pytest.mark.runs("tip_weather_bootstrap", on=["small", "awkward"])
def test_bootstrap_intervals_match_reference_with_more_resamples(data, result):
    intervals = result.collect()
    assert {row.wet for row in intervals} == {True, False}
    for row in intervals:
        sql = f"""SELECT count(*) AS trips, sum(pourcentage_pourboire) AS tips
            FROM local_trips WHERE {CARD_TIP_FILTER} AND wet = {row.wet} GROUP BY clock_hour::DATE"""
        trips, tips = (column.to_numpy() for column in select(data, sql).columns)
        resample_idx = np.random.default_rng(0).integers(
            len(trips), size=(50_000, len(trips))
        )
        low, high = np.quantile(
            tips[resample_idx].sum(axis=1) / trips[resample_idx].sum(axis=1),
            [0.025, 0.975],
        )
        assert row[1:4] == pytest.approx(
            (trips.sum(), len(trips), tips.sum() / trips.sum())
        )
        assert (row.ci_low, row.ci_high) == pytest.approx(
            (low, high), abs=0.1 * (high - low)
        )


@pytest.mark.runs("tip_weather_regression", on=["small", "awkward"])
def test_regression_matches_ordinary_least_squares(data, result):
    sql = f"""SELECT 1 AS intercept, trip_distance, temperature, wind_speed, wet::INT AS wet, pourcentage_pourboire
        FROM local_trips
        WHERE {CARD_TIP_FILTER} AND tip_amount BETWEEN 0 AND fare_amount AND trip_distance > 0 AND trip_distance <= 200"""
    features = select(data, sql).to_pandas().dropna()
    tips = features.pop("pourcentage_pourboire")
    coefficients = result.collect()
    expected = dict(
        zip(features.columns, np.linalg.lstsq(features.to_numpy(float), tips)[0])
    )
    assert {row.term: row.coefficient for row in coefficients} == pytest.approx(
        expected, rel=1e-8
    )
    assert {row.trips for row in coefficients} == {len(features)}


@pytest.mark.parametrize(
    "weather_at",
    [
        lambda n: {"condition": "Clear", "temp": n * 0.3, "speed": n * n * 0.1},
        lambda n: {
            "condition": ["Clear", "Rain"][n % 2],
            "temp": n * 0.3,
            "speed": 1 + n * 0.7,
        },
    ],
    ids=["never wet", "wind follows temperature"],
)
def test_rank_deficient_regression_returns_null_coefficients(
    spark, dataset, weather_at
):
    hours = [NOON + timedelta(hours=n) for n in range(9)]
    data = dataset(
        taxi_trips=[
            trip(hour, trip_distance=1.0 + n % 4, tip_amount=n / 3)
            for n, hour in enumerate(hours)
        ],
        weather_obs=[
            observation(hour + timedelta(hours=5), **weather_at(n))
            for n, hour in enumerate(hours)
        ],
    )
    assert [
        row[1:] for row in models.tip_weather_regression(spark, data.folder).collect()
    ] == [(None, 9)] * 5


def test_weather_effect_controls_for_day_and_hour_confounders(spark, dataset):
    """Rain raises demand by 30% and snow lowers it by 40%, but both occur mostly in low-demand days and hours."""
    rng = np.random.default_rng(5)
    ratios = {"Clear": 1, "Rain": 1.3, "Snow": 0.6}
    trips = []
    weather = []
    true_rain_effect = 0
    for day in range(70):
        is_low_demand_day = rng.random() < 0.5
        for hour in range(24):
            timestamp = datetime(2025, 11, 10, 5) + timedelta(days=day, hours=hour)
            is_low_demand_hour = hour % 12 < 6
            baseline_demand = (20 if is_low_demand_day else 50) * (
                0.5 if is_low_demand_hour else 1
            )
            has_precipitation = (
                rng.random()
                < 0.05 + 0.3 * is_low_demand_day + 0.15 * is_low_demand_hour
            )
            condition = (
                str(rng.choice(["Rain", "Snow"])) if has_precipitation else "Clear"
            )
            weather.append(observation(timestamp + timedelta(hours=5), condition))
            pickups = rng.poisson(baseline_demand * ratios[condition])
            trips += [trip(timestamp)] * pickups
            true_rain_effect += (pickups - baseline_demand) * (condition == "Rain")
    data = dataset(taxi_trips=trips, taxi_zones=[zone(1)], weather_obs=weather)
    rows = models.weather_causal_effect(spark, data.folder).collect()
    effects = {(row.scope, row.weather, row.measure): row for row in rows}
    rain = effects["city", "rain", "trips"]
    snow = effects["city", "snow", "trips"]
    assert (rain.ratio, snow.ratio) == pytest.approx((1.3, 0.6), abs=0.06)
    assert 0 < rain.effect_low < true_rain_effect < rain.effect_high
    assert snow.effect_high < 0
    assert effects["borough", "rain", "revenue"].effect == pytest.approx(
        12 * rain.effect
    )
    assert effects["city", "storm", "trips"].ratio is None

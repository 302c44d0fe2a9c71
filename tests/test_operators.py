"""Test the operators against brute-force reference implementations."""

import math
import random
import shutil
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hailway.operators.groups import merge_intervals
from hailway.operators.joins import measure_size_bytes
from hailway.operators.quantiles import (
    exact_quantiles,
    quantiles_from_counts,
    value_counts,
)
from hailway.plans.facts import with_pickup_zone
from hailway.plans.trip_reports import exploration_sample
from hailway.queries import routes, trips, weather
from hailway.queries.definitions import WITH_CITY
from hailway.schemas import PICKUP
from tests.compare import assert_same_rows, run_sql
from tests.samples import trip


def test_salted_join_distributes_hot_key_across_partitions(spark, awkward, as_if_large):
    skewed_df = spark.range(0, 16_000, 1, 16).select(
        F.least(F.col("id") + 1, F.lit(1)).alias("pulocationid")
    )
    partition_counts = (
        with_pickup_zone(skewed_df, awkward.zones())
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert max(row["count"] for row in partition_counts) <= 8000


def test_measured_size_reflects_actual_values(spark):
    assert measure_size_bytes(spark.range(0)) == 0
    assert (
        measure_size_bytes(
            spark.range(10).select(F.repeat(F.lit("é"), 5000).alias("text"))
        )
        > 100_000
    )
    assert (
        measure_size_bytes(
            spark.range(10).select(F.array_repeat("id", 5000).alias("list"))
        )
        > 100_000
    )


def test_quantiles_are_exact(spark, as_if_large, monkeypatch):
    rng = np.random.default_rng(0)
    groups = {
        "one": [4.5],
        "ties": [2.0] * 50 + [3.0] * 50,
        "narrow": 1000 + rng.random(500) * 1e-6,
        "wide": rng.standard_cauchy(500) ** 5,
        None: [-1e300, -0.0, 0.0, 1e-300, 1e300],
    }
    rows = [
        {"key": key, "x": float(x)} for key, values in groups.items() for x in values
    ]
    rows = spark.createDataFrame(
        pa.Table.from_pylist([*rows, {"key": "null", "x": None}])
    )
    probabilities = {
        "least": 0,
        "third": 1 / 3,
        "median": 0.5,
        "p99": 0.99,
        "greatest": 1,
    }
    expected = {
        key: pytest.approx(
            [len(values), *np.quantile(values, list(probabilities.values()))], rel=1e-13
        )
        for key, values in groups.items()
    }
    from_rows = exact_quantiles(rows, ["key"], F.col("x"), probabilities)
    from_counts = quantiles_from_counts(
        value_counts(rows, ["key"], F.col("x")), ["key"], probabilities
    )
    monkeypatch.setattr("hailway.operators.quantiles.CROWDED_BAND", 100)
    from_split_buckets = exact_quantiles(rows, ["key"], F.col("x"), probabilities)
    for actual in (from_rows, from_counts, from_split_buckets):
        assert {row.key: list(row[1:]) for row in actual.collect()} == expected


@pytest.mark.parametrize("gap", [0, 1, 7])
def test_merge_intervals_matches_sequential_merge(spark, gap):
    rng = random.Random(gap)
    starts = sorted(rng.randrange(-500, 500) for _ in range(150))
    rows = [
        {"first": start, "last": start + rng.choice([0, 0, 0, 2, 30]), "n": 1}
        for start in starts
    ]
    expected = []
    for row in rows:
        if expected and row["first"] - expected[-1][1] <= gap:
            expected[-1] = (
                expected[-1][0],
                max(expected[-1][1], row["last"]),
                expected[-1][2] + 1,
            )
        else:
            expected.append((row["first"], row["last"], 1))
    merged = merge_intervals(
        spark.createDataFrame(pa.Table.from_pylist(rows)), [], gap, n=F.sum("n")
    )
    assert sorted(tuple(row) for row in merged.collect()) == expected


@pytest.mark.parametrize(
    ("inputs", "percent"), [("medium", 1), ("awkward", 30), ("awkward", 100)]
)
def test_sample_has_exact_size_and_preserves_distribution_per_stratum(data, percent):
    sample = trips.trip_stratified_sample(data.spark, data.folder, rate=percent / 100)
    columns = sample.drop("weight").columns
    strata = defaultdict(list)
    sampled_strata = defaultdict(list)
    weights = defaultdict(float)
    for row in with_pickup_zone(data.trips(), data.zones()).select(columns).collect():
        strata[row[:2]].append(tuple(row))
    for row in sample.select(*columns, "weight").collect():
        sampled_strata[row[:2]].append(row[:-1])
        weights[row[:2]] += row.weight

    def get_sorted_pickups(rows):
        return np.sort(
            np.array([row[columns.index(PICKUP)] for row in rows], "datetime64[us]")
        )

    for stratum, rows in strata.items():
        sampled = sampled_strata[stratum]
        assert len(sampled) == -(-len(rows) * percent // 100)
        assert weights[stratum] == pytest.approx(len(rows))
        assert Counter(sampled) <= Counter(rows)
        ecdfs = [
            np.searchsorted(get_sorted_pickups(group), get_sorted_pickups(rows))
            / len(group)
            for group in (rows, sampled)
        ]
        assert np.abs(ecdfs[0] - ecdfs[1]).max() <= 3 / math.sqrt(len(sampled))


def test_sample_draws_duplicates_independently_and_is_deterministic_per_seed(
    spark, dataset
):
    data = dataset(
        taxi_trips=[trip(vendorid=2)] * 5000 + [trip(minutes=n) for n in range(5000)]
    )
    sample, same_seed, other_seed = (
        trips.trip_stratified_sample(spark, data.folder, 0.07, seed)
        for seed in (1, 1, 2)
    )
    assert sample.count() == 700
    assert 300 < sample.filter("vendorid = 2").count() < 400
    assert_same_rows(sample, same_seed)
    assert not sample.exceptAll(other_seed).isEmpty()
    copied_path = shutil.copy(data.path("taxi_trips"), data.path("another_name"))
    assert_same_rows(
        exploration_sample(spark.read.parquet(copied_path), data.zones(), 0.07, 1),
        sample,
    )


@pytest.mark.parametrize("inputs", ["medium", "awkward"])
def test_approx_quantiles_are_within_rank_error(data):
    sql = f"""{WITH_CITY} SELECT pulocationid, list(duree_trajet ORDER BY duree_trajet) AS minutes
        FROM facts WHERE duree_trajet IS NOT NULL GROUP BY ALL"""
    exact = {
        row["pulocationid"]: row["minutes"]
        for row in run_sql(sql, data.folder).to_pylist()
    }
    estimates = trips.duration_quantiles_approx(data.spark, data.folder).collect()
    assert {row.pulocationid: row.trips for row in estimates} == {
        zone: len(exact[zone]) for zone in exact
    }
    for zone, n, *quantiles in estimates:
        for p, estimate in zip([0.5, 0.9, 0.99], quantiles):
            low = max(math.floor((p - 0.001) * n), 1)
            high = min(math.ceil((p + 0.001) * n) + 1, n)
            assert exact[zone][low - 1] <= estimate <= exact[zone][high - 1]


@pytest.mark.parametrize("inputs", ["medium", "awkward"])
def test_approx_route_counts_are_within_five_percent(data):
    sql = """SELECT grain, period_start, count(*) AS trips, count(DISTINCT (pulocationid, dolocationid)) AS routes
        FROM (
            SELECT *, unnest(['day', 'month', 'all']) AS grain,
                unnest([tpep_pickup_datetime, date_trunc('month', tpep_pickup_datetime), NULL])::DATE AS period_start
            FROM taxi_trips WHERE tpep_pickup_datetime IS NOT NULL AND pulocationid + dolocationid IS NOT NULL)
        GROUP BY ALL"""
    exact = {
        (row["grain"], row["period_start"]): row
        for row in run_sql(sql, data.folder).to_pylist()
    }
    estimates = {
        row[:2]: row[2:]
        for row in routes.distinct_routes_approx(data.spark, data.folder).collect()
    }
    assert estimates == {
        period: (row["trips"], pytest.approx(row["routes"], rel=0.05, abs=2))
        for period, row in exact.items()
    }

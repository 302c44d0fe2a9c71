"""Test the zone graph algorithms against dense-matrix reference implementations."""

import numpy as np
import pytest

from hailway.queries import routes
from hailway.queries.definitions import WITH_CITY
from tests.compare import assert_same_rows, run_sql
from tests.samples import trip, zone

KNOWN_ZONE_TRIPS_SQL = f"""{WITH_CITY},
listed AS (
    FROM facts
    SEMI JOIN taxi_zones a ON a.locationid = pulocationid SEMI JOIN taxi_zones b ON b.locationid = dolocationid)"""

DATASET_NAMES = ["small", "awkward", "chain"]


@pytest.fixture(scope="module")
def chain(dataset):
    """Build an eight-zone directed path with a slow direct edge from source to sink, plus a separate two-zone cycle."""
    edges = {(n, n + 1): 1.5 for n in range(1, 8)} | {
        (1, 8): 60,
        (9, 10): 5,
        (10, 9): 7,
    }
    trips = [
        trip(minutes=minutes, pulocationid=src, dolocationid=dst)
        for (src, dst), minutes in edges.items()
    ] * 3
    return dataset(
        taxi_trips=trips, taxi_zones=[zone(n, f"Borough {n}") for n in range(1, 12)]
    )


def build_zone_matrix(
    data, agg_expr="count(*)", where="true", having="true", fill_value=0.0
):
    """Return the known zones sorted by ID and an origin-destination matrix of trip aggregates."""
    zones = run_sql("FROM taxi_zones ORDER BY locationid", data.folder).to_pylist()
    zone_index = {row["locationid"]: n for n, row in enumerate(zones)}
    matrix = np.full((len(zones), len(zones)), fill_value)
    sql = f"""{KNOWN_ZONE_TRIPS_SQL}
        SELECT pulocationid, dolocationid, {agg_expr} AS cell FROM listed WHERE {where} GROUP BY ALL HAVING {having}"""
    for row in run_sql(sql, data.folder).to_pylist():
        matrix[zone_index[row["pulocationid"]], zone_index[row["dolocationid"]]] = row[
            "cell"
        ]
    return zones, matrix


@pytest.mark.runs("zone_flow_rank", on=DATASET_NAMES)
def test_flow_rank_matches_stationary_distribution(data, result):
    zones, flows = build_zone_matrix(data)
    n = len(zones)
    outflow = flows.sum(axis=1, keepdims=True)
    transitions = np.where(
        outflow > 0, 0.85 * flows / np.maximum(outflow, 1) + 0.15 / n, 1 / n
    )
    ranks = result.orderBy("locationid").collect()
    assert [(row.trips_out, row.trips_in) for row in ranks] == list(
        zip(flows.sum(axis=1), flows.sum(axis=0))
    )
    np.testing.assert_allclose(
        [row.score for row in ranks],
        np.linalg.matrix_power(transitions, 512)[0],
        rtol=1e-7,
    )


@pytest.mark.runs("zone_travel_times", on=DATASET_NAMES)
def test_travel_times_match_shortest_paths(data, result):
    trip_filter = "duree_trajet > 0 AND pulocationid <> dolocationid"
    zones, direct = build_zone_matrix(
        data, "median(duree_trajet)", trip_filter, "count(*) >= 3", np.inf
    )
    shortest = direct.copy()
    for via in range(len(zones)):
        shortest = np.minimum(shortest, shortest[:, [via]] + shortest[[via], :])
    expected = {
        (zones[src]["locationid"], zones[dst]["locationid"]): pytest.approx(
            (
                shortest[src, dst],
                direct[src, dst] if direct[src, dst] < np.inf else None,
            )
        )
        for src, dst in np.argwhere(shortest < np.inf)
        if src != dst
    }
    assert {row[:2]: row[2:] for row in result.collect()} == expected


@pytest.mark.runs("zone_communities", on=DATASET_NAMES)
def test_community_modularity_meets_borough_baseline_and_is_locally_optimal(
    data, result
):
    zones, flows = build_zone_matrix(data, where="pulocationid <> dolocationid")
    connected_mask = (flows + flows.T).any(axis=1)
    weights = (flows + flows.T)[np.ix_(connected_mask, connected_mask)]
    zones, strength = [
        row for row, has_edge in zip(zones, connected_mask) if has_edge
    ], weights.sum(axis=1)
    modularity_matrix = (
        weights - np.outer(strength, strength) / strength.sum()
    ) / strength.sum()

    def compute_modularity(labels):
        return modularity_matrix[np.equal.outer(labels, labels)].sum()

    actual = result.orderBy("locationid").collect()
    ids = np.array([row.locationid for row in actual])
    labels = np.array([row.community for row in actual])
    modularity = compute_modularity(labels)
    assert [row[:2] for row in actual] == [
        (row["locationid"], total) for row, total in zip(zones, strength)
    ]
    assert all(ids[labels == label].min() == label for label in labels)
    assert [row.modularity for row in actual] == pytest.approx(
        [modularity] * len(actual), abs=1e-11
    )
    assert (
        modularity
        >= compute_modularity(np.array([hash(row["borough"]) for row in zones])) - 1e-12
    )
    single_node_moves = (
        np.where(ids == zone_id, label, labels)
        for zone_id in ids
        for label in set(labels)
    )
    assert max(map(compute_modularity, single_node_moves)) <= modularity + 1e-5


@pytest.mark.runs("zone_flow_rank", "zone_communities", on=["awkward"])
def test_results_are_independent_of_task_count(name, data, result, monkeypatch):
    monkeypatch.setattr("hailway.operators.graphs._LINKS_PER_TASK", 20)
    assert_same_rows(getattr(routes, name)(data.spark, data.folder), result)

"""Tests for per-source mixing targets and their rounding to whole documents."""

import random
from collections import Counter, defaultdict

import pytest

from hailway.llm.mixing import (
    cyclic_weights,
    mix_documents,
    named_weights,
    plan_mix,
    compute_source_targets,
)
from hailway.llm.queries import source_mix
from tests.llm.corpus import (
    make_df,
    edge_case_documents,
    with_conflicting_columns,
    words,
)


def assert_near_targets(plan):
    by_source = defaultdict(list)
    for row in plan:
        by_source[row.source].append(row)
    for rows in by_source.values():
        target, sampling_rate = rows[0].target, rows[0].target / max(
            rows[0].source_size, 1
        )
        assert rows[0].source_size == sum(row.size for row in rows)
        assert (
            abs(sum(row.copies * row.size for row in rows) - target)
            <= max(row.size for row in rows) / 2 + 1e-6
        )
        assert all(
            abs(row.copies - sampling_rate) < 1 if row.size else row.copies == 0
            for row in rows
        )


@pytest.mark.parametrize(
    ("weights", "targets"),
    [
        # Weights in code point order: B 1, a 2, é 3, null 1. é is capped first; its excess pushes a over the cap.
        (cyclic_weights([1, 2, 3]), {"B": 275, "a": 420, "é": 30, None: 275}),
        (named_weights({"a": 1, "é": 1}), {"B": 0, "a": 420, "é": 30, None: 0}),
        (named_weights({None: 3, "B": 1}), {"B": 250, "a": 0, "é": 0, None: 750}),
    ],
)
def test_excess_over_cap_is_redistributed_iteratively(spark, weights, targets):
    sizes = spark.sql(
        "FROM VALUES ('a', 140), ('é', 10), (NULL, 350), ('B', 500) AS t(source, source_size)"
    )
    assert dict(
        compute_source_targets(sizes, weights, 1.0, 3)
        .select("source", "target")
        .collect()
    ) == pytest.approx(targets)


def test_deep_tree_meets_targets_regardless_of_partitioning(spark):
    rng = random.Random(0)
    rows = [
        (n, rng.choice("aaaabc"), "word " * rng.choice([1, 5, 20, 200]))
        for n in range(1200)
    ]
    weights = named_weights({"a": 4, "b": 4, "c": 2})
    input_dfs = make_df(spark, rows), make_df(spark, rows[::-1]).repartition(5)
    plan, repartitioned_plan = (
        sorted(plan_mix(docs, weights, fan_in=8).collect()) for docs in input_dfs
    )
    assert plan == repartitioned_plan and len(plan) == len(rows)
    assert_near_targets(plan)
    for size in (1, 200):
        copies = [row.copies for row in plan if (row.source, row.size) == ("a", size)]
        sampling_rate = next(
            row.target / row.source_size for row in plan if row.source == "a"
        )
        assert sum(copies) / len(copies) == pytest.approx(sampling_rate, abs=0.1)


def test_edge_case_rows_are_planned_and_replicated_with_all_columns(spark):
    rows = edge_case_documents() + [(9, "c", "the same row")] * 5000
    docs = with_conflicting_columns(make_df(spark, rows))
    weights = named_weights({"a": 3}, default=1)
    plan = plan_mix(docs, weights).collect()
    assert Counter(row[:3] for row in plan) == Counter(
        (doc_id, source, len(words(text))) for doc_id, source, text in rows
    )
    assert_near_targets(plan)
    mixed = mix_documents(docs, weights)
    assert mixed.columns == docs.columns
    expected_copies = Counter(row[:2] for row in plan for _ in range(row.copies))
    assert (
        Counter(map(tuple, mixed.select("doc_id", "source").collect()))
        == expected_copies
    )


def test_empty_input_returns_no_rows(spark):
    assert mix_documents(make_df(spark, []), cyclic_weights([1])).count() == 0


def test_source_mix_preserves_dataset_size(spark, small):
    plan = source_mix(spark, small.folder).collect()
    assert_near_targets(plan)
    assert sum({row.source: row.target for row in plan}.values()) == pytest.approx(
        sum(row.size for row in plan)
    )
    assert all(row.taken == row.copies * row.size <= 3 * row.size for row in plan)

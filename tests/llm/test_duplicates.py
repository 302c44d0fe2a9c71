"""Tests for near-duplicate clustering and fingerprints against a brute-force, all-pairs reference."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hailway.llm import banding
from hailway.llm.components import connected_components
from hailway.llm.fingerprints import (
    MinHash,
    fingerprint,
    estimate_jaccard,
    matching_documents,
)
from hailway.llm.near_dedup import DartMinHash, drop_near_duplicates, near_duplicates
from hailway.llm.queries import near_duplicate_classes, read_table
from tests.llm import corpus
from tests.llm.corpus import (
    brute_force_clusters,
    near_duplicate_documents,
    make_df,
    edge_case_documents,
    random_text,
    shingles,
    with_conflicting_columns,
)


def shingle_set(text):
    return Counter(set(shingles(text)))


@pytest.mark.parametrize(
    ("sketch", "bag"), [(DartMinHash(), shingles), (MinHash(), shingle_set)]
)
def test_clusters_match_brute_force_with_two_documents_per_tile(spark, sketch, bag):
    docs = near_duplicate_documents()
    expected = brute_force_clusters(docs, bag)
    sizes = Counter(expected.values())
    actual = banding.assign_duplicate_clusters(
        make_df(spark, docs), sketch, 0.8, tile_bytes=8192
    ).collect()
    assert {row.doc_id: row[-2:] for row in actual} == {
        doc_id: (label, sizes[label]) for doc_id, label in expected.items()
    }
    assert max(sizes.values()) > 10


def test_verification_cost_is_linear_for_star_shaped_cluster(spark, monkeypatch):
    rng = random.Random(0)
    original = random_text(0, 300)
    texts = [
        original,
        *(
            corpus.with_words_replaced(original, rng.sample(range(300), 6))
            for _ in range(400)
        ),
    ]
    verify = banding._verified_links
    candidate_counts = []
    monkeypatch.setattr(
        banding,
        "_verified_links",
        lambda *args: candidate_counts.append(args[-1].count()) or verify(*args),
    )
    docs_df = make_df(spark, [(doc_id, "a", text) for doc_id, text in enumerate(texts)])
    clusters_df = banding.assign_duplicate_clusters(
        docs_df, DartMinHash(), 0.8, tile_bytes=10 * 4096
    )
    assert clusters_df.select("class_id", "class_size").distinct().collect() == [
        (0, 401)
    ]
    assert candidate_counts[0] < 15 * len(texts) and candidate_counts[1] == 0


def test_dataset_clusters_match_brute_force(spark, small):
    docs = (
        read_table(spark, small.folder, "documents")
        .select("doc_id", "source", "text")
        .collect()
    )
    actual = near_duplicate_classes(spark, small.folder).collect()
    assert {row.doc_id: row.class_id for row in actual} == brute_force_clusters(
        docs, shingles
    )
    assert {row.doc_id for row in actual if row.kept} == {
        row.class_id for row in actual
    }


@pytest.mark.parametrize("classify", [near_duplicates, matching_documents])
def test_handles_edge_case_rows_and_conflicting_columns(spark, classify):
    edge_cases = edge_case_documents()
    docs = edge_cases + [
        (30, "a", edge_cases[3][2]),
        (31, "a", corpus.with_words_replaced(edge_cases[-1][2], range(0, 60_000, 100))),
    ]
    result_df = classify(with_conflicting_columns(make_df(spark, docs), "class_id"))
    assert result_df.columns == [
        "doc_id",
        "source",
        "text",
        *corpus.CONFLICTING_COLUMNS,
        "class_id",
        "class_size",
    ]
    clusters = {
        1: (1, 3),
        2: (1, 3),
        3: (1, 3),
        None: (30, 2),
        30: (30, 2),
        5: (5, 2),
        8: (8, 2),
        31: (8, 2),
    }
    expected = Counter(
        (doc_id, *clusters.get(doc_id, (doc_id, 1))) for doc_id, _, _ in docs
    )
    assert (
        Counter(
            map(tuple, result_df.select("doc_id", "class_id", "class_size").collect())
        )
        == expected
    )


def test_deduplication_keeps_one_row_per_cluster(spark):
    docs_df = with_conflicting_columns(
        make_df(spark, edge_case_documents()), "class_id"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [1, None, 5, 6, 6, 7, 8]
    )


@pytest.mark.parametrize("operator", [drop_near_duplicates, matching_documents])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(make_df(spark, [])).count() == 0


def test_connected_components_handles_long_chain_and_star(spark):
    chain = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((100, leaf) for leaf in range(101, 160)),
        (200, 201),
    ]
    edges_df = spark.createDataFrame(
        [(bytes([src]), bytes([dst])) for src, dst in edges],
        "node binary, other binary",
    )
    sizes_df = (
        connected_components(edges_df, links_per_task=5).groupBy("component").count()
    )
    assert sorted(row["count"] for row in sizes_df.collect()) == [2, 60, 60]


def test_fingerprints_estimate_jaccard_similarity(spark):
    text = random_text(0, 2000)
    pairs = [
        (text, corpus.with_words_replaced(text, range(0, 2000, step)))
        for step in (3, 10, 30, 100, 3000)
    ]
    pairs += [
        (None, ""),
        ("", "word"),
        ("Two  words", "two\nwords"),
        *((body, body) for _, _, body in edge_case_documents()),
    ]
    left = fingerprint(F.col("one"))
    right = fingerprint(F.col("other"))
    result_df = spark.createDataFrame(pairs, "one string, other string").select(
        estimate_jaccard(left, right), F.length(left)
    )
    for texts, (estimate, fingerprint_length) in zip(pairs, result_df.collect()):
        expected = corpus.jaccard_similarity(*map(shingle_set, texts))
        assert fingerprint_length == 1000 and estimate == pytest.approx(
            expected, abs=0.12 if 0 < expected < 1 else 0
        )

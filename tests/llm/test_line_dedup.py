"""Tests for edit distance and line deduplication against brute-force pairwise comparison."""

import random

import duckdb
import pytest
from pyspark.sql import functions as F

from hailway.llm.edit_distance import edit_distance
from hailway.llm.line_dedup import dedup_lines
from hailway.llm.segment_index import find_candidate_groups
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_df,
    edge_case_documents,
    random_text,
    with_conflicting_columns,
    words,
)


def apply_random_edits(rng, text, num_edits, alphabet):
    for _ in range(num_edits):
        pos = rng.randrange(len(text) + 1)
        text = (
            text[:pos]
            + rng.choice(["", rng.choice(alphabet)])
            + text[pos + rng.randrange(2) :]
        )
    return text


@pytest.mark.parametrize("limit", [0, 2, 4])
def test_bit_parallel_distance_matches_levenshtein(spark, limit):
    rng = random.Random(limit)
    alphabet = "ab é😀\ufeff"
    texts = [
        "".join(rng.choices(alphabet, k=rng.choice([0, 1, 3, 16, 33, 70])))
        for _ in range(3000)
    ]
    edited_texts = [
        apply_random_edits(rng, text, rng.randrange(9), alphabet) for text in texts
    ]
    pairs = spark.createDataFrame(list(zip(texts, edited_texts)), "a string, b string")
    rows = pairs.select(
        edit_distance(F.col("a"), F.col("b"), limit), F.levenshtein("a", "b")
    ).collect()
    assert [actual for actual, _ in rows] == [
        expected if expected <= limit else None for _, expected in rows
    ]


@pytest.mark.parametrize(("max_edits", "tile_lines"), [(1, 256), (3, 5)])
def test_removes_exactly_the_near_duplicates_of_earlier_lines(
    spark, as_if_large, max_edits, tile_lines
):
    rng = random.Random(max_edits)
    base_lines = [
        "",
        " ",
        *(
            "".join(rng.choices("abc ", k=length))
            for length in (3, 8, 9, 12, 30, 31, 90)
        ),
    ]
    docs = [
        [
            apply_random_edits(rng, rng.choice(base_lines), rng.randrange(7), "abc ")
            for _ in range(8)
        ]
        for _ in range(50)
    ]
    lines = [line for doc in docs for line in doc]
    duplicates_sql = """SELECT DISTINCT b.n FROM lines a JOIN lines b ON a.n < b.n AND trim(a.line) <> '' AND trim(b.line) <> ''
        WHERE a.line = b.line OR least(length(a.line), length(b.line)) >= 8 AND levenshtein(a.line, b.line) <= $2"""
    lines_cte = "WITH lines AS (SELECT unnest($1) AS line, unnest(range(len($1))) AS n)"
    duplicate_ids = {
        line_id
        for (line_id,) in duckdb.execute(
            f"{lines_cte} {duplicates_sql}", [lines, max_edits]
        ).fetchall()
    }
    df = make_df(
        spark, [(doc_id, "a", "\n".join(doc)) for doc_id, doc in enumerate(docs)]
    )
    actual = {
        row.doc_id: (row.text, row.removed_lines)
        for row in dedup_lines(df, max_edits, 8, tile_lines).collect()
    }
    expected_docs = [
        [line for pos, line in enumerate(doc) if 8 * doc_id + pos not in duplicate_ids]
        for doc_id, doc in enumerate(docs)
    ]
    assert actual == {
        doc_id: ("\n".join(doc), 8 - len(doc))
        for doc_id, doc in enumerate(expected_docs)
    }


def templated_lines(count):
    """Generate templated lines that differ in one or two fields; every tenth is a randomly edited earlier line."""
    rng, lines = random.Random(0), []
    templates = [
        "Your order is on its way 😀, its code is {}{}",
        "Ticket {} was closed by our désk, see {} for more",
    ]
    for i in range(count):
        fields = [
            "".join(rng.choices("abcdefghijklmnoé", k=rng.choice([6, 6, 6, 7])))
            for _ in range(2)
        ]
        new_line = rng.choice(templates).format(*fields)
        lines.append(
            apply_random_edits(rng, rng.choice(lines), rng.randrange(1, 4), "xyé")
            if i % 10 == 9
            else new_line
        )
    return lines


def test_splitting_skewed_segment_misses_no_near_duplicates(spark):
    df = make_df(
        spark, [(doc_id, "a", line) for doc_id, line in enumerate(templated_lines(800))]
    )
    is_near_duplicate = (F.col("a.doc_id") > F.col("b.doc_id")) & (
        F.levenshtein("a.text", "b.text", 2) >= 0
    )
    duplicate_ids = {
        row.doc_id
        for row in df.alias("a")
        .join(df.alias("b"), is_near_duplicate, "left_semi")
        .collect()
    }
    assert len(duplicate_ids) > 50
    assert {
        row.doc_id
        for row in dedup_lines(df, tile_lines=40).collect()
        if row.removed_lines
    } == duplicate_ids


def test_candidate_group_size_is_bounded_for_templated_lines(spark):
    lines = spark.createDataFrame(
        enumerate(dict.fromkeys(templated_lines(3000))), "first long, line string"
    )
    groups = find_candidate_groups(
        lines.withColumn("line_hash", F.xxhash64("line")), max_edits=2, crowd=200
    )
    assert groups.groupBy("key").count().agg(F.max("count")).first()[0] <= 200


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    edge_cases = edge_case_documents()
    longest_text = edge_cases[-1][2]
    null_id_text = edge_cases[3][2]
    extra_rows = [
        (20, "a", f"é{longest_text[1:-1]}😀\n\nown line"),
        (21, "a", null_id_text),
        (22, "a", random_text(2, 70)),
    ]
    result = dedup_lines(
        with_conflicting_columns(
            make_df(spark, edge_cases + extra_rows), "removed_lines"
        )
    )
    assert result.columns == [
        "doc_id",
        "source",
        "text",
        *CONFLICTING_COLUMNS,
        "removed_lines",
    ]
    changed_texts = {20: "\nown line", 22: "", None: ""}
    expected = [
        (doc_id, source, changed_texts.get(doc_id, text), int(doc_id in changed_texts))
        for doc_id, source, text in edge_cases + extra_rows
    ]
    assert sorted(
        ((*row[:3], row.removed_lines) for row in result.collect()), key=str
    ) == sorted(expected, key=str)


def test_empty_input_returns_no_rows_and_plan_has_no_python_udfs(spark, capsys):
    result = dedup_lines(make_df(spark, []))
    result.explain()
    assert result.count() == 0
    assert not [
        word
        for word in words(capsys.readouterr().out)
        if "Python" in word or "InArrow" in word
    ]

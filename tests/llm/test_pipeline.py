"""End-to-end tests for the corpus pipeline, running each stage on the previous stage's output."""

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from hailway.llm.frames import store
from tests.llm.corpus import (
    make_df,
    edge_case_documents,
    random_text,
    with_conflicting_columns,
    with_words_replaced,
)


def test_every_stage_takes_effect_and_preserves_clean_documents(spark, as_if_large):
    footer = "All rights reserved by the made-up publisher."
    clean_rows = [
        (100 + n, "abc"[n % 3], f"{random_text(100 + n, 200)}\n{footer}")
        for n in range(30)
    ]
    bad_rows = [
        (200, "a", random_text(200, 200).replace(" ", " | ")),
        (201, "b", clean_rows[0][2]),
        (202, "c", with_words_replaced(random_text(101, 200), [50, 150])),
    ]
    docs = make_df(spark, edge_case_documents() + clean_rows + bad_rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs = with_conflicting_columns(docs, "kept", "removed_lines", "original")
    results = {}
    expected_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == expected_dtypes
        docs = store(stage(spark, docs, "unused"))
        results[name] = docs.collect()
    ids_by_stage = {
        name: Counter(row.doc_id for row in rows) for name, rows in results.items()
    }

    retained_ids = Counter([None, 5, 6, 6, 8, *range(100, 130)])
    assert ids_by_stage["quality_rules"] == retained_ids + Counter([5, 201, 202])
    assert ids_by_stage["line_dedup"] == retained_ids + Counter([5, 202])
    assert [row.doc_id for row in results["line_dedup"] if footer in row.text] == [100]
    assert all(row.n_chars == len(row.text) for row in results["line_dedup"])
    assert ids_by_stage["near_dedup"] == retained_ids
    assert (
        set(ids_by_stage["source_mixing"]) <= set(retained_ids)
        and max(ids_by_stage["source_mixing"].values()) > 1
    )
    assert (
        Counter(piece.doc_id for piece in results["packing"] if piece.start == 0)
        == ids_by_stage["source_mixing"]
    )


def test_empty_input_returns_no_pieces(spark, tmp_path):
    make_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0

"""Tests for quality rule metrics, filtering results and evaluation order."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from hailway.llm import quality
from hailway.llm.queries import quality_verdicts, read_table
from hailway.llm.quality import (
    Profile,
    Rule,
    evaluate_quality,
    filter_by_quality,
    order_rules,
)
from tests.llm.corpus import (
    make_df,
    edge_case_documents,
    random_text,
    with_conflicting_columns,
    words,
)


def reference_metrics(text):
    doc_words = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(doc_words, doc_words[1:], doc_words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(doc_words),
        "word_chars": sum(map(len, doc_words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_capitals": sum(map(str.isupper, text or "")),
        "n_letterless_words": sum(
            not any(map(str.isalpha, word)) for word in doc_words
        ),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(0)
    fragments = [
        "a",
        "a ",
        "b ",
        "É ",
        "#",
        "| ",
        "1 ",
        "\n",
        "\r\n",
        "\x0b",
        "\u00a0",
        "😀",
    ]
    rows = edge_case_documents() + [
        (n, "a", "".join(rng.choices(fragments, k=rng.randrange(40))))
        for n in range(300)
    ]
    results = evaluate_quality(
        make_df(spark, rows), rules=[quality.TOO_SHORT], report=list(quality.MEASURES)
    ).collect()
    assert len(results) == len(rows)
    for row in results:
        assert {name: row[name] for name in quality.MEASURES} == reference_metrics(
            row.text
        )
        assert row.kept == (row.n_words >= 50)


def test_each_rule_rejects_its_violation_and_preserves_other_columns(spark):
    clean_text = random_text(0, 100)
    text_by_rule = {
        None: clean_text,
        "too_short": random_text(0, 49),
        "repetitive": f"{clean_text} {clean_text}",
        "symbols": clean_text.replace(" ", "$$$ "),
        "shouting": clean_text.upper(),
        "few_letters": clean_text + "".join(f" {number}" for number in range(100, 200)),
        "repeated_lines": clean_text + "\nmenu" * 10,
        "odd_word_length": clean_text.replace(" ", "x" * 20 + " "),
    }
    docs = with_conflicting_columns(
        make_df(spark, [(1, *case) for case in text_by_rule.items()]),
        "kept",
        "rejected_by",
        "original",
    )
    assert {
        row.source: row.rejected_by for row in evaluate_quality(docs).collect()
    } == {name: name for name in text_by_rule}
    assert filter_by_quality(docs).collect() == docs.filter("source IS NULL").collect()


def test_rules_are_ordered_by_marginal_rejections_per_second():
    seconds_by_rule = {"slow": 10, "cheap": 1, "shadowed": 1.5, "other": 2, "idle": 50}
    failure_counts = {
        frozenset({"slow", "cheap", "shadowed"}): 30,
        frozenset({"slow"}): 40,
        frozenset({"other"}): 20,
    }
    ordered_rules = order_rules(
        [Rule(name, None) for name in seconds_by_rule],
        Profile(seconds_by_rule, failure_counts),
    )
    assert [rule.name for rule in ordered_rules] == [
        "cheap",
        "other",
        "slow",
        "shadowed",
        "idle",
    ]


def test_rule_evaluation_short_circuits_on_rejection(spark, monkeypatch):
    asserting_rule = Rule(
        "fragile",
        lambda get_metric: F.assert_true(get_metric("n_words") >= 50).isNotNull(),
    )
    profile = Profile({"fragile": 1, "too_short": 1}, {frozenset({"too_short"}): 5})
    monkeypatch.setattr(quality, "profile_rules", lambda *_: profile)
    assert (
        filter_by_quality(
            make_df(spark, edge_case_documents()), [asserting_rule, quality.TOO_SHORT]
        ).count()
        == 6
    )


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(make_df(spark, [])).count() == 0


def test_quality_verdicts_match_labels(spark, medium):
    labelled = quality_verdicts(spark, medium.folder).join(
        read_table(spark, medium.folder, "labels"), "doc_id"
    )
    rows = labelled.collect()
    assert not any(row.kept for row in rows if row.base_failed)
    matches = [row.kept == bool(row.quality) for row in rows if not row.base_failed]
    assert sum(matches) > 0.99 * len(matches) > 100

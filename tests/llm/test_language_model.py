"""Tests for the trigram model against a dictionary-based reference implementation and on held-out text."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from hailway.llm.ngrams.model import TrigramModel
from hailway.llm.ngrams.trie import estimate_discounts
from hailway.llm.queries import language_model_scores
from tests.llm.corpus import (
    make_df,
    edge_case_documents,
    random_text,
    with_conflicting_columns,
    words,
)

END_TOKEN = None


def tokens(text):
    return [
        *words(re.sub("[A-Z]", lambda match: match[0].lower(), text or "")),
        END_TOKEN,
    ]


def trigrams(text):
    padded = [END_TOKEN, END_TOKEN, *tokens(text)]
    return list(zip(padded, padded[1:], padded[2:]))


def build_unigram_model(texts):
    counts = Counter(token for text in texts for token in tokens(text))
    total = counts.total() + 0.5 * (len(counts) + 1)
    return counts, lambda ngram: (counts[ngram[-1]] + 0.5) / total


def build_interpolated_model(counts, lower_order_model):
    discounts = estimate_discounts(np.array(list(counts.values())))
    totals = Counter()
    backoff_mass = defaultdict(float)
    for ngram, count in counts.items():
        totals[ngram[:-1]] += count
        backoff_mass[ngram[:-1]] += discounts[min(count, 3) - 1]

    def probability(ngram):
        discounted_count = (
            counts[ngram] - discounts[min(counts[ngram], 3) - 1]
            if ngram in counts
            else 0
        )
        backoff_prob = lower_order_model(ngram[1:])
        return (
            (discounted_count + backoff_mass[ngram[:-1]] * backoff_prob)
            / totals[ngram[:-1]]
            if ngram[:-1] in totals
            else backoff_prob
        )

    return probability


def test_saved_model_matches_kneser_ney_within_quantization_error(spark, tmp_path):
    train_texts = [
        random_text(seed % 150, 40, vocabulary=30) for seed in range(200)
    ] + ["", "One Word"]
    eval_texts = [random_text(seed, 40, vocabulary=33) for seed in range(140, 160)] + [
        None,
        "one word",
        "never seen",
    ]
    counts = Counter(ngram for text in train_texts for ngram in trigrams(text))
    probability = build_interpolated_model(
        counts,
        build_interpolated_model(
            Counter(ngram[1:] for ngram in counts), build_unigram_model(train_texts)[1]
        ),
    )
    TrigramModel.train(
        make_df(spark, [(0, "a", text) for text in train_texts]), save_to=str(tmp_path)
    )
    model = TrigramModel.load(spark, str(tmp_path))
    rows = model.score(
        make_df(spark, [(doc_id, "a", text) for doc_id, text in enumerate(eval_texts)])
    ).collect()
    assert len(rows) == len(eval_texts)
    for row in rows:
        expected = sum(
            math.log10(probability(ngram)) for ngram in trigrams(eval_texts[row.doc_id])
        )
        assert row.score == pytest.approx(expected, abs=0.02 * math.sqrt(row.n_tokens))


def assert_kneser_ney(spark, model, train_texts, eval_texts):
    counts = Counter(ngram for text in train_texts for ngram in trigrams(text))
    probability = build_interpolated_model(
        counts,
        build_interpolated_model(
            Counter(ngram[1:] for ngram in counts), build_unigram_model(train_texts)[1]
        ),
    )
    rows = model.score(
        make_df(spark, [(doc_id, "a", text) for doc_id, text in enumerate(eval_texts)])
    ).collect()
    assert len(rows) == len(eval_texts)
    for row in rows:
        expected = sum(
            math.log10(probability(ngram)) for ngram in trigrams(eval_texts[row.doc_id])
        )
        assert row.score == pytest.approx(expected, abs=0.02 * math.sqrt(row.n_tokens))


@pytest.mark.parametrize("shard_tokens", [12, 260])
def test_words_split_across_shards_back_off_to_global_counts(
    spark, tmp_path, shard_tokens
):
    train_texts = (
        [random_text(seed % 150, 40, vocabulary=30) for seed in range(200)]
        + ["", "One Word"]
        + ["fixed pair"] * 90
    )
    eval_texts = [random_text(seed, 40, vocabulary=33) for seed in range(140, 160)] + [
        None,
        "one fixed word",
        "word fixed pair",
    ]
    docs_df = make_df(spark, [(0, "a", text) for text in train_texts])
    model = TrigramModel.train(
        docs_df, shard_tokens=shard_tokens, save_to=str(tmp_path)
    )
    assert model.shards.count() > 10
    assert_kneser_ney(spark, model, train_texts, eval_texts)


@pytest.mark.parametrize("own_ids", [0, 8])
def test_rare_and_unknown_words_have_distinct_contexts(spark, own_ids):
    train_texts = [
        f"{random_text(seed % 70, 20, vocabulary=6)} {random_text(seed % 90, 9, vocabulary=900)}"
        for seed in range(200)
    ]
    eval_texts = (
        train_texts[:10]
        + [random_text(seed, 30, vocabulary=2000) for seed in range(10)]
        + [random_text(99, 30, 8), None]
    )
    model = TrigramModel.train(
        make_df(spark, [(0, "a", text) for text in train_texts]),
        own_ids,
        shard_tokens=300,
    )
    assert_kneser_ney(spark, model, train_texts, eval_texts)


def test_probabilities_sum_to_one_with_split_contexts_and_rare_words(
    spark, as_if_large
):
    """Texts of up to two words, known or unknown, account for nearly all of the model's probability mass."""
    vocabulary = [f"w{i}" for i in range(12)]
    train_texts = [
        f"w0 {word}"
        for rank, word in enumerate(vocabulary)
        for _ in range(200 + 10 * rank)
    ]
    train_texts += [f"{word} w0" for word in vocabulary] * 100
    model = TrigramModel.train(
        make_df(spark, [(0, "a", text) for text in train_texts]), 6, shard_tokens=500
    )
    candidate_words = ["", "unknown", *vocabulary]
    texts = {
        f"{first} {second}".strip()
        for first in candidate_words
        for second in candidate_words
    }
    total = sum(
        10**row.score
        for row in model.score(
            make_df(spark, [(0, "a", text) for text in texts])
        ).collect()
    )
    assert model.shards.count() > 10 and total == pytest.approx(1, abs=0.03)


def test_counts_are_exact_for_edge_case_rows_and_words_without_ids(spark):
    rows = edge_case_documents()
    counts, probability = build_unigram_model([text for _, _, text in rows[2:]])
    model = TrigramModel.train(
        with_conflicting_columns(make_df(spark, rows[2:])),
        own_ids=100,
        shard_tokens=20_000,
    )
    rows += [(9, "a", "GRÖßE größe unseen " + random_text(2, 5).upper())]
    expected = [
        (
            str(doc_id),
            len(doc_tokens),
            sum(t in counts for t in doc_tokens),
            sum(math.log10(probability([t])) for t in doc_tokens),
        )
        for doc_id, doc_tokens in ((doc_id, tokens(text)) for doc_id, _, text in rows)
    ]
    scored = model.score(
        with_conflicting_columns(make_df(spark, rows), "score")
    ).collect()
    assert model.train_tokens == counts.total()
    assert sorted((str(row.doc_id), *row[1:4]) for row in scored) == [
        pytest.approx(row) for row in sorted(expected)
    ]
    assert all(-math.inf < row.score < 0 for row in scored)


def test_handles_empty_input(spark):
    model = TrigramModel.train(make_df(spark, []))
    assert model.score(make_df(spark, [])).count() == 0
    assert model.score(make_df(spark, [(1, "a", "any text")])).collect() == [
        (1, 3, 0, 0.0, 0.0)
    ]


def test_outperforms_unigram_baseline_on_held_out_text(spark, medium):
    held_out = language_model_scores(spark, medium.folder).filter("held_out").collect()
    assert 150 < len(held_out) < 250
    assert sum(row.score > row.base_score for row in held_out) > 0.9 * len(held_out)

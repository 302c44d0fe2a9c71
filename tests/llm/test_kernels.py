"""Tests for the NumPy kernels against pure-Python reference implementations."""

from collections import Counter
from fractions import Fraction
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hailway.llm.arrays import (
    count_hashes_per_range,
    mix64,
    shingle_hashes,
    word_hashes,
)
from hailway.llm.components import min_component_labels
from hailway.llm.near_dedup import compute_dart_signatures
from hailway.llm.ngrams import elias_fano, parcels
from hailway.llm.ngrams.elias_fano import EliasFano
from hailway.llm.ngrams.keys import WILDCARD_ID, LONG_ID_MARKER, distinct, trigram_keys
from hailway.llm.ngrams.trie import LOG_UNIT, Trie, to_log_units
from hailway.llm.packing import RoundRobin
from hailway.llm.tokens import Encoder, vocabulary_file
from tests.llm.corpus import shingles, words

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\r\n",
    "\x0b",
    "\x1c",
    "\x00",
    "\u00a0",
    "\u2003",
    "\u3000",
    "\x85",
    "a",
    "Word",
]
FRAGMENTS += [
    "'s",
    "'",
    ".",
    ",",
    "...",
    "7",
    "é",
    "終",
    "😀",
    "abcdefgh",
    "<|endoftext|>",
    "“",
    "»",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
    min_size=1,
    max_size=6,
)
IDS = st.sampled_from([0, 1, WILDCARD_ID, LONG_ID_MARKER, -1]) | st.integers(
    -(2**63), 2**63 - 1
)

hypothesis_settings = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)


@hypothesis_settings
@given(TEXTS)
def test_word_hashes_match_iff_words_are_equal(texts):
    hashes, word_counts = word_hashes(pa.array(["left out", *texts]).slice(1))
    assert word_counts.tolist() == [len(words(text)) for text in texts]
    pairs = set(zip(hashes.tolist(), [word for text in texts for word in words(text)]))
    assert len(pairs) == len(dict(pairs)) == len({word for _, word in pairs})


@hypothesis_settings
@given(TEXTS)
def test_shingles_are_counted_per_document(texts):
    doc_indices, _, counts = count_hashes_per_range(*shingle_hashes(pa.array(texts), 2))
    for doc_index, text in enumerate(texts):
        assert sorted(counts[doc_indices == doc_index]) == sorted(
            shingles(text, 2).values()
        )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_word_encoding_matches_full_text_tokenization(name):
    tokenizer_json = Path(vocabulary_file(name)).read_text(encoding="utf-8")
    encoder = Encoder(tokenizer_json)
    reference = Tokenizer.from_str(tokenizer_json)

    @hypothesis_settings
    @given(TEXTS)
    def assert_matches_reference(texts):
        offsets, ids = encoder.encode(pa.array(texts))
        for text, start, end in zip(texts, offsets, offsets[1:]):
            assert (
                ids[start:end].tolist()
                == reference.encode(text, add_special_tokens=False).ids
            )

    assert_matches_reference()


@hypothesis_settings
@given(
    st.lists(st.tuples(st.integers(0, 400), st.integers(1, 9)), min_size=1, max_size=6)
)
def test_closed_form_schedule_matches_deficit_round_robin(queues):
    tokens, weights = zip(*sorted(queues, key=lambda queue: Fraction(*queue)))
    schedule = RoundRobin(tokens, weights, window=16, packet=1)
    deficits = [Fraction(0)] * len(tokens)
    sent = [0] * len(tokens)
    for round_number in range(1, schedule.rounds + 1):
        capacity = min(16, sum(tokens) - sum(sent))
        for queue, weight in enumerate(weights):
            deficits[queue] += Fraction(capacity * weight, sum(weights[queue:]))
            to_send = min(int(deficits[queue]), tokens[queue] - sent[queue])
            deficits[queue], sent[queue], capacity = (
                deficits[queue] - to_send,
                sent[queue] + to_send,
                capacity - to_send,
            )
        assert (
            capacity == 0
            and schedule.sent(np.array([round_number]))[0].tolist() == sent
        )
    assert tuple(sent) == tokens


@pytest.mark.parametrize(
    ("n_elements", "scale"), [(3, 1.0), (40, 1e-3), (40, 1e6), (20_000, 1.0)]
)
def test_dart_signatures_estimate_weighted_jaccard_similarity(n_elements, scale):
    weights = np.random.default_rng(0).exponential(scale, (2, n_elements))
    elements = np.tile(mix64(np.arange(n_elements)), 2)
    left, right = compute_dart_signatures(
        np.repeat([0, 1], n_elements), elements, weights.ravel(), 4000
    )
    assert np.mean(left == right) == pytest.approx(
        weights.min(axis=0).sum() / weights.max(axis=0).sum(), abs=0.03
    )


def test_shuffled_chain_forms_one_component():
    nodes = np.random.default_rng(0).permutation(np.arange(1, 5000))
    assert min_component_labels(5001, nodes[:-1], nodes[1:]).tolist() == [
        0,
        *[1] * 4999,
        5000,
    ]


@hypothesis_settings
@given(st.lists(st.integers(0, 300) | st.integers(0, 2**45), min_size=1, max_size=300))
def test_elias_fano_indexing_and_search_match_sorted_array(numbers):
    values = np.sort(numbers)
    sequence = EliasFano.of(values)
    assert sequence[np.arange(len(values))].tolist() == values.tolist()
    targets = np.concatenate([values, values + 1, values // 2, [0, 2**50]])
    positions, is_match = sequence.successor(targets)
    assert positions.tolist() == np.searchsorted(values, targets).tolist()
    assert is_match.tolist() == np.isin(targets, values).tolist()


@pytest.mark.parametrize("largest", [3000, 10**6, 2**50])
def test_elias_fano_decodes_range_for_dense_lookups_and_seeks_for_sparse_lookups(
    monkeypatch, largest
):
    values = np.sort(np.random.default_rng(0).integers(0, largest, 5000))
    sequence = EliasFano.of(values)
    select = elias_fano._select
    seek_counts = []
    monkeypatch.setattr(
        elias_fano,
        "_select",
        lambda *args: seek_counts.append(len(args[-1])) or select(*args),
    )
    for indices, max_seeks in [
        (np.arange(1003, 4001, 2), 2),
        (np.arange(7, 5000, 100), 100),
    ]:
        targets = np.append(values[indices], values[indices] + 1)
        positions, is_match = sequence.successor(targets)
        assert sequence[indices].tolist() == values[indices].tolist()
        assert positions.tolist() == np.searchsorted(values, targets).tolist()
        assert is_match.tolist() == np.isin(targets, values).tolist()
        assert max(seek_counts) == max_seeks


@hypothesis_settings
@given(
    st.lists(
        st.tuples(
            st.integers(0, 9) | st.integers(0, 2**63 - 1), st.integers(-(2**50), 2**50)
        ),
        min_size=1,
    )
)
def test_packed_pairs_are_summed_by_shard_and_key(pairs):
    keys, values = np.array(sorted(pairs)).T
    packed = parcels.pack(keys % 3, keys, values)
    batches = (
        pa.Table.from_batches([packed, packed])
        .sort_by("shard")
        .to_batches(max_chunksize=3)
    )
    expected = Counter()
    for key, value in pairs:
        expected[key % 3, key] += 2 * value
    actual = {
        (shard, key): total
        for shard, *columns in parcels.totals(batches)
        for key, total in zip(*columns)
    }
    assert actual == dict(expected)


@hypothesis_settings
@given(st.lists(st.tuples(IDS, IDS, IDS), min_size=1))
def test_packed_ngrams_support_arbitrary_ids(ngrams):
    values = np.arange(len(ngrams))
    packed = parcels.pack_ngrams(values % 3, np.array(ngrams), values)
    batches = (
        pa.Table.from_batches([packed, packed])
        .sort_by("shard")
        .to_batches(max_chunksize=3)
    )
    expected = Counter()
    for value, ngram in enumerate(ngrams):
        expected[(value % 3, *ngram)] += 2 * value
    actual = {
        (shard, *key): total
        for shard, *columns in parcels.totals(batches)
        for key, total in zip(*columns)
    }
    assert actual == dict(expected)


def test_trigram_keys_stay_unique_and_sorted_with_millions_of_long_ids():
    ids = np.sort(mix64(np.arange(2**21 + 9))).view(np.int64)
    ngrams = trigram_keys(ids[:-2], ids[1:-1], ids[2:])
    assert np.array_equal(distinct(ngrams[::-1])[0], ngrams)


def test_memory_mapped_trie_is_compact_and_probabilities_sum_to_one(tmp_path):
    ids = np.random.default_rng(0).zipf(1.3, 200_000) % 3000
    unigrams = (np.bincount(ids, minlength=3100) + 0.5) / (len(ids) + 0.5 * 3100)
    trigrams, counts = np.unique(
        trigram_keys(ids[:-2], ids[1:-1], ids[2:]), axis=0, return_counts=True
    )
    path = tmp_path / "shard.arrow"
    Trie.estimate(trigrams, counts, unigrams.take).save(f"file:{path}")
    assert path.stat().st_size < 8 * len(trigrams)
    allocated = pa.total_allocated_bytes()
    trie = Trie.mapped(f"file:{path}")
    assert pa.total_allocated_bytes() <= allocated
    for first, second in [(1, 1), (ids[7], ids[8]), (3050, 2), (1, 3050)]:
        log_probs = trie.log_probabilities(
            trigram_keys(first, second, np.arange(3100)), to_log_units(unigrams)
        )
        assert np.sum(10 ** (log_probs * LOG_UNIT)) == pytest.approx(1, abs=0.03)

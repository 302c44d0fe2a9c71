"""Tests that sequence packing includes every token exactly once and respects the source proportions."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from hailway.llm.packing import assemble_sequences, pack_documents
from hailway.llm.queries import END_ID, VOCABULARY, packed_pieces, read_table
from hailway.llm.tokens import vocabulary_file
from tests.llm.corpus import (
    make_df,
    edge_case_documents,
    random_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(vocabulary_file(VOCABULARY))
    return lambda text: np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, END_ID], "<u4"
    )


def pack(docs, **options):
    return pack_documents(docs, vocabulary_file(VOCABULARY), END_ID, **options)


def contiguous_sequence_lengths(pieces):
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    return [lengths[sequence_id] for sequence_id in range(len(lengths))]


@pytest.mark.parametrize("max_queues", [2, 256])
def test_packs_each_token_of_edge_case_rows_exactly_once(spark, ids_of, max_queues):
    rows = edge_case_documents()
    pieces_df = pack(
        with_conflicting_columns(make_df(spark, rows), "ids", "start"),
        max_queues=max_queues,
    )
    pieces = pieces_df.collect()
    packed_tokens = Counter(
        (piece.doc_id, piece.doc_tokens, piece.start + pos, token)
        for piece in pieces
        for pos, token in enumerate(np.frombuffer(piece.ids, "<u4").tolist())
    )
    tokenized_docs = [(doc_id, ids_of(text).tolist()) for doc_id, _, text in rows]
    assert packed_tokens == Counter(
        (doc_id, len(ids), pos, token)
        for doc_id, ids in tokenized_docs
        for pos, token in enumerate(ids)
    )
    lengths = contiguous_sequence_lengths(pieces)
    assert (
        max(lengths) <= 2048 and sum(2048 - length for length in lengths[:-1]) < 4 * 32
    )

    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(pieces_df, pad_id=7).collect()
    }
    for piece in pieces:
        assert (
            sequences[piece.sequence_id].ids[4 * piece.offset :].startswith(piece.ids)
        )
    for row in sequences.values():
        assert np.frombuffer(row.ids, "<u4")[row.n_tokens :].tolist() == [7] * (
            2048 - row.n_tokens
        )


def test_each_window_matches_source_weights_without_cumulative_drift(spark):
    rows = [(n, "abc"[n // 40], random_text(n, 60)) for n in range(120)]
    weights = {"a": 0.6, "b": 0.39, "c": 0.01}
    pieces = pack(
        make_df(spark, rows, partitions=5), window=100, weights=weights, packet=4
    ).collect()
    windows = defaultdict(Counter)
    for piece in pieces:
        windows[piece.sequence_id][piece.source] += piece.length
    cumulative_tokens = Counter()
    first_exhausted_at = max(
        sequence_id for sequence_id, window in windows.items() if window["a"]
    )
    for sequence_id in range(first_exhausted_at):
        cumulative_tokens += windows[sequence_id]
        for source, weight in weights.items():
            assert abs(windows[sequence_id][source] - 100 * weight) <= 8
            assert (
                abs(cumulative_tokens[source] - 100 * weight * (sequence_id + 1)) <= 8
            )
    assert (
        first_exhausted_at > 50
        and sum(100 - length for length in contiguous_sequence_lengths(pieces)[:-1])
        < 3 * 4
    )


@pytest.mark.parametrize("max_queues", [2, 4])
def test_preserves_weights_with_more_sources_than_queues(spark, max_queues):
    rows = [(n, "abcdefg"[n // 30], random_text(n, 60)) for n in range(210)]
    weights = dict(zip("abcdefg", [30, 22, 18, 12, 9, 6, 3]))
    pieces = pack(
        make_df(spark, rows),
        window=100,
        weights=weights,
        packet=2,
        max_queues=max_queues,
    ).collect()
    windows = defaultdict(Counter)
    for piece in pieces:
        windows[piece.sequence_id][piece.source] += piece.length
    cumulative_tokens, first_exhausted_at = Counter(), max(
        sequence_id for sequence_id, window in windows.items() if window["a"]
    )
    for sequence_id in range(first_exhausted_at):
        cumulative_tokens += windows[sequence_id]
        assert all(
            abs(cumulative_tokens[source] - weight * (sequence_id + 1)) <= 4
            for source, weight in weights.items()
        )
    assert first_exhausted_at > 50 and max(contiguous_sequence_lengths(pieces)) == 100


def test_empty_input_returns_no_rows(spark):
    assert pack(make_df(spark, [])).count() == 0


def test_piece_checksums_match_dataset_token_ids(spark, small, ids_of):
    ids_by_doc = {
        row.doc_id: ids_of(row.text)
        for row in read_table(spark, small.folder, "documents").collect()
    }
    pieces = packed_pieces(spark, small.folder).collect()
    assert sum(contiguous_sequence_lengths(pieces)) == sum(
        map(len, ids_by_doc.values())
    )
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length].tobytes()
        )

"""One shard of the model: smoothed trigram probabilities in an Elias-Fano trie (Pibiri and Venturini, 2017).

The trigram u v w is stored at path (v, u, w), and its back-off bigram at (v, WILDCARD_ID, w). Each path holds a gain:
the ratio of the probability of w in that context to its probability in a context one word shorter. Gains are
multiplicative, so the two paths can be stored in different shards.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa

from hailway.llm.arrays import sizes_to_offsets, find_runs
from hailway.llm.ngrams.elias_fano import EliasFano
from hailway.llm.ngrams.keys import (
    WILDCARD_ID,
    LONG_ID_MARKER,
    is_below,
    bigram_keys,
    distinct,
    unpack_word_ids,
)
from hailway.llm.tasks import created, open_input_file

# Each shard remaps its long ids to consecutive local ids above the short id range.
ID_BITS = 32

# Logarithms are stored as integer multiples of this unit, so that sums don't depend on summation order.
LOG_UNIT = 2.0**-16

# Discount estimation treats all counts at or above this cap as equal.
COUNT_CAP = 5

_CODEBOOK_SIZE = 256
_LOOKUPS_PER_BATCH = 2**16


def to_log_units(probabilities: np.ndarray) -> np.ndarray:
    return np.rint(np.log10(probabilities) / LOG_UNIT).astype(np.int64)


@dataclass(frozen=True)
class Smoothing:
    """Global smoothing parameters that a shard cannot derive from its local counts.

    Holds the corpus-wide discounts and, for the lowest ids, whose bigrams are split across shards, the ``totals`` of
    their continuation counts and their unigram back-off weights (``backoffs``).
    """

    trigram_discounts: np.ndarray
    bigram_discounts: np.ndarray
    totals: np.ndarray
    backoffs: np.ndarray


@dataclass(frozen=True)
class Level:
    """The trie nodes at one depth, sorted by parent and then by id, each with a log value quantised to one byte.

    ``pointers`` holds the start offset of each parent's children. ``ids`` offsets each id by the last encoded value of
    the previous parent, which makes the whole level one increasing sequence.
    """

    pointers: EliasFano
    ids: EliasFano
    codes: np.ndarray
    codebook: np.ndarray

    @classmethod
    def of(cls, paths: np.ndarray, factors: np.ndarray) -> "Level":
        """Build a level from distinct ``paths`` sorted in ascending order."""
        starts, run_lengths = find_runs(paths >> ID_BITS)
        relative_ids = (paths & 2**ID_BITS - 1) + 1
        ids = relative_ids + np.repeat(
            sizes_to_offsets(relative_ids[starts + run_lengths - 1])[:-1], run_lengths
        )
        log_values = to_log_units(factors)
        codes = (
            (log_values - log_values.min())
            * (_CODEBOOK_SIZE - 1)
            // max(np.ptp(log_values), 1)
        ).astype(np.uint8)
        centroids = np.bincount(codes, log_values, _CODEBOOK_SIZE) / np.maximum(
            np.bincount(codes, minlength=_CODEBOOK_SIZE), 1
        )
        return cls(
            EliasFano.of(sizes_to_offsets(run_lengths)),
            EliasFano.of(np.append(0, ids)),
            codes,
            centroids.astype(np.int64),
        )

    def find(self, parents: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Return each parent's child with the given id, or -1 if absent or the parent is -1. Fastest on sorted input."""
        starts, query_run_lengths = find_runs(parents << ID_BITS | ids)
        valid_indices = np.flatnonzero(parents[starts] >= 0)
        parents = parents[starts[valid_indices]]
        ids = ids[starts[valid_indices]]
        parent_starts, parent_run_lengths = find_runs(parents)
        base_ids = np.repeat(
            self.ids[self.pointers[parents[parent_starts]]], parent_run_lengths
        )
        child_ends = np.repeat(
            self.pointers[parents[parent_starts] + 1], parent_run_lengths
        )
        positions, match_mask = self.ids.successor(base_ids + ids + 1)
        nodes = np.full(len(starts), -1)
        nodes[valid_indices] = np.where(
            match_mask & (positions <= child_ends), positions - 1, -1
        )
        return np.repeat(nodes, query_run_lengths)

    def logs(self, nodes: np.ndarray) -> np.ndarray:
        """Return the log value of each node, or 0 for a missing node (-1)."""
        log_values = np.zeros(len(nodes), np.int64)
        found_mask = nodes >= 0
        log_values[found_mask] = self.codebook[self.codes[nodes[found_mask]]]
        return log_values


@dataclass(frozen=True)
class Trie:
    """A trie with back-off weights in ``contexts``, gains in ``successors`` and the shard's sorted ``long_ids``."""

    words: Level
    contexts: Level
    successors: Level
    long_ids: np.ndarray

    @classmethod
    def estimate(
        cls,
        ngrams: np.ndarray,
        counts: np.ndarray,
        unigram_prob_fn: Callable[[np.ndarray], np.ndarray],
        smoothing: Smoothing | None = None,
        replica_mask: np.ndarray | None = None,
    ) -> "Trie":
        """Build a trie from the counts of distinct, sorted keys using interpolated Kneser-Ney smoothing.

        ``unigram_prob_fn`` supplies the lowest-order distribution. Without ``smoothing``, the keys are all trigrams of
        a corpus. With it, they also include split-word bigrams with their continuation counts. ``replica_mask`` marks
        keys owned by another shard, which are used for estimation but not stored.
        """
        long_ids = np.sort(
            pd.unique(ngrams[~is_below(ngrams, LONG_ID_MARKER)].view(np.uint64))
        )
        levels = _build_levels(
            *_smooth_ngrams(
                ngrams,
                counts,
                unigram_prob_fn,
                smoothing,
                replica_mask,
                pd.Index(long_ids),
            )
        )
        return cls(*[Level.of(*level) for level in levels], long_ids)

    def gains(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the log gain of each key. An unseen key gets its context's back-off weight, if there is one."""
        ngrams, inverse_indices, _ = distinct(ngrams)
        chunks = np.array_split(ngrams, len(ngrams) // _LOOKUPS_PER_BATCH + 1)
        return np.concatenate([self._sorted_gains(chunk) for chunk in chunks])[
            inverse_indices
        ]

    @cached_property
    def _long_index(self) -> pd.Index:
        return pd.Index(self.long_ids)

    def _sorted_gains(self, ngrams: np.ndarray) -> np.ndarray:
        first, second, third = (
            _remap_long_ids(ids, self._long_index) for ids in unpack_word_ids(ngrams)
        )
        contexts = self.contexts.find(
            self.words.find(np.zeros_like(second), second), first
        )
        nodes = self.successors.find(contexts, third)
        return np.where(
            nodes >= 0, self.successors.logs(nodes), self.contexts.logs(contexts)
        )

    def log_probabilities(
        self, trigrams: np.ndarray, unigram_log_probs: np.ndarray
    ) -> np.ndarray:
        """Return the log probability of each trigram's last word, given its unigram one. Assumes no word is split."""
        return (
            unigram_log_probs + self.gains(bigram_keys(trigrams)) + self.gains(trigrams)
        )

    def save(self, path: str) -> None:
        """Write an uncompressed Arrow file with one batch per level. The first batch also stores the long ids."""
        empty_ids = self.long_ids[:0]
        batches = list(
            map(
                _to_batch,
                (self.words, self.contexts, self.successors),
                (self.long_ids, empty_ids, empty_ids),
            )
        )
        with created(path) as sink, pa.ipc.new_file(sink, batches[0].schema) as writer:
            for batch in batches:
                writer.write_batch(batch)

    @classmethod
    def mapped(cls, path: str) -> "Trie":
        """Load a trie whose arrays are zero-copy views of the memory-mapped file."""
        with open_input_file(path) as source:
            reader = pa.ipc.open_file(source)
            batches = [
                reader.get_batch(depth) for depth in range(reader.num_record_batches)
            ]
            return cls(
                *map(_from_batch, batches), batches[0]["long_ids"].values.to_numpy()
            )


def estimate_discounts(
    counts: np.ndarray, frequencies: np.ndarray | None = None
) -> np.ndarray:
    """Estimate the discounts for counts of 1, 2 and 3+ from the counts of counts (Chen and Goodman, 1998)."""
    counts_of_counts = np.maximum(
        np.bincount(np.minimum(counts, COUNT_CAP), frequencies, COUNT_CAP + 1)[
            1:COUNT_CAP
        ],
        1,
    )
    count = np.arange(1, 4)
    discounts = (
        count
        - (count + 1)
        * counts_of_counts[0]
        / (counts_of_counts[0] + 2 * counts_of_counts[1])
        * counts_of_counts[1:]
        / counts_of_counts[:-1]
    )
    return np.maximum(discounts, count / 4)


def _smooth_ngrams(
    ngrams: np.ndarray,
    counts: np.ndarray,
    unigram_prob_fn: Callable[[np.ndarray], np.ndarray],
    smoothing: Smoothing | None,
    replica_mask: np.ndarray | None,
    long_ids: pd.Index,
) -> tuple[tuple[np.ndarray, ...], ...]:
    """Return (context, last word, gain, back-off weight) columns for the trigrams and the bigrams this shard owns."""

    def build_paths(
        keys: np.ndarray, rows: np.ndarray | slice
    ) -> tuple[np.ndarray, np.ndarray]:
        first, second, third = (
            _remap_long_ids(ids[rows], long_ids) for ids in unpack_word_ids(keys)
        )
        return second << ID_BITS | first, third

    bigram_mask = unpack_word_ids(ngrams)[0] == WILDCARD_ID
    bigrams, bigram_indices, continuation_counts = distinct(bigram_keys(ngrams))
    continuation_counts[bigram_indices[bigram_mask]] = counts[bigram_mask]
    owned_indices = np.delete(
        np.arange(len(bigrams)),
        [] if replica_mask is None else bigram_indices[replica_mask],
    )
    counts = counts[~bigram_mask]
    bigram_indices = bigram_indices[~bigram_mask]
    smoothing = smoothing or Smoothing(
        estimate_discounts(counts),
        estimate_discounts(continuation_counts),
        np.zeros(0),
        np.zeros(0),
    )

    def smooth_bigrams() -> tuple[np.ndarray, tuple[np.ndarray, ...]]:
        (_, second, third), (contexts, last_ids) = unpack_word_ids(
            bigrams
        ), build_paths(bigrams, slice(None))
        unigram_probs = unigram_prob_fn(third)
        split_mask = is_below(second, len(smoothing.totals))
        discounted_counts, totals, backoffs = _apply_discounts(
            contexts, continuation_counts, smoothing.bigram_discounts
        )
        totals[split_mask], backoffs[split_mask] = (
            smoothing.totals[second[split_mask]],
            smoothing.backoffs[second[split_mask]],
        )
        probabilities = discounted_counts / totals + backoffs * unigram_probs
        # A split word's back-off weight is applied outside the shards, since a shard may hold none of its bigrams.
        external_backoffs = np.where(split_mask, backoffs, 1)
        columns = (
            contexts,
            last_ids,
            probabilities / unigram_probs / external_backoffs,
            backoffs / external_backoffs,
        )
        return probabilities, tuple(column[owned_indices] for column in columns)

    bigram_probs, bigram_columns = smooth_bigrams()
    contexts, last_ids = build_paths(ngrams, ~bigram_mask)
    discounted_counts, totals, backoffs = _apply_discounts(
        contexts, counts, smoothing.trigram_discounts
    )
    return (
        contexts,
        last_ids,
        discounted_counts / totals / bigram_probs[bigram_indices] + backoffs,
        backoffs,
    ), bigram_columns


def _build_levels(
    trigram_columns: tuple[np.ndarray, ...], bigram_columns: tuple[np.ndarray, ...]
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Build the paths and factors of each trie level from the output of ``_smooth_ngrams``."""
    order = np.argsort(np.append(trigram_columns[0], bigram_columns[0]), kind="stable")

    def take_column(index: int, rows: np.ndarray) -> np.ndarray:
        return np.append(trigram_columns[index], bigram_columns[index])[rows]

    starts, run_lengths = find_runs(take_column(0, order))
    contexts = take_column(0, order[starts])
    word_ids = contexts[find_runs(contexts >> ID_BITS)[0]] >> ID_BITS
    paths = np.repeat(np.arange(len(starts)) << ID_BITS, run_lengths) | take_column(
        1, order
    )
    return [
        (word_ids, np.ones(len(word_ids))),
        (contexts, take_column(3, order[starts])),
        (paths, take_column(2, order)),
    ]


def _apply_discounts(
    contexts: np.ndarray, counts: np.ndarray, discounts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each key's discounted count, context total and back-off weight (the discounted share of that total)."""
    starts, run_lengths = find_runs(contexts)
    key_discounts = discounts[np.minimum(counts, 3) - 1]
    totals = np.repeat(np.add.reduceat(counts, starts), run_lengths)
    return (
        counts - key_discounts,
        totals,
        np.repeat(np.add.reduceat(key_discounts, starts), run_lengths) / totals,
    )


def _remap_long_ids(ids: np.ndarray, long_ids: pd.Index) -> np.ndarray:
    """Remap long ids to local ids by their position in ``long_ids``. Unknown ids get a sentinel that matches no node."""
    local_ids = ids.copy()
    long_indices = np.flatnonzero(~is_below(local_ids, LONG_ID_MARKER))
    positions = long_ids.get_indexer(local_ids[long_indices].view(np.uint64))
    local_ids[long_indices] = LONG_ID_MARKER + np.where(
        positions >= 0, positions, len(long_ids)
    )
    return local_ids


def _to_batch(level: Level, long_ids: np.ndarray) -> pa.RecordBatch:
    arrays = {"codes": level.codes, "codebook": level.codebook, "long_ids": long_ids}
    for name, sequence in (("pointers", level.pointers), ("ids", level.ids)):
        arrays |= {
            f"{name}_width": [sequence.width],
            f"{name}_low": sequence.low,
            f"{name}_high": sequence.high,
        }
    return pa.record_batch(
        {
            name: pa.LargeListArray.from_arrays([0, len(values)], values)
            for name, values in arrays.items()
        }
    )


def _from_batch(batch: pa.RecordBatch) -> Level:
    arrays = {name: batch[name].values.to_numpy() for name in batch.schema.names}
    pointers, ids = (
        EliasFano(
            int(arrays[f"{name}_width"][0]),
            arrays[f"{name}_low"],
            arrays[f"{name}_high"],
        )
        for name in ("pointers", "ids")
    )
    return Level(pointers, ids, arrays["codes"], arrays["codebook"])

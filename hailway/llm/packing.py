"""Pack documents into training sequences that each mix the sources in configured proportions.

Each source is a token queue, and each sequence is one round of deficit round-robin (Shreedhar and Varghese, 1995):
in turn, each queue is credited its share of the remaining capacity, sends as many whole packets as its credit
covers, and carries the remainder over as its deficit. The tokens a queue has sent after any number of rounds have a
closed form, so each task can compute the exact deficits at its documents' queue offsets. The distributed result
therefore matches a sequential pass without shuffling any tokens. Large numbers of queues are scheduled
hierarchically, with a separate round-robin for each group.
"""

from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hailway.llm.arrays import from_binary, sizes_to_offsets, to_binary
from hailway.llm.frames import text_or_empty, store
from hailway.llm.tasks import Batches, map_batches, slice_batches
from hailway.llm.tokens import encoder
from hailway.operators.joins import lookup_join

_TEXT_BYTES_PER_BATCH = 8 * 2**20
_ID_BYTES_PER_BATCH = 2 * 2**20


@dataclass(frozen=True)
class RoundRobin:
    """Deficit round-robin over queues with sizes ``tokens`` and ``weights``, listed in order of exhaustion."""

    tokens: tuple[int, ...]
    weights: tuple[float, ...]
    window: int
    packet: int

    @property
    def packets(self) -> list[int]:
        return [-(-n_tokens // self.packet) for n_tokens in self.tokens]

    @property
    def rounds(self) -> int:
        return -(-sum(self.packets) * self.packet // self.window)

    def sent(self, rounds: np.ndarray) -> np.ndarray:
        """Return the cumulative tokens sent by each queue after each round count in ``rounds``.

        Credit accumulates across rounds, so a queue has sent the integer part of its share of the total capacity
        offered to it; the fractional part is its deficit. An exhausted queue's capacity goes to later queues.
        """
        remaining_packets = sum(self.packets)
        remaining_weights = np.cumsum(self.weights[::-1])[::-1]
        capacity = np.minimum(rounds * (self.window // self.packet), remaining_packets)
        sent = np.empty((len(self.tokens), len(rounds)), np.int64)
        for queue, n_packets in enumerate(self.packets):
            remaining_packets -= n_packets
            credit = capacity * float(self.weights[queue]) / remaining_weights[queue]
            sent[queue] = np.minimum(
                np.maximum(credit.astype(np.int64), capacity - remaining_packets),
                n_packets,
            )
            capacity = capacity - sent[queue]
        return np.minimum(sent.T * self.packet, self.tokens)

    def place(
        self, queues: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Split token spans of the queues at round boundaries.

        Returns, for each piece in order: its span index, start and end in the queue, round, and offset in that round.
        """
        span_idx = np.arange(len(queues))
        first_round = np.zeros(len(queues), np.int64)
        # Bisect each piece's range of candidate rounds, dropping halves in which none of its tokens are sent.
        for power in reversed(range(self.rounds.bit_length())):
            midpoints, inverse = np.unique(first_round + 2**power, return_inverse=True)
            splits = np.clip(
                self.sent(midpoints)[inverse, queues[span_idx]], starts, ends
            )
            halves = [
                (span_idx, span_idx),
                (starts, splits),
                (splits, ends),
                (first_round, first_round + 2**power),
            ]
            non_empty = np.column_stack([splits > starts, ends > splits])
            span_idx, starts, ends, first_round = (
                np.column_stack(pair)[non_empty] for pair in halves
            )
        rounds, inverse = np.unique(first_round, return_inverse=True)
        sent_before = self.sent(rounds)
        sent_in_round = self.sent(rounds + 1) - sent_before
        shift = np.cumsum(sent_in_round, axis=1) - sent_in_round - sent_before
        return (
            span_idx,
            starts,
            ends,
            first_round,
            starts + shift[inverse, queues[span_idx]],
        )


@dataclass(frozen=True)
class Schedule:
    """Hierarchical round-robin over groups of queues.

    ``turns`` schedules the groups, ``firsts`` holds each group's first queue index, and ``inner`` holds the nested
    schedule of each group with more than one queue.
    """

    turns: RoundRobin
    firsts: np.ndarray
    inner: Mapping[int, "Schedule"]

    @classmethod
    def of(
        cls,
        tokens: np.ndarray,
        weights: np.ndarray,
        window: int,
        packet: int,
        max_queues: int,
    ) -> "Schedule":
        """Build a schedule for queues in order of exhaustion, with at most ``max_queues`` per round-robin."""
        n_groups = min(len(tokens), max_queues)
        group_starts = np.arange(n_groups) * len(tokens) // max(n_groups, 1)
        # A group gets only part of a window, so inner rounds are single packets to keep any run of them proportional.
        inner = {
            group: cls.of(
                tokens[start:end], weights[start:end], packet, packet, max_queues
            )
            for group, (start, end) in enumerate(
                zip(group_starts, [*group_starts[1:], len(tokens)])
            )
            if end - start > 1
        }
        group_totals = (
            tuple(np.add.reduceat(values, group_starts).tolist())
            for values in (tokens, weights)
        )
        return cls(RoundRobin(*group_totals, window, packet), group_starts, inner)

    def place(
        self, queues: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Split spans like ``RoundRobin.place``, using each inner schedule's unpadded output as its group's queue."""
        groups = np.searchsorted(self.firsts, queues, side="right") - 1
        is_nested = np.isin(groups, list(self.inner))
        parts = [
            (
                np.flatnonzero(~is_nested),
                starts[~is_nested],
                ends[~is_nested],
                starts[~is_nested],
            )
        ]
        for group in np.unique(groups[is_nested]).tolist():
            inner = self.inner[group]
            members = np.flatnonzero(groups == group)
            spans = queues[members] - self.firsts[group], starts[members], ends[members]
            span_idx, *bounds, rounds, offsets = inner.place(*spans)
            rounds, inverse = np.unique(rounds, return_inverse=True)
            parts.append(
                (
                    members[span_idx],
                    *bounds,
                    inner.turns.sent(rounds).sum(axis=1)[inverse] + offsets,
                )
            )
        columns = np.concatenate(parts, axis=1)
        span_idx, starts, ends, positions = columns[
            :, np.argsort(columns[0], kind="stable")
        ]
        part_idx, lo, hi, rounds, offsets = self.turns.place(
            groups[span_idx], positions, positions + ends - starts
        )
        span_idx = span_idx[part_idx]
        starts = lo + (starts - positions)[part_idx]
        sizes = hi - lo
        # Merge a span's packets into one piece where they are contiguous within a round.
        is_start = np.ones(len(span_idx), bool)
        is_start[1:] = (
            (np.diff(span_idx) != 0)
            | (np.diff(rounds) != 0)
            | (np.diff(offsets) != sizes[:-1])
        )
        sizes = np.add.reduceat(sizes, np.flatnonzero(is_start))
        return (
            span_idx[is_start],
            starts[is_start],
            starts[is_start] + sizes,
            rounds[is_start],
            offsets[is_start],
        )


def pack_documents(
    docs: DataFrame,
    vocabulary: str,
    end_id: int,
    window: int = 2048,
    weights: Mapping[str | None, float] | None = None,
    packet: int = 32,
    max_queues: int = 256,
) -> DataFrame:
    """Tokenize documents (doc_id, source, text) and split them into pieces that fill sequences of ``window`` tokens.

    Each document is encoded with the ``vocabulary`` file and terminated with ``end_id``; every token belongs to
    exactly one piece. A piece has doc_id, source, doc_tokens, its ``start`` in the document, its ``length``, its
    ``ids`` as little-endian 32-bit integers, its ``sequence_id`` and its ``offset`` in that sequence. Less than one
    ``packet`` per queue is left for padding.

    Without ``weights``, every sequence matches the source distribution of the corpus. With them, unlisted sources
    default to weight 1, and an exhausted source's share is redistributed to the others. A smaller packet tracks the
    proportions more closely but splits documents more often. Documents are queued in input order.

    Every source has its own queue, weight and deficit. Above ``max_queues`` sources, they are scheduled in nested
    groups with summed weights. A group holds sources that are exhausted consecutively, and their shares are
    redistributed within the group. Each source's name and token count are collected to the driver for planning.

    Null or empty text yields only ``end_id``. A null source or ID is treated as a regular value, and duplicate rows
    are packed separately. Other columns are ignored. Empty input produces empty output.
    """
    if packet < 1 or window % packet or min((weights or {}).values(), default=1) <= 0:
        raise ValueError(
            "the window must be a whole number of packets, and weights must be positive"
        )
    if max_queues < 2:
        raise ValueError("a round-robin needs room for two queues or more")
    definition = Path(vocabulary).read_text(encoding="utf-8")
    id_type = np.promote_types(encoder(definition).id_type, np.min_scalar_type(end_id))
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.col("source").cast("string"),
        text_or_empty("text").alias("text"),
    )
    doc_schema = "doc_id long, source string, doc_tokens long"
    tokenize = partial(_tokenize, definition, end_id, id_type)
    encoded = map_batches(texts, tokenize, f"{doc_schema}, before long, ids binary")
    encoded = store(encoded.withColumn("task", F.spark_partition_id()))

    token_counts = store(
        encoded.groupBy("source", "task").agg(F.sum("doc_tokens").alias("tokens"))
    )
    schedule, queues = _assign_queues(token_counts, weights, window, packet, max_queues)
    queued = lookup_join(
        encoded,
        _compute_queue_offsets(queues),
        {"source": "source", "task": "task"},
        nulls_match=True,
    )
    piece_schema = "start long, length long, sequence_id long, offset long, ids binary"
    split_documents = partial(
        _split_into_pieces, docs.sparkSession.sparkContext.broadcast(schedule), id_type
    )
    return map_batches(queued, split_documents, f"{doc_schema}, {piece_schema}")


def assemble_sequences(pieces: DataFrame, pad_id: int, window: int = 2048) -> DataFrame:
    """Return one row per ``sequence_id``, with ``ids`` padded to ``window`` and the start ``offsets`` of its pieces."""
    sequences = pieces.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
        F.sum("length").alias("n_tokens"),
    )
    padding = F.unhex(
        F.repeat(
            F.lit(pad_id.to_bytes(4, "little").hex()),
            (window - F.col("n_tokens")).cast("int"),
        )
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
        F.concat(ids, padding).alias("ids"),
    )


def _tokenize(
    definition: str, end_id: int, id_type: np.dtype, batches: Batches
) -> Batches:
    """Tokenize each document and add ``before``, the count of preceding tokens from its source in this partition."""
    tokens_per_source = Counter()
    for batch in slice_batches(batches, "text", _TEXT_BYTES_PER_BATCH):
        offsets, ids = encoder(definition).encode(batch["text"])
        sizes, starts = np.diff(offsets) + 1, []
        for source, size in zip(batch["source"].to_pylist(), sizes.tolist()):
            starts.append(tokens_per_source[source])
            tokens_per_source[source] += size
        ids = to_binary(
            sizes_to_offsets(sizes), np.insert(ids.astype(id_type), offsets[1:], end_id)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "source": batch["source"],
                "doc_tokens": sizes,
                "before": starts,
                "ids": ids,
            }
        )


def _assign_queues(
    token_counts: DataFrame,
    weights: Mapping[str | None, float] | None,
    window: int,
    packet: int,
    max_queues: int,
) -> tuple[Schedule, DataFrame]:
    """Return the schedule and ``token_counts`` (one row per source and partition) with a ``queue`` index added."""
    sources = token_counts.groupBy("source").agg(F.sum("tokens").alias("tokens"))
    sources = sources.orderBy(F.desc("tokens"), "source").toArrow()
    names = sources["source"]
    tokens = sources["tokens"].to_numpy()
    shares = (
        tokens
        if weights is None
        else np.array([weights.get(name, 1) for name in names.to_pylist()], float)
    )
    order = np.lexsort((tokens, tokens / shares))
    queue_ids = token_counts.sparkSession.createDataFrame(
        pa.table({"source": names.take(order), "queue": np.arange(len(order))})
    )
    schedule = Schedule.of(tokens[order], shares[order], window, packet, max_queues)
    return schedule, lookup_join(
        token_counts, queue_ids, {"source": "source"}, nulls_match=True
    )


def _compute_queue_offsets(token_counts: DataFrame) -> DataFrame:
    """Compute each partition's start offset in each queue. Window size is bounded by the number of partitions."""
    preceding = (
        Window.partitionBy("queue")
        .orderBy("task")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return store(
        token_counts.select(
            "source",
            "task",
            "queue",
            F.zeroifnull(F.sum("tokens").over(preceding)).alias("lot_start"),
        )
    )


def _split_into_pieces(
    schedule: Broadcast, id_type: np.dtype, batches: Batches
) -> Batches:
    for batch in slice_batches(batches, "ids", _ID_BYTES_PER_BATCH):
        doc_starts = batch["lot_start"].to_numpy() + batch["before"].to_numpy()
        doc_ends = doc_starts + batch["doc_tokens"].to_numpy()
        doc_idx, starts, ends, rounds, offsets = schedule.value.place(
            batch["queue"].to_numpy(), doc_starts, doc_ends
        )
        ids = to_binary(
            sizes_to_offsets(ends - starts),
            from_binary(batch["ids"])[1].view(id_type).astype("<u4"),
        )
        doc_columns = {
            name: batch[name].take(doc_idx)
            for name in ("doc_id", "source", "doc_tokens")
        }
        piece_columns = {
            "start": starts - doc_starts[doc_idx],
            "length": ends - starts,
            "sequence_id": rounds,
            "offset": offsets,
        }
        yield pa.record_batch(doc_columns | piece_columns | {"ids": ids})

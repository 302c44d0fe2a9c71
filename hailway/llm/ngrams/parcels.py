"""Shuffle integer key-value pairs as packed messages, with one row per input slice and target shard.

One row per trigram would be several times the size of the source text. A message instead stores its sorted keys
delta-encoded, and writes each delta and value in as few bytes as possible. N-gram keys are compressed first, and
their long ids are appended uncompressed.
"""

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hailway.llm.arrays import (
    from_binary,
    sizes_to_offsets,
    run_starts,
    find_runs,
    to_binary,
)
from hailway.llm.ngrams.keys import (
    LONG_ID_MARKER,
    compress_keys,
    is_below,
    ordinals,
    adaptive_argsort,
    decompress_keys,
)
from hailway.llm.tasks import Batches, slice_batches

MESSAGE_SCHEMA = "shard long, least long, widths binary, content binary"
NGRAM_MESSAGE_SCHEMA = f"{MESSAGE_SCHEMA}, long_ids binary"

ShardPayload = tuple[int, np.ndarray, np.ndarray]

_CONTENT_BYTES_PER_BATCH = 4 * 2**20
_BYTE_LIMITS = 256 ** np.arange(8)
# Maps a width byte (two 4-bit widths) to a mask selecting which of a pair's 16 bytes are serialized.
_BYTE_MASKS_BY_WIDTH = np.hstack(
    [
        np.arange(8) < np.arange(256)[:, None] % 16,
        np.arange(8) < np.arange(256)[:, None] // 16,
    ]
)


def pack(shards: np.ndarray, keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
    """Pack sorted, non-negative ``keys`` and their ``values`` into one message per shard."""
    order = _argsort_by_shard(shards)
    return _pack_sorted(shards[order], keys[order], values[order])


def _pack_sorted(
    shards: np.ndarray, keys: np.ndarray, values: np.ndarray
) -> pa.RecordBatch:
    starts = run_starts(shards)
    min_value = values.min()
    deltas = np.diff(keys, prepend=0)
    values = values - min_value
    deltas[starts] = keys[starts]
    delta_widths = _bytes_needed(deltas)
    value_widths = _bytes_needed(values)
    widths = delta_widths | value_widths << 4
    offsets = np.append(starts, len(keys))
    pairs = np.column_stack([deltas, values]).astype("<i8", copy=False)
    del deltas, values
    content = pairs.view(np.uint8)[_BYTE_MASKS_BY_WIDTH.take(widths, axis=0)]
    return pa.record_batch(
        {
            "shard": shards[starts].astype(np.int64),
            "least": np.full(len(starts), min_value),
            "widths": to_binary(offsets, widths),
            "content": to_binary(
                sizes_to_offsets(delta_widths + value_widths)[offsets], content
            ),
        }
    )


def _bytes_needed(values: np.ndarray) -> np.ndarray:
    widths = np.zeros(len(values), np.uint8)
    for limit in _BYTE_LIMITS[_BYTE_LIMITS <= values.max()]:
        widths += (values >= limit).view(np.uint8)
    return widths


def pack_ngrams(
    shards: np.ndarray, ngrams: np.ndarray, values: np.ndarray
) -> pa.RecordBatch:
    """Pack n-gram keys and their values like ``pack``. The keys need not be sorted."""
    keys = compress_keys(ngrams)
    order = adaptive_argsort(keys)
    order = order[_argsort_by_shard(shards[order])]
    shards, keys = shards[order], keys[order]
    rows, columns = np.divmod(
        np.flatnonzero(~is_below(ngrams, LONG_ID_MARKER).take(order, axis=0)), 3
    )
    long_ids = to_binary(
        np.searchsorted(rows, np.append(run_starts(shards), len(keys))),
        ngrams[order[rows], columns],
    )
    return _pack_sorted(shards, keys, values[order]).append_column("long_ids", long_ids)


def partition_by_shard(messages_df: DataFrame) -> DataFrame:
    """Repartition and sort so that each shard's messages are contiguous within a single partition."""
    return messages_df.repartition("shard").sortWithinPartitions("shard")


def rebalance_by_shard(messages_df: DataFrame) -> DataFrame:
    """Like ``partition_by_shard``, but split skewed shards across several partitions."""
    return messages_df.hint("rebalance", "shard").sortWithinPartitions("shard")


def unpack(batches: Batches) -> Iterator[ShardPayload]:
    """Decode messages into (shard, keys, values) chunks of bounded size."""
    for batch in batches:
        for start, length in zip(*find_runs(batch["shard"].to_numpy())):
            for messages in slice_batches(
                [batch.slice(start, length)], "content", _CONTENT_BYTES_PER_BATCH
            ):
                yield messages["shard"][0].as_py(), *_decode_payloads(messages)


def _decode_payloads(messages: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    offsets, widths = from_binary(messages["widths"])
    pairs = np.zeros((len(widths), 2), "<i8")
    pairs.view(np.uint8)[_BYTE_MASKS_BY_WIDTH.take(widths, axis=0)] = from_binary(
        messages["content"]
    )[1]
    # The prefix sum may overflow, but subtracting its value at the start of the message still gives the correct key.
    prefix_sums = sizes_to_offsets(pairs[:, 0])
    keys = prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets))
    if "long_ids" in messages.schema.names:
        keys = decompress_keys(
            keys, from_binary(messages["long_ids"])[1].view(np.int64)
        )
    return keys, pairs[:, 1] + np.repeat(messages["least"].to_numpy(), np.diff(offsets))


def totals(batches: Batches) -> Iterator[ShardPayload]:
    """Yield each shard with its sorted distinct keys and summed values. Expects ``partition_by_shard`` output."""
    for shard, payloads in groupby(unpack(batches), lambda payload: payload[0]):
        yield shard, *_sum_payloads(payloads)


def _sum_payloads(payloads: Iterator[ShardPayload]) -> tuple[np.ndarray, np.ndarray]:
    keys, sums = sum_by_key(*next(payloads)[1:])
    for _, new_keys, new_values in payloads:
        keys = np.concatenate([keys, new_keys])
        sums = np.concatenate([sums, new_values])
        keys, sums = sum_by_key(keys, sums)
    return keys, sums


def sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the sum of the values for each key."""
    sort_keys = keys if keys.ndim == 1 else ordinals(keys)
    order = np.argsort(sort_keys, kind="stable")
    starts = run_starts(sort_keys[order])
    return keys.take(order[starts], axis=0), np.add.reduceat(values[order], starts)


def _argsort_by_shard(shards: np.ndarray) -> np.ndarray:
    return np.argsort(shards.astype(np.min_scalar_type(shards.max())), kind="stable")

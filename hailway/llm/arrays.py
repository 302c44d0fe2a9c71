"""Vectorized NumPy kernels for Arrow batches: ragged array utilities and word and shingle hashing."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous ranges, followed by the end offset of the last range."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def expand_ranges(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the range index and the position within that range for each element of contiguous ranges."""
    range_ids = np.repeat(np.arange(len(sizes)), sizes)
    return range_ids, np.arange(len(range_ids)) - sizes_to_offsets(sizes)[range_ids]


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    starts = run_starts(values)
    return starts, np.diff(starts, append=len(values))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 mixing function."""
    values = values.view(np.uint64) + GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        values ^= values >> np.uint64(shift)
        values *= multiplier
    values ^= values >> np.uint64(31)
    return values


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view whose element i is the little-endian integer in bytes i to i + 7 of ``data``."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def from_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and a zero-copy view of the bytes of a string or binary column without nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def to_binary(offsets: np.ndarray, items: np.ndarray) -> pa.Array:
    """Build a binary column whose row i holds the bytes of ``items[offsets[i]:offsets[i + 1]]``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * items.itemsize),
        pa.py_buffer(items),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of 64-bit word hashes in input order, and the word count of each text."""
    offsets, data = from_binary(texts)
    is_word_byte = ~is_space(data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    lengths = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1 - starts

    chunk_at = sliding_uint64_view(np.concatenate([data, np.zeros(8, np.uint8)]))
    hashes = mix64(
        chunk_at[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.view(np.uint64)
    long_word_ids = np.flatnonzero(lengths > 8)
    word_ids, chunk_indices = expand_ranges((lengths[long_word_ids] - 1) // 8)
    word_ids = long_word_ids[word_ids]
    byte_pos = 8 * chunk_indices + 8
    chunks = (
        chunk_at[starts[word_ids] + byte_pos]
        & _LOW_BYTE_MASKS[np.minimum(lengths[word_ids] - byte_pos, 8)]
    )
    np.add.at(hashes, word_ids, mix64(chunks ^ mix64(byte_pos)))
    return mix64(hashes), np.diff(np.searchsorted(starts, offsets))


def shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each shingle of ``width`` lowercased words, and the shingle count of each text.

    A text with fewer than ``width`` words, including an empty text, produces a single shingle.
    """
    hashes, n_words = word_hashes(pc.utf8_lower(texts))
    padded_sizes = np.maximum(n_words, width)
    padded = np.insert(hashes, np.repeat(np.cumsum(n_words), padded_sizes - n_words), 0)
    combined = np.zeros(len(padded) - width + 1, np.uint64)
    for offset in range(width):
        combined *= GOLDEN_RATIO_64
        combined += padded[offset : offset + len(combined)]
    sizes = padded_sizes - width + 1
    return (
        mix64(
            combined[
                np.arange(sizes.sum())
                + np.repeat(np.arange(len(sizes)) * (width - 1), sizes)
            ]
        ),
        sizes,
    )


def count_hashes_per_range(
    hashes: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the range index, value and count of each distinct hash per range. Ranges must be non-empty."""
    offsets = sizes_to_offsets(sizes)
    ordered = hashes.copy()
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        ordered[start:end].sort()
    is_run_start = np.ones(len(ordered), bool)
    is_run_start[1:] = ordered[1:] != ordered[:-1]
    is_run_start[offsets[:-1]] = True
    starts = np.flatnonzero(is_run_start)
    return (
        np.repeat(np.arange(len(sizes)), sizes)[starts],
        ordered[starts],
        np.diff(starts, append=len(ordered)),
    )

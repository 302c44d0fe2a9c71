"""Elias-Fano encoding of sorted integer sequences, with vectorized lookup and search."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from hailway.llm.arrays import sliding_uint64_view, sizes_to_offsets

# Lookup table of the set bit positions in each byte value, in ascending order.
_SET_BITS = np.argsort(
    1 - (np.arange(256)[:, None] >> np.arange(8) & 1), axis=1, kind="stable"
).reshape(-1)

# Decoding this many consecutive values costs about as much as one random lookup.
_VALUES_PER_QUESTION = 8


@dataclass(frozen=True)
class EliasFano:
    """A sequence with each value's lowest ``width`` bits packed in ``low`` and the rest unary-coded in ``high``.

    n values up to u take about 2 + log2(u / n) bits each. ``high`` has a zero for each possible upper part, followed
    by a one for each value with that upper part. Dense batches of queries are answered by decoding the range they
    span; sparse ones use individual lookups.
    """

    width: int
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> "EliasFano":
        """Encode a non-empty array of non-negative 64-bit integers sorted in ascending order."""
        width = max((int(values[-1]) // len(values)).bit_length() - 1, 0)
        positions = (values >> width) + np.arange(1, len(values) + 1)
        high = np.zeros((int(positions[-1]) + 2) // 64 * 64 + 64, bool)
        high[positions] = True
        bits = np.unpackbits(
            values.astype("<u8").view(np.uint8).reshape(-1, 8),
            axis=1,
            count=width,
            bitorder="little",
        )
        low = np.concatenate(
            [np.packbits(bits, bitorder="little"), np.zeros(8, np.uint8)]
        )
        return cls(width, low, np.packbits(high, bitorder="little").view("<u8"))

    def __getitem__(self, indexes: np.ndarray) -> np.ndarray:
        if len(indexes) and np.ptp(indexes) < _VALUES_PER_QUESTION * len(indexes):
            first = indexes.min()
            return self._stretch(first, indexes.max())[indexes - first]
        upper = _select(self.high, self._ones_before, indexes) - indexes - 1
        return upper << self.width | self._low_bits(indexes)

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match."""
        if len(targets):
            bounds, _ = self._search(np.array([targets.min(), targets.max()]))
            first, last = np.minimum(bounds, self._ones_before[-1] - 1)
            if last - first < _VALUES_PER_QUESTION * len(targets):
                values = self._stretch(first, last)
                offsets = np.searchsorted(values, targets)
                return first + offsets, values.take(offsets, mode="clip") == targets
        return self._search(targets)

    def _stretch(self, first: int, last: int) -> np.ndarray:
        """Decode the values from index ``first`` to ``last``, inclusive."""
        start, end = _select(self.high, self._ones_before, np.array([first, last]))
        bits = np.unpackbits(
            self.high.view(np.uint8)[start >> 3 : (end >> 3) + 1], bitorder="little"
        ).view(bool)
        values = np.flatnonzero(bits[start & 7 :])[: last + 1 - first]
        values -= np.arange(first + 1 - start, last + 2 - start)
        values <<= self.width
        # Eight values occupy a whole number of bytes, so the low bits of every eighth value have a fixed byte stride.
        for phase in range(8 if self.width else 0):
            strided, (byte, bit) = values[phase::8], divmod(
                (first + phase) * self.width, 8
            )
            strided |= (
                sliding_uint64_view(self.low)[byte :: self.width][: len(strided)].view(
                    np.int64
                )
                >> bit
                & (1 << self.width) - 1
            )
        return values

    def _search(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        upper = np.minimum(targets >> self.width, self._zeros_before[-1] - 2)
        zeros = ~self.high
        first, end = (
            _select(zeros, self._zeros_before, bucket) - bucket
            for bucket in (upper, upper + 1)
        )
        lower = targets & (1 << self.width) - 1
        is_match = np.zeros(len(targets), bool)
        active = np.flatnonzero(first < end)
        start = first[active]
        end = end[active]
        lower = lower[active]
        while len(active):
            mid = start + end >> 1
            mid_lower = self._low_bits(mid)
            is_match[active[mid_lower == lower]] = True
            start = np.where(mid_lower < lower, mid + 1, start)
            end = np.where(mid_lower < lower, end, mid)
            first[active] = start
            unresolved = np.flatnonzero(start < end)
            active = active[unresolved]
            start = start[unresolved]
            end = end[unresolved]
            lower = lower[unresolved]
        return first, is_match

    @cached_property
    def _ones_before(self) -> np.ndarray:
        return sizes_to_offsets(np.bitwise_count(self.high))

    @cached_property
    def _zeros_before(self) -> np.ndarray:
        return 64 * np.arange(len(self.high) + 1) - self._ones_before

    def _low_bits(self, indexes: np.ndarray) -> np.ndarray:
        bit_offsets = indexes * self.width
        return (
            sliding_uint64_view(self.low)[bit_offsets >> 3].view(np.int64)
            >> (bit_offsets & 7)
            & (1 << self.width) - 1
        )


def _select(words: np.ndarray, set_before: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Return the position of the set bit at each zero-based rank in ``ranks``."""
    word_idx = np.searchsorted(set_before, ranks, side="right") - 1
    word = words[word_idx].view(np.int64)
    ranks = ranks - set_before[word_idx]
    positions = word_idx << 6
    for half_width in (32, 16, 8):
        lower_popcount = np.bitwise_count(word & (1 << half_width) - 1)
        in_upper_half = ranks >= lower_popcount
        ranks -= lower_popcount * in_upper_half
        shift = in_upper_half * np.uint8(half_width)
        word >>= shift
        positions += shift
    return positions + _SET_BITS[(word & 255) << 3 | ranks]

"""Banded bit-parallel edit distance as a column expression."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from hailway.llm.frames import char_count, char_slice, let

MAX_EDITS = 4

_EARLY_EXIT_INTERVAL_CHARS = 16


def edit_distance(left: Column, right: Column, limit: int) -> Column:
    """Return the Levenshtein distance between two texts in code points, or null if it exceeds ``limit``.

    The common prefix and suffix don't affect the distance and are stripped first. For the remainder, one 64-bit word
    holds a state bit for each edit count up to ``limit`` and each diagonal within ``limit`` of the main diagonal.
    Each character updates all states in parallel, and the scan exits early when none is active.
    """
    if not 0 <= limit <= MAX_EDITS:
        raise ValueError(
            f"the band fits one machine word for 0 to {MAX_EDITS} edits, not {limit}"
        )

    def strip_common_prefix(pair: Column) -> Column:
        prefix_len = _common_prefix_length(pair)
        return let(
            prefix_len,
            lambda n: _map_pair(
                pair, lambda text: char_slice(text, n, char_count(text))
            ),
        )

    def strip_common_suffix(pair: Column) -> Column:
        suffix_len = _longest_match_length(
            pair, lambda text, n: char_slice(text, char_count(text) - n, n)
        )
        return let(
            suffix_len,
            lambda n: _map_pair(
                pair, lambda text: char_slice(text, F.lit(0), char_count(text) - n)
            ),
        )

    trimmed_pair = let(
        let(_encode_utf32_pair(left, right), strip_common_prefix), strip_common_suffix
    )
    return let(trimmed_pair, lambda pair: _banded_distance(pair[0], pair[1], limit))


def common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length of the longest common prefix of two texts, in code points."""
    return let(_encode_utf32_pair(left, right), _common_prefix_length)


def bigram_parities(text: Column) -> Column:
    """Hash character bigrams into 64 buckets and return a bitmask of the buckets with an odd count."""

    def compute_parities(utf32: Column) -> Column:
        def toggle_bit(bits: Column, start: Column) -> Column:
            bit = F.hash(char_slice(utf32, start, F.lit(2)))
            return bits.bitwiseXOR(
                F.call_function("shiftleft", F.lit(1).cast("long"), bit)
            )

        return F.aggregate(
            F.sequence(F.lit(0), char_count(utf32) - 1),
            F.lit(0).cast("long"),
            toggle_bit,
        )

    return let(F.encode(text, "UTF-32"), compute_parities)


def _banded_distance(left: Column, right: Column, limit: int) -> Column:
    """Compute the edit distance between two UTF-32 texts, or null if it exceeds ``limit``.

    After i characters of ``left``, bit ``limit + d`` of field e is set if e edits can turn them into the first
    i + d characters of ``right``.
    """
    width = 2 * limit + 2
    low_bits = sum(1 << edits * width for edits in range(limit + 1))
    band_mask = low_bits * ((1 << width - 1) - 1)
    zero = F.lit(0).cast("long")
    one = F.lit(1).cast("long")

    def apply_insertions(state: Column) -> Column:
        return _bitwise_or_all(
            [F.shiftleft(state, count * (width + 1)) for count in range(limit + 1)]
        )

    def process_char(state: Column, position: Column) -> Column:
        def advance_state(active: Column) -> Column:
            char = char_slice(left, position, F.lit(1))
            right_chars = [
                char_slice(right, position + diagonal, F.lit(1))
                for diagonal in range(-limit, limit + 1)
            ]
            matches = [
                F.when(char == other, low_bits << bit).otherwise(0)
                for bit, other in enumerate(right_chars)
            ]
            substituted = F.shiftleft(active, width)
            deleted = F.shiftleft(active, width - 1)
            return _bitwise_or_all(
                [active.bitwiseAND(_bitwise_or_all(matches)), substituted, deleted]
            ).bitwiseAND(band_mask)

        return F.when(state == 0, zero).otherwise(
            let(apply_insertions(state), advance_state)
        )

    def process_chunk(state: Column, start: Column) -> Column:
        positions = F.sequence(
            start, F.least(start + _EARLY_EXIT_INTERVAL_CHARS, char_count(left)) - 1
        )
        is_finished = (state == 0) | (start == char_count(left))
        return F.when(is_finished, state).otherwise(
            F.aggregate(positions, state, process_char)
        )

    def extract_distance(state: Column) -> Column:
        diagonal = char_count(right) - char_count(left)
        end_bits = [
            F.getbit(apply_insertions(state), diagonal + (edits * width + limit))
            for edits in range(limit + 1)
        ]
        return F.when(
            F.abs(diagonal) <= limit,
            F.coalesce(*[F.when(bit == 1, n) for n, bit in enumerate(end_bits)]),
        )

    chunk_starts = F.sequence(
        F.lit(0), char_count(left), F.lit(_EARLY_EXIT_INTERVAL_CHARS)
    )
    return F.aggregate(
        chunk_starts, F.shiftleft(one, limit), process_chunk, extract_distance
    )


def _encode_utf32_pair(left: Column, right: Column) -> Column:
    return F.array(F.encode(left, "UTF-32"), F.encode(right, "UTF-32"))


def _common_prefix_length(pair: Column) -> Column:
    return _longest_match_length(pair, lambda text, n: char_slice(text, F.lit(0), n))


def _longest_match_length(
    pair: Column, slice_fn: Callable[[Column, Column], Column]
) -> Column:
    """Binary search for the largest n for which ``slice_fn(text, n)`` is equal for both texts."""
    shorter_len = F.least(char_count(pair[0]), char_count(pair[1]))

    def extend_match(match_len: Column, step: Column) -> Column:
        n = match_len + step
        return F.when(
            (n <= shorter_len) & (slice_fn(pair[0], n) == slice_fn(pair[1], n)), n
        ).otherwise(match_len)

    return F.aggregate(
        F.lit([1 << power for power in reversed(range(29))]), F.lit(0), extend_match
    )


def _map_pair(pair: Column, func: Callable[[Column], Column]) -> Column:
    return F.array(func(pair[0]), func(pair[1]))


def _bitwise_or_all(masks: list[Column]) -> Column:
    return reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)

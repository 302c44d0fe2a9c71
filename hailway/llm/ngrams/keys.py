"""N-gram keys, stored as rows of three 64-bit ids in trie path order.

Most ids are short (below ``LONG_ID_MARKER``), and three short ids can be packed into one integer. Ids sort as
unsigned values, so long ids come last.
"""

import numpy as np
import pandas as pd

from hailway.llm.arrays import find_runs, mix64

SHORT_ID_BITS = 21
LONG_ID_MARKER = 2**SHORT_ID_BITS - 1
WILDCARD_ID = LONG_ID_MARKER - 1

_MIN_MERGE_RUN_LENGTH = 8


def trigram_keys(
    first: np.ndarray | int, second: np.ndarray | int, third: np.ndarray
) -> np.ndarray:
    return np.stack(np.broadcast_arrays(second, first, third), axis=1)


def unpack_word_ids(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the first, second and third word ids of each key."""
    return ngrams[:, 1], ngrams[:, 0], ngrams[:, 2]


def bigram_keys(ngrams: np.ndarray) -> np.ndarray:
    return trigram_keys(WILDCARD_ID, *unpack_word_ids(ngrams)[1:])


def is_below(ids: np.ndarray, limit: int) -> np.ndarray:
    return ids.view(np.uint64) < limit


def pair_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix64(mix64(left).view(np.int64) + right)


def adaptive_argsort(values: np.ndarray) -> np.ndarray:
    """Run ``argsort``, using merge sort when the values have long ascending runs, as in key batches and distinct keys."""
    has_long_runs = np.count_nonzero(
        values[1:] < values[:-1]
    ) * _MIN_MERGE_RUN_LENGTH < len(values)
    return np.argsort(values, kind="stable" if has_long_runs else None)


def ordinals(ngrams: np.ndarray) -> np.ndarray:
    """Map each key to an integer that preserves its sort order among the given keys."""
    combined = np.zeros(len(ngrams), np.int64)
    dense_limit = 2 ** (SHORT_ID_BITS - 1)
    for ids in map(np.copy, ngrams.T):
        sparse_idx = np.flatnonzero(~is_below(ids, dense_limit))
        codes, unique_ids = pd.factorize(ids[sparse_idx])
        ranks = np.empty_like(unique_ids)
        ranks[adaptive_argsort(unique_ids.view(np.uint64))] = np.arange(
            dense_limit, dense_limit + len(unique_ids)
        )
        ids[sparse_idx] = ranks[codes]
        ids -= ids.min(initial=dense_limit)
        radix = int(ids.max(initial=0)) + 1
        if (int(combined.max(initial=0)) + 1) * radix >= 2**63:
            combined = np.unique(combined, return_inverse=True)[1]
        combined *= radix
        combined += ids
    return combined


def distinct(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct keys, each input key's index into them, and their occurrence counts."""
    sort_keys = ordinals(ngrams)
    order = adaptive_argsort(sort_keys)
    inverse = np.empty_like(sort_keys)
    starts, counts = find_runs(sort_keys[order])
    inverse[order] = np.repeat(np.arange(len(starts)), counts)
    return ngrams.take(order[starts], axis=0), inverse, counts


def compress_keys(ngrams: np.ndarray) -> np.ndarray:
    """Pack each key into one integer, using ``LONG_ID_MARKER`` as a placeholder for long ids."""
    packed_keys = np.zeros(len(ngrams), np.uint64)
    for ids in ngrams.view(np.uint64).T:
        packed_keys <<= SHORT_ID_BITS
        packed_keys |= np.minimum(ids, LONG_ID_MARKER)
    return packed_keys.view(np.int64)


def decompress_keys(packed_keys: np.ndarray, long_ids: np.ndarray) -> np.ndarray:
    """Restore keys packed by ``compress_keys``, given all their long ids in order."""
    ngrams = np.empty((len(packed_keys), 3), np.int64)
    for column, ids in enumerate(ngrams.T):
        np.right_shift(packed_keys, SHORT_ID_BITS * (2 - column), out=ids)
    ngrams &= LONG_ID_MARKER
    ngrams.put(np.flatnonzero(ngrams == LONG_ID_MARKER), long_ids)
    return ngrams

"""Near-duplicate document detection by weighted Jaccard similarity, using DartMinHash (Christiani, 2020).

Each shingle's hash seeds random points ("darts") at unit density in a quadrant of the weight-rank plane. A dart
hits a text if it lies within that shingle's weight. Every dart maps to one signature coordinate, which stores the
minimum rank among its hits. The probability that two texts agree on a coordinate then equals their weighted
Jaccard similarity. Only the first few hundred darts matter, so the cost per text grows with the sum of the text
and signature lengths rather than their product.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hailway.llm import banding
from hailway.llm.arrays import (
    count_hashes_per_range,
    expand_ranges,
    mix64,
    shingle_hashes,
)

# Poisson CDF with mean 1, scaled to 64 bits: a cell whose hash exceeds k thresholds contains k darts.
_POISSON_CDF_THRESHOLDS = np.array(
    [
        int(cdf * 2**64)
        for cdf in accumulate(math.exp(-1) / math.factorial(k) for k in range(15))
    ],
    np.uint64,
)


@dataclass(frozen=True)
class DartMinHash:
    """Weighted MinHash over shingles of ``shingle_words`` lowercased words, each weighted by its count in the text.

    With the defaults, two texts with similarity 0.8 share no band with a probability of 3 in a million.
    """

    shingle_words: int = 5
    bands: int = 32
    band_length: int = 5

    def signatures(self, texts: pa.Array) -> np.ndarray:
        text_ids, shingles, counts = count_hashes_per_range(
            *shingle_hashes(texts, self.shingle_words)
        )
        return compute_dart_signatures(
            text_ids, shingles, counts, self.bands * self.band_length
        ).view(np.uint64)

    def members(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a distinct set member per shingle occurrence, so that plain Jaccard equals weighted Jaccard."""
        text_ids, shingles, counts = count_hashes_per_range(
            *shingle_hashes(texts, self.shingle_words)
        )
        shingle_idx, occurrence_idx = expand_ranges(counts)
        return text_ids[shingle_idx], shingles[shingle_idx] ^ mix64(occurrence_idx)


def near_duplicates(
    docs: DataFrame, threshold: float = 0.8, sketch: DartMinHash = DartMinHash()
) -> DataFrame:
    """Cluster near-duplicate documents (doc_id, text), adding ``class_id`` and ``class_size`` columns.

    Two texts are linked if they share a band and their exact weighted Jaccard similarity is at least ``threshold``.
    Each cluster is a connected component, identified by its lowest id.

    A text shorter than a shingle counts as one shingle, so null, empty and blank texts form one cluster. A cluster's
    id is null only if all its ids are null. Duplicate rows count as separate members. Other columns pass through
    unless replaced by a new column of the same name. Empty input produces empty output.
    """
    return banding.assign_duplicate_clusters(docs, sketch, threshold)


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, sketch: DartMinHash = DartMinHash()
) -> DataFrame:
    """Keep exactly one row per ``near_duplicates`` cluster, the one with the lowest id, with its columns unchanged."""
    return banding.deduplicate_documents(docs, sketch, threshold)


def compute_dart_signatures(
    set_ids: np.ndarray, elements: np.ndarray, weights: np.ndarray, length: int
) -> np.ndarray:
    """Compute signatures for sets given as parallel arrays of set index, element hash and positive weight."""
    total_weights = np.bincount(set_ids, weights)
    min_ranks = np.full((len(total_weights), length), np.inf)
    # This many darts fill every coordinate for about 7 in 8 sets. The rest are retried with double the rank limit.
    num_darts = length * (math.log(length) + 2)
    while len(set_ids):
        for hit_idx, ranks, hashes in _find_dart_hits(
            elements, weights, num_darts / total_weights[set_ids]
        ):
            coordinates = (
                (hashes & np.uint64(2**32 - 1)).view(np.int64) * length
            ) >> 32
            np.minimum.at(
                min_ranks.reshape(-1), set_ids[hit_idx] * length + coordinates, ranks
            )
        unfilled = np.isinf(min_ranks).any(axis=1)[set_ids]
        set_ids = set_ids[unfilled]
        elements = elements[unfilled]
        weights = weights[unfilled]
        num_darts = 2 * num_darts
    return min_ranks


def _find_dart_hits(
    elements: np.ndarray, weights: np.ndarray, rank_limits: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (element indexes, ranks, dart hashes) for the darts within each element's weight and rank limit.

    Regions double in width and in height, and each is tiled with unit-area cells of the same aspect ratio. The number
    of cells a rectangle overlaps therefore stays close to its area, whether it is wide or tall.
    """
    in_weight_range = np.arange(len(elements))
    for weight_level in count():
        in_weight_range = active = in_weight_range[
            weights[in_weight_range] > 2**weight_level - 1
        ]
        if not len(in_weight_range):
            return
        for rank_level in count():
            active = active[rank_limits[active] > 2**rank_level - 1]
            if not len(active):
                break
            cell_width = 2.0 ** (weight_level - rank_level)
            width = np.minimum(
                (weights[active] - (2**weight_level - 1)) / cell_width, 2**rank_level
            )
            height = np.minimum(
                (rank_limits[active] - (2**rank_level - 1)) * cell_width,
                2**weight_level,
            )
            seeds = mix64(elements[active] + np.uint64(weight_level << 8 | rank_level))
            hit_idx, heights, hashes = _generate_darts(seeds, width, height)
            yield active[hit_idx], 2**rank_level - 1 + heights / cell_width, hashes


def _generate_darts(
    seeds: np.ndarray, width: np.ndarray, height: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return (rectangle indexes, heights, hashes) for the darts in each rectangle, with dimensions in cells."""
    num_columns = np.ceil(width).astype(np.int64)
    rect_idx, cell_idx = expand_ranges(num_columns * np.ceil(height).astype(np.int64))
    row, column = np.divmod(cell_idx, num_columns[rect_idx])
    cell_hashes = mix64(seeds[rect_idx] + (row << 32 | column).view(np.uint64))
    cell_idx, dart_idx = expand_ranges(
        np.searchsorted(_POISSON_CDF_THRESHOLDS, cell_hashes)
    )
    y_hash = mix64(cell_hashes[cell_idx] + dart_idx.view(np.uint64))
    x_hash = mix64(y_hash)
    rect_idx = rect_idx[cell_idx]
    heights = row[cell_idx] + y_hash * 2.0**-64
    in_bounds = np.flatnonzero(
        (heights < height[rect_idx])
        & (column[cell_idx] + x_hash * 2.0**-64 < width[rect_idx])
    )
    return rect_idx[in_bounds], heights[in_bounds], x_hash[in_bounds]

"""MinHash text fingerprints (Broder, 1997), Jaccard similarity estimation and near-duplicate clustering."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hailway.llm import banding
from hailway.llm.arrays import (
    count_hashes_per_range,
    sizes_to_offsets,
    mix64,
    shingle_hashes,
)
from hailway.llm.frames import let
from hailway.llm.tasks import slice_batches, distribute_package

# Small enough for a batch's shingles to stay in the CPU cache across all permutations.
_TEXT_BYTES_PER_BATCH = 2**19


@dataclass(frozen=True)
class MinHash:
    """A sketch that takes a text's minimum shingle hash under each of ``bands * band_length`` permutations.

    Shingles are ``shingle_words`` lowercased words, hashed to 32 bits. Each permutation is a * x + b modulo 2**32 with
    odd a, so its high bits form a universal hash. With the defaults, the Jaccard estimate has a standard error of at
    most 0.045, and the LSH false negative rate at similarity 0.8 is 5 in 100,000.
    """

    shingle_words: int = 5
    bands: int = 25
    band_length: int = 5
    seed: int = 0

    def signatures(self, texts: pa.Array) -> np.ndarray:
        shingles, sizes = shingle_hashes(texts, self.shingle_words)
        shingles = shingles.astype(np.uint32)
        starts = sizes_to_offsets(sizes)[:-1]
        coefficients = mix64(
            np.arange(2 * self.bands * self.band_length) + (self.seed << 32)
        ).astype(np.uint32)
        permuted, min_hashes = np.empty_like(shingles), []
        for multiplier, increment in zip(
            coefficients[::2] | np.uint32(1), coefficients[1::2]
        ):
            np.multiply(shingles, multiplier, out=permuted)
            permuted += increment
            min_hashes.append(np.minimum.reduceat(permuted, starts))
        return np.column_stack(min_hashes)

    def members(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return count_hashes_per_range(*shingle_hashes(texts, self.shingle_words))[:2]


def fingerprint(text: Column, sketch: MinHash = MinHash()) -> Column:
    """Return the MinHash signature of a whole text as a hex string, with 8 digits per permutation.

    Identical texts have identical fingerprints. A text shorter than the shingle width is treated as one shingle, so
    null, empty and whitespace-only texts share a fingerprint.
    """
    distribute_package(SparkSession.active())

    @F.arrow_udf("string")
    def minhash(texts: pa.Array) -> pa.Array:
        batches = slice_batches(
            [pa.record_batch({"text": texts})], "text", _TEXT_BYTES_PER_BATCH
        )
        signatures = (
            row
            for batch in batches
            for row in sketch.signatures(batch["text"]).astype(">u4")
        )
        return pa.array(
            [signature.tobytes().hex() for signature in signatures], pa.string()
        )

    return minhash(F.coalesce(text, F.lit("")))


def estimate_jaccard(left: Column, right: Column) -> Column:
    """Estimate Jaccard similarity as the fraction of permutations on which two fingerprints match."""

    def compute_match_ratio(pair: Column) -> Column:
        def hashes_match(start: Column) -> Column:
            return F.substring(pair[0], start, F.lit(8)) == F.substring(
                pair[1], start, F.lit(8)
            )

        n_digits = F.octet_length(pair[0])
        return (
            F.array_size(
                F.filter(F.sequence(F.lit(1), n_digits, F.lit(8)), hashes_match)
            )
            * 8
            / n_digits
        )

    return let(F.array(left.cast("binary"), right.cast("binary")), compute_match_ratio)


def matching_documents(
    docs: DataFrame, threshold: float = 0.8, sketch: MinHash = MinHash()
) -> DataFrame:
    """Cluster near-duplicate documents (doc_id, text), adding ``class_id`` and ``class_size``.

    Two texts match if their fingerprints share a band and the exact Jaccard similarity of their shingle sets is at
    least ``threshold``. Each cluster is a connected component of matches, identified by its lowest document id.

    Null, empty and whitespace-only texts form one cluster. ``class_id`` is null only if every id in the cluster is
    null. Duplicate rows count as separate members. Other columns pass through, unless overwritten by an output column
    of the same name. Empty input produces empty output.
    """
    return banding.assign_duplicate_clusters(docs, sketch, threshold)

"""Corpus vocabulary: a table of exact word counts and a bounded-size lexicon that assigns each word a unique id."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hailway.llm.arrays import word_hashes
from hailway.llm.frames import store
from hailway.llm.ngrams.keys import LONG_ID_MARKER, is_below
from hailway.llm.tasks import Batches, map_batches, slice_batches

END_ID = 0
TEXT_BYTES_PER_BATCH = 6 * 2**20

PSEUDO_COUNT = 0.5


@dataclass(frozen=True)
class Lexicon:
    """Maps words to ids. ``common`` words get short ids in descending count order; others use their 64-bit hash.

    ``masses`` holds each common word's count plus ``PSEUDO_COUNT``. ``n_tokens`` and ``n_words`` are the total and
    distinct token counts.
    """

    common: np.ndarray
    masses: np.ndarray
    n_tokens: int
    n_words: int

    @property
    def total_mass(self) -> float:
        return self.n_tokens + PSEUDO_COUNT * (self.n_words + 1)

    def ids(self, hashes: np.ndarray) -> np.ndarray:
        ids = self._index.get_indexer(hashes)
        rare_mask = ids < 0
        # Invert the bits of hashes in the short id range, such as END_ID, so they don't collide with short ids.
        ids[rare_mask] = np.where(
            is_below(hashes[rare_mask], LONG_ID_MARKER),
            ~hashes[rare_mask],
            hashes[rare_mask],
        )
        return ids

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.common)


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's ASCII-lowercased words followed by ``END_ID``, and the token count per text."""
    hashes, doc_lengths = word_hashes(pc.ascii_lower(texts))
    return (
        np.insert(hashes.view(np.int64), np.cumsum(doc_lengths), END_ID),
        doc_lengths + 1,
    )


def count_words(texts_df: DataFrame, max_short_ids: int) -> tuple[Lexicon, DataFrame]:
    """Count the words in the ``text`` column and return the lexicon and a (word, count) DataFrame of rare words."""
    partial_counts_df = map_batches(
        texts_df, _count_words_in_batches, "word long, count long"
    )
    counts_df = store(
        partial_counts_df.groupBy("word").agg(F.sum("count").alias("count"))
    )
    count_col = F.col("count")
    words_col = F.col("words")
    # There are fewer than sqrt(2 * n_tokens) distinct counts, so the histogram stays small.
    histogram_df = counts_df.groupBy("count").agg(F.count("*").alias("words"))
    is_rare = F.sum(words_col).over(Window.orderBy(count_col.desc())) > max_short_ids
    agg_exprs = (
        F.sum(count_col * words_col),
        F.sum(words_col),
        F.max(F.when(F.col("rare"), count_col)),
    )
    n_tokens, n_words, max_rare_count = (
        histogram_df.withColumn("rare", is_rare)
        .agg(*map(F.zeroifnull, agg_exprs))
        .first()
    )

    common_words = (
        counts_df.where(count_col > max_rare_count)
        .toArrow()
        .sort_by([("count", "descending"), ("word", "ascending")])
    )
    rare_words_df = counts_df.where(count_col <= max_rare_count)
    masses = common_words["count"].to_numpy() + PSEUDO_COUNT
    return (
        Lexicon(common_words["word"].to_numpy(), masses, n_tokens, n_words),
        rare_words_df,
    )


def _count_words_in_batches(batches: Batches) -> Batches:
    for batch in slice_batches(batches, "text", 4 * TEXT_BYTES_PER_BATCH):
        hashes = np.concatenate(
            [
                tokens(chunk["text"])[0]
                for chunk in slice_batches([batch], "text", TEXT_BYTES_PER_BATCH // 4)
            ]
        )
        yield pa.record_batch(
            list(np.unique(hashes, return_counts=True)), names=["word", "count"]
        )

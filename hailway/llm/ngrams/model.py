"""Train a trigram model on a corpus of any size and score documents with it.

The model is a directory of trie shards that grows with the corpus and is never loaded onto a single node. Scoring
shuffles the documents' trigrams to the shards and aggregates the results per document. No n-grams are pruned, and no
two words share an id. Only the lexicon of common words is broadcast, and it has fewer than 2**21 entries.
"""

from dataclasses import asdict, dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hailway.llm.arrays import (
    from_binary,
    sizes_to_offsets,
    run_starts,
    mix64,
    to_binary,
)
from hailway.llm.frames import text_or_empty, store
from hailway.llm.ngrams import parcels
from hailway.llm.ngrams.keys import (
    WILDCARD_ID,
    LONG_ID_MARKER,
    is_below,
    bigram_keys,
    distinct,
    pair_hashes,
    trigram_keys,
    unpack_word_ids,
)
from hailway.llm.ngrams.parcels import NGRAM_MESSAGE_SCHEMA, MESSAGE_SCHEMA
from hailway.llm.ngrams.trie import (
    LOG_UNIT,
    COUNT_CAP,
    Smoothing,
    Trie,
    estimate_discounts,
    to_log_units,
)
from hailway.llm.ngrams.vocabulary import (
    END_ID,
    PSEUDO_COUNT,
    TEXT_BYTES_PER_BATCH,
    Lexicon,
    count_words,
    tokens,
)
from hailway.llm.tasks import (
    Batches,
    created,
    map_batches,
    open_input_file,
    new_shared_path,
    slice_batches,
)
from hailway.operators.joins import lookup_join
from hailway.sources.files import qualify_path, temporary_folder

_ID_BYTES_PER_BATCH = 4 * 2**20
_ROWS_PER_SUM = 4096

# A stats row holds the number of n-grams in a family with a given count, and the sum of their counts.
# The bigrams of a split word use that word's id as their family.
_MESSAGE_OR_STATS_SCHEMA = (
    f"{NGRAM_MESSAGE_SCHEMA}, family long, count long, ngrams long, total long"
)
_OTHER_BIGRAMS, _TRIGRAMS = -1, -2


@dataclass(frozen=True)
class Layout:
    """Assigns n-grams to shards. Each shard holds the contexts of about ``shard_tokens`` training tokens.

    Contexts ending in the same word are co-located, unless that word is too frequent for one shard. Such a hot word is
    split: its trigrams are partitioned by the preceding word and its bigrams by the next word. Counts are unaffected.
    """

    lexicon: Lexicon
    shard_tokens: int

    @cached_property
    def n_split(self) -> int:
        """Number of words split across shards. These words have the lowest ids."""
        return int(np.sum(self.lexicon.masses > self.shard_tokens))

    def is_split(self, ngrams: np.ndarray) -> np.ndarray:
        return is_below(unpack_word_ids(ngrams)[1], self.n_split)

    def shards(self, ngrams: np.ndarray) -> np.ndarray:
        word_ids = unpack_word_ids(ngrams)[1]
        split_mask = self.is_split(ngrams)
        rare_mask = ~is_below(word_ids, LONG_ID_MARKER)
        mass_offsets = self._mass_before[np.where(rare_mask, -1, word_ids)]
        mass_offsets[rare_mask] += (
            mix64(word_ids[rare_mask])
            * 2.0**-64
            * (self.lexicon.total_mass - self._mass_before[-1])
        )
        first, second, third = unpack_word_ids(ngrams[split_mask])
        masses = self.lexicon.masses[second]
        n_buckets = np.ceil(masses / self.shard_tokens)
        buckets = pair_hashes(
            second, np.where(first == WILDCARD_ID, third, first)
        ) % n_buckets.astype(np.uint64)
        mass_offsets[split_mask] += masses * buckets / n_buckets
        return (mass_offsets / self.shard_tokens).astype(int)

    def save(self, path: str) -> None:
        with created(path) as sink:
            np.savez(sink, shard_tokens=self.shard_tokens, **asdict(self.lexicon))

    @classmethod
    def load(cls, path: str) -> "Layout":
        with open_input_file(path) as source, np.load(source) as archive:
            lexicon = Lexicon(
                archive["common"],
                archive["masses"],
                int(archive["n_tokens"]),
                int(archive["n_words"]),
            )
            return cls(lexicon, int(archive["shard_tokens"]))

    @cached_property
    def _mass_before(self) -> np.ndarray:
        return np.append(0, np.cumsum(self.lexicon.masses))


@dataclass(frozen=True)
class TrigramModel:
    """A sharded trigram model: trie ``folder``, broadcast ``layout``, ``smoothing``, rare word counts and shard ids."""

    folder: str
    layout: Broadcast
    smoothing: Smoothing
    rare_words: DataFrame
    shards: DataFrame

    @classmethod
    def train(
        cls,
        docs_df: DataFrame,
        own_ids: int = 2**20,
        *,
        shard_tokens: int = 2**20,
        save_to: str | None = None,
    ) -> "TrigramModel":
        """Train on the full ``text`` of every row. Set ``save_to`` to a new directory to save the model for ``load``.

        Texts are tokenized into ASCII-lowercased words plus an end token. Up to ``own_ids`` of the most frequent words
        get short ids from a broadcast table, which saves space without affecting counts. Every word stays in the
        vocabulary, identified by a 64-bit hash. Null texts are treated as empty, duplicate rows are counted each time,
        and a model trained on no rows assigns probability 1 to every token.
        """
        if not 0 <= own_ids <= WILDCARD_ID:
            raise ValueError(f"there can be 0 to {WILDCARD_ID} short ids")
        spark = docs_df.sparkSession
        texts_df = docs_df.select(text_or_empty("text").alias("text"))
        lexicon, rare_words_df = count_words(texts_df, own_ids)
        layout = spark.sparkContext.broadcast(Layout(lexicon, shard_tokens))
        # Shuffle the counts by their last two words first. This gives each bigram its corpus-wide continuation count,
        # and a shard receives each trigram only once, however skewed its context is.
        partial_counts_df = map_batches(
            texts_df, partial(_count_trigrams, layout), NGRAM_MESSAGE_SCHEMA
        )
        counts_df = map_batches(
            parcels.partition_by_shard(partial_counts_df),
            partial(_route_counts_to_shards, layout),
            _MESSAGE_OR_STATS_SCHEMA,
        )
        # Materialize the counts temporarily: they are read twice, but are larger than the model built from them.
        with temporary_folder(spark) as temp_dir:
            counts_df = store(counts_df, f"{temp_dir}/counts")
            stats_df = counts_df.filter(F.isnull("shard")).groupBy("family", "count")
            stats_df = stats_df.agg(
                F.sum("ngrams").alias("ngrams"), F.sum("total").alias("total")
            )
            smoothing = _estimate_smoothing(stats_df, layout.value.n_split)
            folder = qualify_path(spark, save_to) if save_to else new_shared_path(spark)
            messages_df = parcels.partition_by_shard(
                counts_df.filter(F.isnotnull("shard")).select(partial_counts_df.columns)
            )
            shards_df = map_batches(
                messages_df,
                partial(_build_shards, layout, smoothing, folder),
                "shard long",
            )
            if not save_to:
                return cls(folder, layout, smoothing, rare_words_df, store(shards_df))
            # The first write fails if the directory already holds a model; the last write completes the new model.
            rare_words_df.write.parquet(f"{folder}/rare_words")
            stats_df.write.parquet(f"{folder}/tallies")
            layout.value.save(f"{folder}/layout.npz")
            shards_df.write.parquet(f"{folder}/shards")
        return cls.load(spark, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "TrigramModel":
        """Load a model that ``train`` saved to ``folder``."""
        folder = qualify_path(spark, folder)
        layout = spark.sparkContext.broadcast(Layout.load(f"{folder}/layout.npz"))
        stats_df, *model_dfs = (
            spark.read.parquet(f"{folder}/{table}")
            for table in ("tallies", "rare_words", "shards")
        )
        return cls(
            folder,
            layout,
            _estimate_smoothing(stats_df, layout.value.n_split),
            *model_dfs,
        )

    @property
    def train_tokens(self) -> int:
        return self.layout.value.lexicon.n_tokens

    def score(self, docs_df: DataFrame) -> DataFrame:
        """Return doc_id, n_tokens, n_known and two log10 probabilities of the full text for each (doc_id, text) row.

        ``score`` comes from the trigram model, and ``base_score`` from a unigram model with add-0.5 smoothing.
        ``n_known`` is the number of tokens that were seen in training.

        A null or empty text consists of the end token only. Rows are scored independently, even if their ids are null
        or duplicated. Other columns are ignored. Empty input produces empty output.
        """
        texts_df = docs_df.select(
            F.col("doc_id").cast("long"), text_or_empty("text").alias("text")
        )
        base_schema = "doc_id long, n_tokens long, n_known long, base_score double, backoff long, rare array<long>"
        encoded_df = map_batches(
            texts_df,
            partial(_encode_documents, self.layout, self.smoothing),
            f"{base_schema}, ids binary",
        )
        encoded_df = store(
            encoded_df.withColumn("row", F.monotonically_increasing_id())
        )

        requests_df = map_batches(
            encoded_df.select("row", "ids", "rare"),
            partial(_emit_lookup_requests, self.layout),
            NGRAM_MESSAGE_SCHEMA,
        )
        requests_df = parcels.rebalance_by_shard(
            lookup_join(requests_df, self.shards, {"shard": "shard"}, "inner")
        )
        responses_df = map_batches(
            requests_df,
            partial(_serve_lookup_requests, self.layout, self.folder),
            MESSAGE_SCHEMA,
        )
        gains_df = store(
            map_batches(
                parcels.partition_by_shard(responses_df),
                _sum_gains,
                "row long, gain long",
            )
        )

        rare_df = encoded_df.select("row", F.explode("rare").alias("word")).join(
            self.rare_words, "word"
        )
        rare_correction = F.sum(F.log10(F.col("count") / PSEUDO_COUNT + 1))
        rare_df = rare_df.groupBy("row").agg(
            F.count("*").alias("n_rare"), rare_correction.alias("surplus")
        )
        base_score = F.col("base_score") + F.zeroifnull("surplus")
        return (
            encoded_df.join(rare_df, "row", "left")
            .join(gains_df, "row", "left")
            .select(
                "doc_id",
                "n_tokens",
                (F.col("n_known") + F.zeroifnull("n_rare")).alias("n_known"),
                base_score.alias("base_score"),
                (
                    base_score + (F.col("backoff") + F.zeroifnull("gain")) * LOG_UNIT
                ).alias("score"),
            )
        )


def _extract_trigrams(
    ids: np.ndarray, doc_lengths: np.ndarray, lexicon: Lexicon
) -> np.ndarray:
    """Return the trigram ending at each token. Each text is left-padded with two end tokens."""
    end_id = lexicon.ids(np.array([END_ID]))
    second = np.concatenate([end_id, ids[:-1]])
    first = np.concatenate([end_id, second[:-1]])
    first[sizes_to_offsets(doc_lengths)[:-1]] = end_id
    return trigram_keys(first, second, ids)


def _count_trigrams(layout: Broadcast, batches: Batches) -> Batches:
    lexicon = layout.value.lexicon
    n_buckets = np.uint64(lexicon.n_tokens // layout.value.shard_tokens + 1)

    def count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        token_hashes, doc_lengths = tokens(batch["text"])
        trigrams, _, counts = distinct(
            _extract_trigrams(lexicon.ids(token_hashes), doc_lengths, lexicon)
        )
        _, second, third = unpack_word_ids(trigrams)
        # Co-locate all trigrams ending in the same rare word, so that their counts sum to its unigram count.
        buckets = (
            pair_hashes(
                np.where(is_below(third, LONG_ID_MARKER), second, WILDCARD_ID), third
            )
            % n_buckets
        )
        return parcels.pack_ngrams(buckets, trigrams, counts)

    yield from map(count_batch, slice_batches(batches, "text", TEXT_BYTES_PER_BATCH))


def _route_counts_to_shards(layout: Broadcast, batches: Batches) -> Batches:
    """Yield messages with the counts each shard needs, plus stats rows with a null shard."""

    def build_output_tables(trigrams: np.ndarray, counts: np.ndarray) -> list[pa.Table]:
        shards = layout.value.shards(trigrams)
        replicas, stats = _count_lower_order_ngrams(
            layout.value, shards, trigrams, counts
        )
        payloads = [
            payload
            for payload in ((shards, trigrams, counts), replicas)
            if len(payload[0])
        ]
        return [
            *(pa.table(parcels.pack_ngrams(*payload)) for payload in payloads),
            stats,
        ]

    for _, trigrams, counts in parcels.totals(batches):
        yield from pa.concat_tables(
            build_output_tables(trigrams, counts), promote_options="default"
        ).to_batches()


def _count_lower_order_ngrams(
    layout: Layout, shards: np.ndarray, trigrams: np.ndarray, counts: np.ndarray
) -> tuple[list[np.ndarray], pa.Table]:
    """Return per-shard replicas of the trigrams' lower-order n-grams, and the trigram and bigram count statistics.

    A shard needs the split-word bigrams that it stores or backs off to, and the rare words that end its n-grams.
    """
    bigrams, bigram_indices, continuation_counts = distinct(bigram_keys(trigrams))
    split_mask = layout.is_split(bigrams)
    families = np.where(split_mask, unpack_word_ids(bigrams)[1], _OTHER_BIGRAMS)
    stats = pa.concat_tables(
        [
            _build_count_stats(families, continuation_counts),
            _build_count_stats(_TRIGRAMS, counts),
        ]
    )
    word_ids, word_indices = np.unique(unpack_word_ids(bigrams)[2], return_inverse=True)
    word_counts = np.bincount(word_indices[bigram_indices], counts).astype(np.int64)
    shards = np.append(shards, layout.shards(bigrams[split_mask]))
    bigram_indices = np.append(bigram_indices, np.flatnonzero(split_mask))
    bigram_replicas = _replicate_to_shards(
        shards, bigram_indices, split_mask, bigrams, continuation_counts
    )
    unigram_replicas = _replicate_to_shards(
        shards,
        word_indices[bigram_indices],
        ~is_below(word_ids, LONG_ID_MARKER),
        trigram_keys(WILDCARD_ID, WILDCARD_ID, word_ids),
        word_counts,
    )
    return [
        np.concatenate(pair) for pair in zip(bigram_replicas, unigram_replicas)
    ], stats


def _replicate_to_shards(
    shards: np.ndarray,
    ngram_indices: np.ndarray,
    replicate_mask: np.ndarray,
    ngrams: np.ndarray,
    counts: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return the shard, key and count of each n-gram in ``replicate_mask``, once per shard that references it."""
    reference_mask = replicate_mask[ngram_indices]
    n_shards = shards.max() + 1
    pair_keys = np.sort(
        ngram_indices[reference_mask] * n_shards + shards[reference_mask]
    )
    ngram_indices, shards = np.divmod(pair_keys[run_starts(pair_keys)], n_shards)
    return shards, ngrams[ngram_indices], counts[ngram_indices]


def _build_count_stats(families: np.ndarray | int, counts: np.ndarray) -> pa.Table:
    bins = (families - _TRIGRAMS) * COUNT_CAP + np.minimum(counts, COUNT_CAP) - 1
    n_ngrams = np.bincount(bins)
    totals = np.bincount(bins, counts).astype(np.int64)
    nonempty_bins = np.flatnonzero(n_ngrams)
    columns = (
        nonempty_bins // COUNT_CAP + _TRIGRAMS,
        nonempty_bins % COUNT_CAP + 1,
        n_ngrams[nonempty_bins],
        totals[nonempty_bins],
    )
    return pa.table(list(columns), names=["family", "count", "ngrams", "total"])


def _estimate_smoothing(stats_df: DataFrame, n_split: int) -> Smoothing:
    """Estimate smoothing parameters from corpus-wide count statistics, which have at most five rows per split word."""
    stats = stats_df.toArrow().sort_by(
        [("family", "ascending"), ("count", "ascending")]
    )
    families, counts, n_ngrams, totals = (
        stats[name].to_numpy() for name in ("family", "count", "ngrams", "total")
    )
    trigram_discounts, bigram_discounts = (
        estimate_discounts(counts[mask], n_ngrams[mask])
        for mask in (families == _TRIGRAMS, families != _TRIGRAMS)
    )
    split_mask, discount_mass = (
        families >= 0,
        n_ngrams * bigram_discounts[np.minimum(counts, 3) - 1],
    )
    totals, discount_mass = (
        np.bincount(families[split_mask], values[split_mask], n_split)
        for values in (totals, discount_mass)
    )
    return Smoothing(
        trigram_discounts, bigram_discounts, totals, discount_mass / totals
    )


def _build_shards(
    layout: Broadcast, smoothing: Smoothing, folder: str, batches: Batches
) -> Batches:
    for shard, ngrams, counts in parcels.totals(batches):
        unigram_mask = unpack_word_ids(ngrams)[1] == WILDCARD_ID
        unigram_prob_fn = partial(
            _unigram_probabilities,
            layout.value.lexicon,
            unpack_word_ids(ngrams)[2][unigram_mask],
            counts[unigram_mask],
        )
        ngrams = ngrams.compress(~unigram_mask, axis=0)
        counts = counts[~unigram_mask]
        replica_mask = layout.value.shards(ngrams) != shard
        Trie.estimate(ngrams, counts, unigram_prob_fn, smoothing, replica_mask).save(
            _shard_file(folder, shard)
        )
        yield pa.record_batch({"shard": [shard]})


def _unigram_probabilities(
    lexicon: Lexicon, rare_ids: np.ndarray, rare_counts: np.ndarray, ids: np.ndarray
) -> np.ndarray:
    """Return the unigram probability of each id. ``rare_ids`` must be sorted and include every rare id in ``ids``."""
    masses = np.empty(len(ids))
    common_mask = is_below(ids, LONG_ID_MARKER)
    rare_indices = np.searchsorted(
        rare_ids.view(np.uint64), ids[~common_mask].view(np.uint64)
    )
    masses[common_mask], masses[~common_mask] = (
        lexicon.masses[ids[common_mask]],
        rare_counts[rare_indices] + PSEUDO_COUNT,
    )
    return masses / lexicon.total_mass


def _shard_file(folder: str, shard: int) -> str:
    return f"{folder}/trie/shard-{shard}.arrow"


def _encode_documents(
    layout: Broadcast, smoothing: Smoothing, batches: Batches
) -> Batches:
    """Encode each text as short ids and compute its base score, treating ``rare`` words as unknown until looked up.

    ``backoff`` sums the log back-off weights of the split words. Every token counts as a context: each one precedes
    the next, and the end token serves as the context of the first.
    """
    lexicon = layout.value.lexicon
    unigram_log_probs = np.log10(
        np.append(lexicon.masses, PSEUDO_COUNT) / lexicon.total_mass
    )
    log_backoffs = np.append(to_log_units(smoothing.backoffs), 0)
    for batch in slice_batches(batches, "text", TEXT_BYTES_PER_BATCH):
        token_hashes, doc_lengths = tokens(batch["text"])
        ids = lexicon.ids(token_hashes)
        offsets = sizes_to_offsets(doc_lengths)
        rare_mask = ~is_below(ids, LONG_ID_MARKER)
        ids[rare_mask] = len(lexicon.common)
        rare_offsets = sizes_to_offsets(rare_mask)[offsets]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": doc_lengths,
                "n_known": doc_lengths - np.diff(rare_offsets),
                "base_score": np.add.reduceat(unigram_log_probs[ids], offsets[:-1]),
                "backoff": np.add.reduceat(
                    log_backoffs[np.minimum(ids, len(log_backoffs) - 1)], offsets[:-1]
                ),
                "rare": pa.ListArray.from_arrays(rare_offsets, token_hashes[rare_mask]),
                "ids": to_binary(offsets, ids.astype("<i4")),
            }
        )


def _emit_lookup_requests(layout: Broadcast, batches: Batches) -> Batches:
    for batch in slice_batches(batches, "ids", _ID_BYTES_PER_BATCH):
        yield parcels.pack_ngrams(*_build_lookup_keys(layout.value, batch))


def _build_lookup_keys(layout: Layout, batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Return the shard, key and row id of every trigram and split-word bigram in a batch of encoded texts."""
    offsets, ids = from_binary(batch["ids"])
    doc_lengths = np.diff(offsets) // 4
    ids = ids.view("<i4").astype(np.int64)
    ids[ids == len(layout.lexicon.common)] = layout.lexicon.ids(
        batch["rare"].flatten().to_numpy()
    )
    ngrams = _extract_trigrams(ids, doc_lengths, layout.lexicon)
    row_ids = np.repeat(batch["row"].to_numpy(), doc_lengths)
    split_mask = layout.is_split(ngrams)
    ngrams = np.concatenate([ngrams, bigram_keys(ngrams[split_mask])])
    return layout.shards(ngrams), ngrams, np.append(row_ids, row_ids[split_mask])


def _serve_lookup_requests(layout: Broadcast, folder: str, batches: Batches) -> Batches:
    """Look up the requested n-grams in each shard and sum their log gains per document.

    Only split-word bigrams are requested separately; all other bigrams are derived from the trigrams.
    """
    for shard, ngrams, row_ids in parcels.unpack(batches):
        trie = Trie.mapped(_shard_file(folder, shard))
        unsplit_mask = ~layout.value.is_split(ngrams)
        gains = trie.gains(ngrams)
        gains[unsplit_mask] += trie.gains(bigram_keys(ngrams[unsplit_mask]))
        row_gains = pa.table({"row": row_ids, "gain": gains})
        row_gains = (
            row_gains.group_by("row", use_threads=False)
            .aggregate([("gain", "sum")])
            .sort_by("row")
        )
        row_ids = row_gains["row"].to_numpy()
        yield parcels.pack(
            row_ids // _ROWS_PER_SUM, row_ids, row_gains["gain_sum"].to_numpy()
        )


def _sum_gains(batches: Batches) -> Batches:
    for _, row_ids, gains in parcels.totals(batches):
        yield pa.record_batch({"row": row_ids, "gain": gains})

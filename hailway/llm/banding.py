"""Near-duplicate clustering for any MinHash variant, using LSH banding followed by exact verification.

Exact duplicates are treated as one text. Texts whose signatures match on a band share a bucket, and buckets with
the same minimum text hash form a neighbourhood. Each task verifies a size-bounded tile of a neighbourhood and emits
at most one edge per text instead of all matching pairs. A neighbourhood that spans multiple tiles is first verified
tile by tile, with its most central text replicated to each; only the texts left outside its largest cluster are then
compared with all the others. The cost is therefore linear in the number of near-duplicates of a text, and every pair
that shares a band is verified unless it is already connected.
"""

from functools import partial
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hailway.llm.arrays import sizes_to_offsets, find_runs, mix64
from hailway.llm.components import connected_components, min_component_labels
from hailway.llm.frames import (
    wrap_documents,
    doc_sort_key,
    deduplicate_flagged_rows,
    text_or_empty,
    store,
    store_compacted,
)
from hailway.llm.tasks import Batches, map_batches, slice_batches
from hailway.operators.joins import lookup_join

TILE_BYTES = 4 * 2**20

_LEAST_TEXT_BYTES = 4096
_SIGNED_BYTES_AT_ONCE = 2**19
_MATRIX_CELLS = 2**22


class Sketch(Protocol):
    """Interface for converting texts to sets, and to signatures that match where two sets sample the same element."""

    bands: int

    def signatures(self, texts: pa.Array) -> np.ndarray:
        """Return one row of unsigned integers per text, with the same number of values in each band."""

    def members(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the set elements of all texts as parallel arrays of text indices and element hashes."""


def assign_duplicate_clusters(
    docs: DataFrame, sketch: Sketch, threshold: float, tile_bytes: int = TILE_BYTES
) -> DataFrame:
    """Add ``class_id``, the lowest id in each connected component of similar documents, and ``class_size``."""
    clustered = lookup_join(
        wrap_documents(docs),
        _build_clusters(docs, sketch, threshold, tile_bytes),
        {"digest": "digest"},
    )
    row = (
        F.col("row")
        .withField("class_id", F.coalesce("keeper.doc_id", "doc_id"))
        .withField("class_size", F.coalesce("class_size", F.lit(1)))
    )
    return clustered.select(row.alias("row")).select("row.*")


def deduplicate_documents(
    docs: DataFrame, sketch: Sketch, threshold: float, tile_bytes: int = TILE_BYTES
) -> DataFrame:
    """Keep one unmodified row per cluster, choosing the lowest id (nulls last) and breaking ties by digest."""
    clusters = _build_clusters(docs, sketch, threshold, tile_bytes)
    clustered = lookup_join(wrap_documents(docs), clusters, {"digest": "digest"})
    is_canonical = F.col("keeper.doc_id").eqNullSafe(F.col("doc_id")) & (
        F.col("keeper.digest") == F.col("digest")
    )
    deduplicated = clustered.filter(F.isnull("keeper") | is_canonical)
    has_duplicates = F.col("keeper.rows") > 1
    if not clusters.filter(has_duplicates).isEmpty():
        deduplicated = deduplicate_flagged_rows(
            deduplicated, ["digest"], has_duplicates
        )
    return deduplicated.select("row.*")


def _build_clusters(
    docs: DataFrame, sketch: Sketch, threshold: float, tile_bytes: int
) -> DataFrame:
    """Map each ``digest`` in a multi-row cluster to the cluster's canonical record (``keeper``) and ``class_size``."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    rows = wrap_documents(docs).select(
        F.col("doc_id").cast("long"), "digest", text_or_empty("row.text").alias("text")
    )
    hashed = map_batches(
        rows,
        partial(_compute_band_hashes, sketch),
        "doc_id long, digest binary, size int, buckets array<long>",
    )
    sketch_aggs = [F.first(name).alias(name) for name in ("size", "buckets")]
    texts = store(
        hashed.groupBy("digest", "doc_id")
        .agg(F.count("*").alias("rows"), *sketch_aggs)
        .groupBy("digest")
        .agg(
            F.min(doc_sort_key("digest", "rows")).alias("keeper"),
            F.sum("rows").alias("class_size"),
            *sketch_aggs,
        )
    )
    candidates = _find_candidates(texts)
    candidate_keys = candidates.select("doc_id", "digest")
    bodies = lookup_join(
        rows,
        candidate_keys,
        {"doc_id": "doc_id", "digest": "digest"},
        "inner",
        nulls_match=True,
    )
    verify = partial(
        _verified_links,
        store(bodies.select("digest", "text").distinct()),
        sketch,
        threshold,
    )

    members = _assign_blocks(
        candidates.withColumn("neighbourhood", F.explode("neighbourhoods")), tile_bytes
    )
    tile_ids = F.when(
        F.col("digest") == F.col("centre"), _index_sequence("blocks")
    ).otherwise(F.array("block"))
    components = connected_components(
        verify(members.withColumn("tile", F.explode(tile_ids)))
    )
    multi_block_members = members.filter(F.col("blocks") > 1)
    if not multi_block_members.isEmpty():
        extra_edges = verify(
            _build_remaining_tiles(multi_block_members, components, tile_bytes)
        )
        components = connected_components(
            components.toDF("node", "other").union(extra_edges)
        )

    texts = texts.select("digest", "keeper", "class_size").join(
        components, F.col("digest") == F.col("node"), "left"
    )
    texts = texts.filter(F.isnotnull("component") | (F.col("class_size") > 1))
    texts = texts.withColumn("component", F.coalesce("component", "digest"))
    totals = texts.groupBy("component").agg(
        F.min("keeper").alias("keeper"), F.sum("class_size").alias("class_size")
    )
    clusters = lookup_join(
        texts.select("digest", "component"),
        store_compacted(totals),
        {"component": "component"},
    )
    return store_compacted(clusters)


def _compute_band_hashes(sketch: Sketch, batches: Batches) -> Batches:
    for batch in slice_batches(batches, "text", _SIGNED_BYTES_AT_ONCE):
        signatures = sketch.signatures(batch["text"]).astype(np.uint64)
        salted = mix64(signatures ^ mix64(np.arange(signatures.shape[1])))
        band_hashes = (
            salted.reshape(len(batch) * sketch.bands, -1).sum(axis=1).view(np.int64)
        )
        buckets = pa.ListArray.from_arrays(
            np.arange(len(batch) + 1) * sketch.bands, band_hashes
        )
        size = pc.binary_length(batch["text"]).cast(pa.int32())
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "digest": batch["digest"],
                "size": size,
                "buckets": buckets,
            }
        )


def _find_candidates(texts: DataFrame) -> DataFrame:
    """Return texts that share a bucket, with their ``neighbourhoods`` and total shared bucket size (``company``)."""
    weight = F.greatest("size", F.lit(_LEAST_TEXT_BYTES)).alias("weight")
    entries = texts.select(
        "digest", "keeper.doc_id", weight, F.explode("buckets").alias("bucket")
    )
    buckets = entries.groupBy("bucket").agg(
        F.min(F.xxhash64("digest")).alias("neighbourhood"), F.count("*").alias("n")
    )
    return store_compacted(
        lookup_join(
            entries,
            store_compacted(buckets.filter(F.col("n") > 1)),
            {"bucket": "bucket"},
            "inner",
        )
        .groupBy("digest", "doc_id", "weight")
        .agg(
            F.collect_set("neighbourhood").alias("neighbourhoods"),
            F.sum("n").alias("company"),
        )
    )


def _assign_blocks(members: DataFrame, tile_bytes: int) -> DataFrame:
    """Hash-partition each neighbourhood into ``blocks`` of about ``tile_bytes`` and assign each text a ``block``.

    In multi-block neighbourhoods, ``centre`` is the text with the highest ``company``, which among near-duplicates
    is typically the original.
    """
    block_counts = members.groupBy("neighbourhood").agg(
        F.ceil(F.sum("weight") / tile_bytes).alias("blocks"),
        F.max(F.struct("company", "digest"))["digest"].alias("centre"),
    )
    oversized = store_compacted(block_counts.filter(F.col("blocks") > 1))
    members = lookup_join(
        members, oversized, {"neighbourhood": "neighbourhood"}
    ).fillna(1, "blocks")
    return members.withColumn(
        "block", F.pmod(F.xxhash64("neighbourhood", "digest"), "blocks")
    )


def _build_remaining_tiles(
    members: DataFrame, components: DataFrame, tile_bytes: int
) -> DataFrame:
    """Build tiles that pair each text outside its neighbourhood's largest cluster with every block."""
    members = members.drop("neighbourhoods", "centre").join(
        components, F.col("digest") == F.col("node"), "left"
    )
    members = store_compacted(
        members.withColumn("component", F.coalesce("component", "digest"))
    )
    component_sizes = members.groupBy("neighbourhood", "component").count()
    largest = component_sizes.groupBy("neighbourhood").agg(
        F.max_by("component", "count").alias("largest")
    )
    remaining = lookup_join(
        members, store_compacted(largest), {"neighbourhood": "neighbourhood"}
    )
    remaining = remaining.filter(F.col("component") != F.col("largest"))
    remaining = _assign_blocks(
        remaining.withColumnRenamed("blocks", "columns"), tile_bytes
    )
    grid_heights = store_compacted(
        remaining.select("neighbourhood", F.col("blocks").alias("rows")).distinct()
    )
    row_members = remaining.withColumns(
        {"row": F.col("block"), "column": F.explode(_index_sequence("columns"))}
    )
    column_members = lookup_join(
        members, grid_heights, {"neighbourhood": "neighbourhood"}, "inner"
    )
    column_members = column_members.withColumns(
        {"row": F.explode(_index_sequence("rows")), "column": F.col("block")}
    )
    output_cols = ["neighbourhood", F.xxhash64("row", "column").alias("tile"), "digest"]
    return (
        row_members.select(output_cols)
        .union(column_members.select(output_cols))
        .distinct()
    )


def _index_sequence(count: str) -> Column:
    return F.sequence(F.lit(0), F.col(count) - 1)


def _verified_links(
    bodies: DataFrame, sketch: Sketch, threshold: float, tiles: DataFrame
) -> DataFrame:
    def verify_tile(tile: pa.Table) -> pa.Table:
        set_ids, members = sketch.members(tile["text"].combine_chunks())
        is_similar = _jaccard_matrix(len(tile), set_ids, members) >= threshold
        roots = min_component_labels(len(tile), *np.nonzero(np.triu(is_similar, 1)))
        non_roots = np.flatnonzero(roots != np.arange(len(tile)))
        return pa.table(
            {
                "node": tile["digest"].take(non_roots),
                "other": tile["digest"].take(roots[non_roots]),
            }
        )

    tile_texts = tiles.select("neighbourhood", "tile", "digest").join(bodies, "digest")
    return tile_texts.groupBy("neighbourhood", "tile").applyInArrow(
        verify_tile, "node binary, other binary"
    )


def _jaccard_matrix(
    n_sets: int, set_ids: np.ndarray, members: np.ndarray
) -> np.ndarray:
    """Compute exact pairwise Jaccard similarity from the incidence matrix of elements shared by two or more sets."""
    order = np.argsort(members)
    _, doc_freqs = find_runs(members[order])
    doc_ids = set_ids[order][np.repeat(doc_freqs > 1, doc_freqs)]
    doc_freqs = doc_freqs[doc_freqs > 1]
    offsets = sizes_to_offsets(doc_freqs)
    chunk_size = max(_MATRIX_CELLS // n_sets, 1)
    intersections = np.zeros((n_sets, n_sets))
    for start in range(0, len(doc_freqs), chunk_size):
        counts = doc_freqs[start : start + chunk_size]
        incidence = np.zeros((len(counts), n_sets), np.float32)
        incidence[
            np.repeat(np.arange(len(counts)), counts),
            doc_ids[offsets[start] : offsets[start + len(counts)]],
        ] = 1
        intersections += incidence.T @ incidence
    sizes = np.bincount(set_ids, minlength=n_sets)
    return intersections / (sizes[:, None] + sizes - intersections)

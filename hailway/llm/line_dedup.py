"""Exact and near-duplicate line removal with a segment-partition edit similarity join, using only DataFrame functions.

Exact duplicates are found by grouping. For the distinct lines, ``segment_index`` generates candidate groups, and a
banded bit-parallel edit distance verifies the matches.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hailway.llm.edit_distance import edit_distance
from hailway.llm.frames import (
    WORD_PATTERN,
    wrap_documents,
    digest,
    doc_sort_key,
    let,
    store,
    store_compacted,
)
from hailway.llm.segment_index import find_candidate_groups
from hailway.operators.joins import lookup_join
from hailway.session import get_shuffle_partitions

# Up to this many tiles per side, replicating a line across its tiles is cheaper than reindexing it.
_TILES_BEFORE_SPLIT = 4


def dedup_lines(
    docs: DataFrame, max_edits: int = 2, min_chars: int = 20, tile_lines: int = 256
) -> DataFrame:
    """Remove from each ``text`` the lines that are within ``max_edits`` edits of an earlier line in the corpus.

    Lines are split on line feeds and ordered by ``doc_id`` (nulls last), then by position. Lines shorter than
    ``min_chars`` code points would match too many others, so they only match exact duplicates. Lines with no words
    are always kept. Large groups of lines that share a segment are split on their remaining text while that saves
    comparisons. Each group is then compared in tiles of about ``tile_lines`` lines per side, so no single task holds
    a large group.

    Returns every row with the updated ``text`` and a ``removed_lines`` count, which replaces any existing column of
    that name. Other columns pass through. Null and empty texts are unchanged, and a text with all its lines removed
    becomes empty. Different texts with the same id are ordered by digest. Rows with the same id and text are treated
    as one document and get the same result. Empty input produces empty output.
    """
    if min_chars <= max_edits:
        raise ValueError(
            f"lines of {min_chars} characters can't be cut into {max_edits + 1} segments"
        )
    rows = wrap_documents(docs)
    lines = rows.select(
        "doc_id",
        "digest",
        F.posexplode(F.split("row.text", "\n")).alias("place", "line"),
    )
    lines = lines.filter(F.col("line").rlike(WORD_PATTERN)).withColumn(
        "order", doc_sort_key("digest", "place")
    )

    # Group by the hash first so the sort-based aggregation can avoid comparing full strings.
    by_line = lines.groupBy(F.xxhash64("line").alias("line_hash"), "line")
    distinct_lines = store(
        by_line.agg(F.min("order").alias("first"), F.count("*").alias("copies"))
    )
    eligible_lines = distinct_lines.filter(F.substring("line", min_chars, 1) != "")
    candidate_groups = find_candidate_groups(
        eligible_lines, max_edits, _TILES_BEFORE_SPLIT * tile_lines
    )
    near_dups = _find_near_duplicate_lines(candidate_groups, max_edits, tile_lines)
    exact_dups = distinct_lines.filter(F.col("copies") > 1).select(
        digest(F.col("line")).alias("line_digest"), "first"
    )
    duplicates = (
        exact_dups.unionByName(near_dups, allowMissingColumns=True)
        .groupBy("line_digest")
        .agg(F.when(F.every(F.isnotnull("first")), F.min("first")).alias("stays_at"))
    )
    occurrences = lines.withColumn("line_digest", digest(F.col("line")))
    removals = (
        lookup_join(
            occurrences,
            store_compacted(duplicates),
            {"line_digest": "line_digest"},
            "inner",
        )
        .filter(~F.col("order").eqNullSafe(F.col("stays_at")))
        .groupBy("doc_id", "digest")
        .agg(F.collect_set("place").alias("removed"))
    )
    joined = lookup_join(
        rows,
        store_compacted(removals),
        {"doc_id": "doc_id", "digest": "digest"},
        nulls_match=True,
    )
    text = F.col("row.text")
    removed = F.col("removed")
    cleaned_row = (
        F.col("row")
        .withField(
            "text",
            F.when(F.isnull(removed), text).otherwise(_remove_lines(text, removed)),
        )
        .withField("removed_lines", F.zeroifnull(F.array_size(removed)).cast("long"))
    )
    return joined.select(cleaned_row.alias("row")).select("row.*")


def _find_near_duplicate_lines(
    candidates: DataFrame, max_edits: int, tile_lines: int
) -> DataFrame:
    """Return the ``line_digest`` of each line within ``max_edits`` of a line with an earlier ``first`` occurrence."""
    num_tiles = F.ceil(F.col("n_lines") / tile_lines)
    tile_keys = ["key", "row", "column"]
    assigned_tile = F.pmod("line_hash", num_tiles)
    all_tiles = F.explode(F.sequence(F.lit(0), num_tiles - 1))

    def build_side(name: str, row: Column, column: Column) -> DataFrame:
        entry = F.struct("line", "first", "indexed", "bigrams").alias(name)
        tiled = candidates.select(
            "key", row.alias("row"), column.alias("column"), entry
        )
        # Set the partition count explicitly: a tile takes far more compute than its data size suggests to Spark.
        return tiled.repartition(
            get_shuffle_partitions(candidates.sparkSession), *tile_keys
        )

    later = build_side("later", assigned_tile, all_tiles)
    earlier = build_side("earlier", all_tiles, assigned_tile)
    # Each edit removes at most two bigrams from a line and adds at most two.
    prefilter = (
        (
            F.bit_count(F.col("later.bigrams").bitwiseXOR(F.col("earlier.bigrams")))
            <= 4 * max_edits
        )
        & (F.col("later.indexed") | F.col("earlier.indexed"))
        & (F.col("earlier.first") < F.col("later.first"))
    )
    is_match = F.when(
        prefilter, edit_distance(F.col("later.line"), F.col("earlier.line"), max_edits)
    ).isNotNull()
    same_tile = [F.col(f"l.{name}") == F.col(f"e.{name}") for name in tile_keys]
    # A semi join stops at each line's first match and never materializes the pairs.
    matched = later.alias("l").join(
        earlier.alias("e").hint("merge"), [*same_tile, is_match], "left_semi"
    )
    return matched.select(digest(F.col("later.line")).alias("line_digest"))


def _remove_lines(text: Column, positions: Column) -> Column:
    def concat_remaining_lines(lines: Column) -> Column:
        remaining_positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), positions
        )
        return F.concat_ws(
            "\n", F.transform(remaining_positions, lambda position: lines[position])
        )

    return let(F.split(text, "\n"), concat_remaining_lines)

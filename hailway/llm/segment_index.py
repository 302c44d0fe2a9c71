"""Build small candidate groups such that any two lines within k edits share a group, using only DataFrame functions.

If a line is split into k + 1 segments, any k edits leave at least one segment intact. Each distinct line is therefore
indexed by its segments, and probes the index with the substrings that could be a segment of a line of similar length
(Li, Deng, Wang and Feng, "Pass-Join", 2011). This step shuffles only hashes; text is joined back only for matches.

Lines generated from the same template all share a segment without being near duplicates. However, the edits between
two lines fall outside their intact segment and outside their common prefix and suffix. Oversized groups are therefore
split by stripping those parts and re-indexing the remainders, until the groups are small.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hailway.llm.edit_distance import bigram_parities, common_prefix_length
from hailway.llm.frames import char_count, char_slice, store, store_compacted
from hailway.operators.joins import lookup_join

_LINE_COLUMNS = ["line_hash", "line", "first", "bigrams"]
_ENTRY_COLUMNS = [*_LINE_COLUMNS, "key", "indexed", "n_lines"]


def find_candidate_groups(lines: DataFrame, max_edits: int, crowd: int) -> DataFrame:
    """Return each distinct line (line_hash, line, first) with its ``bigrams``, once per candidate group ``key``.

    ``n_lines`` is the group size, at least two. Any two lines within ``max_edits`` share a group in which at least one
    of them is ``indexed``. A group exceeds the size limit ``crowd`` only if splitting it wouldn't save comparisons.
    """
    entries = _group_by_shared_segment(lines, max_edits)
    finalized = []
    while True:
        finalized.append(entries.filter(F.col("n_lines") <= crowd))
        oversized = entries.filter(F.col("n_lines") > crowd)
        if oversized.isEmpty():
            return reduce(
                DataFrame.union, [df.select(_ENTRY_COLUMNS) for df in finalized]
            )
        entries, unsplit = _split_oversized_groups(oversized, max_edits)
        finalized.append(unsplit)


def _group_by_shared_segment(lines: DataFrame, max_edits: int) -> DataFrame:
    """Group full lines by shared segment, adding ``rest``: the line with the group's segment removed."""
    encoded = lines.withColumn("utf32", F.encode("line", "UTF-32"))
    keyed = store(
        encoded.select(
            "line_hash", _segment_keys(F.col("utf32"), max_edits).alias("keys")
        )
    )
    keyed = keyed.select("line_hash", F.posexplode("keys").alias("number", "key"))
    keyed = keyed.withColumn("indexed", F.col("number") <= max_edits)
    hits = lookup_join(
        keyed, _find_shared_keys(keyed), {"key": "key"}, "inner"
    ).groupBy("line_hash")
    hits = store_compacted(
        hits.agg(
            F.collect_list(F.struct("key", "number", "indexed", "n_lines")).alias(
                "hits"
            )
        )
    )
    matched = lookup_join(lines, hits, {"line_hash": "line_hash"}, "inner")
    entries = store(
        matched.withColumn("bigrams", bigram_parities(F.col("line")))
    ).select(*_LINE_COLUMNS, F.inline("hits"))
    return _with_remainder(entries, "line", max_edits)


def _split_oversized_groups(
    oversized: DataFrame, max_edits: int
) -> tuple[DataFrame, DataFrame]:
    """Split oversized groups, returning the entries of the new subgroups and those of the groups left unsplit.

    A group is left unsplit if its remainders are too short to segment, or if its subgroups would produce more
    candidate pairs than it does, e.g. when its lines are near duplicates with widely scattered edits.
    """
    members = oversized.groupBy("key", "n_lines", *_LINE_COLUMNS, "rest").agg(
        F.some("indexed").alias("indexed")
    )
    trimmed = lookup_join(
        members, _common_affix_lengths(oversized), {"key": "key"}, "inner"
    )
    trimmed_text = F.substring(
        "rest", F.col("head") + 1, F.length("rest") - F.col("head") - F.col("tail")
    )
    trimmed = store(
        trimmed.withColumn("core", trimmed_text).drop("rest", "head", "tail")
    )
    is_splittable = F.col("shortest_core") > max_edits

    keyed = (
        trimmed.filter(is_splittable)
        .withColumnsRenamed({"key": "parent", "n_lines": "parent_lines"})
        .withColumn("utf32", F.encode("core", "UTF-32"))
        .select(
            "*",
            F.posexplode(_segment_keys(F.col("utf32"), max_edits)).alias(
                "number", "segment"
            ),
        )
        .withColumn("key", F.xxhash64("parent", "segment"))
        .withColumn("indexed", F.col("indexed") & (F.col("number") <= max_edits))
    )
    subgroups = _find_shared_keys(keyed, "parent", "parent_lines")
    size_ratio = F.col("n_lines") / F.col("parent_lines")
    # A segment shared by nearly all lines is template text. Its subgroup is no smaller, but the next pass strips it.
    is_template = 1 - size_ratio < 0.5 / (max_edits + 1)
    pair_ratios = (
        subgroups.filter(~is_template)
        .groupBy("parent")
        .agg(F.sum(size_ratio * size_ratio).alias("share"))
    )
    no_gain_keys = pair_ratios.filter(F.col("share") > 1).select(
        F.col("parent").alias("key")
    )
    unsplit_keys = store_compacted(
        no_gain_keys.union(trimmed.filter(~is_splittable).select("key").distinct())
    )

    retained = lookup_join(
        subgroups, unsplit_keys.withColumn("whole", F.lit(True)), {"key": "parent"}
    ).filter(F.isnull("whole"))
    entries = lookup_join(
        keyed, retained.select("key", "n_lines"), {"key": "key"}, "inner"
    )
    entries = store(
        _with_remainder(entries, "core", max_edits).select(*_ENTRY_COLUMNS, "rest")
    )
    return entries, lookup_join(trimmed, unsplit_keys, {"key": "key"}, "inner")


def _find_shared_keys(keyed: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each indexed ``key`` shared by at least two lines, with its count as ``n_lines``."""
    counts = keyed.groupBy("key", *extra_columns).agg(
        F.count("*").alias("n_lines"), F.some("indexed").alias("in_index")
    )
    return store_compacted(
        counts.filter(F.col("in_index") & (F.col("n_lines") > 1)).drop("in_index")
    )


def _common_affix_lengths(entries: DataFrame) -> DataFrame:
    """Compute the common prefix (``head``) and suffix (``tail``) lengths of each group's remainders, in code points.

    ``shortest_core`` is the minimum length left after stripping both. The common prefix of a group equals that of its
    lexicographically smallest and largest strings.
    """
    remainder = F.col("rest")
    reversed_remainder = F.reverse("rest")
    lengths = entries.groupBy("key").agg(
        common_prefix_length(F.min(remainder), F.max(remainder)).alias("head"),
        common_prefix_length(
            F.min(reversed_remainder), F.max(reversed_remainder)
        ).alias("tail"),
        F.min(F.length(remainder)).alias("shortest"),
    )
    remaining_len = F.col("shortest") - F.col("head")
    suffix_len = F.least("tail", remaining_len)
    return store_compacted(
        lengths.withColumns(
            {"tail": suffix_len, "shortest_core": remaining_len - suffix_len}
        ).drop("shortest")
    )


def _with_remainder(entries: DataFrame, text_column: str, max_edits: int) -> DataFrame:
    """Add ``rest``: each entry's ``text_column`` without the substring covered by the probe at index ``number``."""
    probe = F.lit([list(probe) for probe in _probes(max_edits)])[F.col("number")]
    start, length = _segment_bounds(
        F.length(text_column) - probe[0], probe[1], max_edits
    )
    return entries.withColumn(
        "rest", F.overlay(text_column, F.lit(""), start + probe[2] + 1, length)
    )


def _segment_keys(utf32: Column, max_edits: int) -> Column:
    """Return a key for each of ``_probes``: a hash of the indexed text's length, segment index and substring."""

    def hash_probe(length_diff: int, segment_idx: int, shift: int) -> Column:
        n_chars = char_count(utf32) - length_diff
        start, length = _segment_bounds(n_chars, segment_idx, max_edits)
        return F.xxhash64(
            n_chars, F.lit(segment_idx), char_slice(utf32, start + shift, length)
        )

    return F.array(*[hash_probe(*probe) for probe in _probes(max_edits)])


def _probes(max_edits: int) -> list[tuple[int, int, int]]:
    """Return (length_diff, segment_idx, shift) for a text's own segments, followed by the segments it looks up.

    ``length_diff`` is how much shorter the indexed text is. Some intact segment i has at most i edits before it and
    ``max_edits`` - i after it, so only a few positions need to be probed.
    """
    segment_indices = range(max_edits + 1)
    lookup_probes = [
        (length_diff, segment_idx, shift)
        for length_diff in segment_indices
        for segment_idx in segment_indices
        for shift in range(-segment_idx, segment_idx + 1)
        if abs(length_diff - shift) <= max_edits - segment_idx
        and (length_diff, shift) != (0, 0)
    ]
    return [(0, segment_idx, 0) for segment_idx in segment_indices] + lookup_probes


def _segment_bounds(
    n_chars: Column, segment_idx: Column | int, max_edits: int
) -> tuple[Column, Column]:
    """Return the start and length of a segment in a text of ``n_chars`` code points."""
    start, end = (
        (n_chars * boundary / (max_edits + 1)).cast("int")
        for boundary in (segment_idx, segment_idx + 1)
    )
    return start, end - start

"""Source mixing to target weights with pivotal sampling (dependent rounding), using only DataFrame functions.

At a sampling rate of 1.4, each document in a source is included once, and a second time with probability 0.4.
Independent draws would let the source's total drift. Instead, pairs of undecided documents transfer probability until
one reaches 0 or 1, preserving each document's expectation and their combined word count (Deville and Tillé,
"Unequal probability sampling without replacement through a splitting method", 1998). Each small group leaves one
document undecided. These are regrouped at the next level of a tree reduction until only one remains per source.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hailway.llm.frames import (
    digest,
    deduplicate_flagged_rows,
    text_or_empty,
    repeat_rows,
    store,
    words,
)
from hailway.operators.joins import lookup_join

Weights = Callable[[Column], Column]


def named_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Weights:
    """Assign weights by source name, using ``default`` for unlisted sources."""
    if min(default, *weights.values(), 0) < 0:
        raise ValueError("weights can't be negative")
    return lambda source: F.coalesce(
        *[F.when(source.eqNullSafe(name), weight) for name, weight in weights.items()],
        F.lit(default)
    )


def cyclic_weights(cycle: Sequence[float]) -> Weights:
    """Assign the weights in ``cycle`` round-robin to the sources, sorted by code point with nulls last."""

    def get_weight(source: Column) -> Column:
        rank = F.row_number().over(Window.orderBy(source.asc_nulls_last()))
        return F.lit(list(cycle))[(rank - 1) % len(cycle)]

    return get_weight


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    fan_in: int = 64,
) -> DataFrame:
    """Return doc_id, source, ``size`` in words, ``source_size``, ``target`` and ``copies`` for each row of ``docs``.

    ``budget`` times the total word count is allocated to the sources by weight. Each target is capped at
    ``max_copies`` times the source's size, and the excess is redistributed to the other sources. A source's sampled
    word count differs from its target by at most half its longest document. The result depends on ``seed`` and the
    rows, not on row order or partitioning. Each group in the tree reduction has about ``fan_in`` documents,
    regardless of source size.

    A null source or id is treated as a regular value. Null and empty texts have size 0 and get no copies. Copies are
    split evenly across rows with the same id, source and text. Other columns are ignored. Empty input produces empty
    output.
    """
    plan = repeat_rows(
        _compute_copy_counts(docs, weights, budget, max_copies, seed, fan_in),
        "rows",
        "index",
    )
    copies_per_row = F.call_function(
        "div", F.col("copies") + F.col("index"), F.col("rows")
    )
    return plan.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        copies_per_row.alias("copies"),
    )


def mix_documents(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    fan_in: int = 64,
) -> DataFrame:
    """Resample the rows of ``docs`` according to the copy counts from ``plan_mix``, keeping all columns.

    When rows have the same id, source and text, an arbitrary one is used for all their copies.
    """
    plan = store(
        _compute_copy_counts(docs, weights, budget, max_copies, seed, fan_in).select(
            "key", "rows", "copies"
        )
    )
    keyed_rows = docs.select(_document_key().alias("key"), F.struct("*").alias("row"))
    sampled = keyed_rows.join(plan.filter(F.col("copies") > 0), "key")
    is_duplicate = F.col("rows") > 1
    if not plan.filter(is_duplicate).isEmpty():
        sampled = deduplicate_flagged_rows(sampled, ["key"], is_duplicate)
    return repeat_rows(sampled, "copies", "index").select("row.*")


def compute_source_targets(
    source_sizes: DataFrame, weights: Weights, budget: float, max_copies: int
) -> DataFrame:
    """Add a ``target`` word count for each ``source``, given its ``source_size``.

    Uses water-filling: sources reach their caps in order of cap-to-weight ratio. Assuming that a prefix of them is
    capped gives a candidate number of words per unit weight for the rest. No candidate exceeds the true value, so
    the maximum is the correct one.
    """
    weight = F.col("weight")
    cap = F.col("source_size").cast("double") * max_copies
    effective_cap = F.when(weight > 0, cap).otherwise(0.0)
    all_sources = Window.partitionBy()
    cap_order = Window.orderBy(F.try_divide(cap, weight), "source")
    allocated = F.zeroifnull(
        F.sum(effective_cap).over(cap_order.rowsBetween(Window.unboundedPreceding, -1))
    )
    uncapped_weight = F.sum(weight).over(
        Window.orderBy(F.try_divide(cap, weight).desc(), F.desc("source"))
    )
    return (
        source_sizes.withColumn("weight", weights(F.col("source")).cast("double"))
        .withColumn(
            "guess",
            F.try_divide(
                F.sum("source_size").over(all_sources) * budget - allocated,
                uncapped_weight,
            ),
        )
        .withColumn(
            "target",
            F.least(cap, weight * F.zeroifnull(F.max("guess").over(all_sources))),
        )
        .drop("weight", "guess")
    )


def _document_key() -> Column:
    return digest(
        F.to_json(
            F.struct("doc_id", "source", digest(text_or_empty("text")).alias("text"))
        )
    )


def _compute_copy_counts(
    docs: DataFrame,
    weights: Weights,
    budget: float,
    max_copies: int,
    seed: int,
    fan_in: int,
) -> DataFrame:
    """Return each distinct document with its ``key``, input row count (``rows``) and total output ``copies``."""
    if budget < 0 or max_copies < 1 or fan_in < 2:
        raise ValueError(
            "the budget can't be negative, max_copies must be at least 1 and fan_in at least 2"
        )
    word_count = F.size(words(text_or_empty("text"))).cast("long")
    units = docs.select(
        _document_key().alias("key"), "doc_id", "source", word_count.alias("size")
    )
    units = store(units.groupBy(units.columns).agg(F.count("*").alias("rows")))
    source_sizes = units.groupBy("source").agg(
        F.sum(F.col("size") * F.col("rows")).alias("source_size"),
        F.ceil(F.count("*") / fan_in).alias("leaves"),
    )
    source_targets = store(
        compute_source_targets(source_sizes, weights, budget, max_copies)
    )

    expected = F.when(
        F.col("size") > 0, F.col("target") / F.col("source_size") * F.col("rows")
    ).otherwise(0.0)
    units = lookup_join(
        units, source_targets, {"source": "source"}, nulls_match=True
    ).withColumn("expected", expected)
    key_hash = F.xxhash64("key", F.lit(seed))
    probability = F.col("expected") % 1
    unit = F.struct(
        key_hash.alias("ticket"),
        "key",
        "size",
        (probability * F.col("size")).alias("mass"),
    )
    leaf_units = units.filter(probability > 0).select(
        "source", F.pmod(key_hash, "leaves").alias("group"), unit.alias("unit")
    )
    selected_keys = _run_pivotal_sampling(
        leaf_units, source_targets.agg(F.max("leaves")).first()[0] or 1, fan_in
    )
    copies = F.floor("expected") + F.zeroifnull("extra")
    return units.join(
        selected_keys.withColumn("extra", F.lit(1)), "key", "left"
    ).withColumn("copies", copies)


def _run_pivotal_sampling(units: DataFrame, num_groups: int, fan_in: int) -> DataFrame:
    """Return the ``key`` of each unit rounded up by a tree reduction over at most ``num_groups`` groups per source."""
    grouped = units.groupBy("source", "group").agg(
        F.sort_array(F.collect_list("unit")).alias("units")
    )
    outcomes = store(
        grouped.select(
            "source", "group", _sample_pivotal_group(F.col("units")).alias("outcome")
        )
    )
    selected_keys = outcomes.select(F.explode("outcome.winners").alias("key"))
    undecided = F.col("outcome.undecided")
    if num_groups == 1:
        return selected_keys.union(
            outcomes.filter(2 * undecided["mass"] >= undecided["size"]).select(
                undecided["key"]
            )
        )
    next_level = outcomes.select(
        "source",
        F.floor(F.col("group") / fan_in).alias("group"),
        undecided.alias("unit"),
    )
    return selected_keys.union(
        _run_pivotal_sampling(next_level, -(-num_groups // fan_in), fan_in)
    )


def _sample_pivotal_group(units: Column) -> Column:
    """Run sequential pivotal sampling, returning the selected keys (``winners``) and the last ``undecided`` unit."""

    def make_state(selected: Column, undecided: Column) -> Column:
        return F.struct(selected.alias("winners"), undecided.alias("undecided"))

    def apply_pivotal_step(state: Column, candidate: Column) -> Column:
        pivot = state["undecided"]
        selected = state["winners"]
        total = pivot["mass"] + candidate["mass"]

        def transfer_mass(dst: Column, src: Column) -> Column:
            rounded_up = make_state(
                F.array_append(selected, dst["key"]),
                src.withField("mass", total - dst["size"]),
            )
            return F.when(total >= dst["size"], rounded_up).otherwise(
                make_state(selected, dst.withField("mass", total))
            )

        # The pivot gets its maximum or minimum feasible mass, with probabilities that preserve its expected value.
        max_mass = F.least(total, pivot["size"])
        min_mass = F.greatest(total - candidate["size"], F.lit(0.0))
        uniform_draw = F.shiftrightunsigned(
            F.xxhash64(pivot["ticket"], candidate["ticket"]), 11
        ) / float(2**53)
        pivot_gains_mass = (
            min_mass + uniform_draw * (max_mass - min_mass) < pivot["mass"]
        )
        return F.when(pivot_gains_mass, transfer_mass(pivot, candidate)).otherwise(
            transfer_mass(candidate, pivot)
        )

    initial_state = make_state(F.array().cast("array<binary>"), units[0])
    return F.aggregate(
        F.slice(units, 2, F.size(units)), initial_state, apply_pivotal_step
    )

"""Exact quantiles for groups of any size.

Quantile p is linearly interpolated at position p * (size - 1), as in Spark's ``percentile``. That function holds
all distinct values of a group in the memory of one task, so this module instead assigns values to narrow buckets
(the ``band`` column). Bucket counts identify the buckets that contain a target position, and only those are
sorted, each independently.
"""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hailway.functions.aggregates import magnitude_bin
from hailway.operators.groups import sum_by_key
from hailway.operators.joins import lookup_join, null_safe_join
from hailway.session import materialize

# Values within a bucket differ by up to about 3%, regardless of magnitude.
_BANDS_PER_LOG_UNIT = 32

# Buckets with more rows than this are split across tasks.
CROWDED_BAND = 100_000


def exact_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    value: Column,
    quantiles: Mapping[str, float],
    copies: Column | int = 1,
) -> DataFrame:
    """Return the non-null count (``size``) and named quantiles of each group that has a non-null ``value``.

    ``copies`` is each row's frequency weight. ``rows`` is scanned twice so that only the bucket counts and the
    distinct values of the target buckets are shuffled.
    """
    values = _with_bucket(_select_non_null_values(rows, keys, value, copies))
    return _quantiles_from_target_buckets(
        values, _aggregate_buckets(values, keys), keys, quantiles
    )


def quantiles_and_totals(
    rows: DataFrame,
    keys: Sequence[str],
    value: Column,
    quantiles: Mapping[str, float],
    totals: Sequence[Column],
) -> DataFrame:
    """Return each group's ``totals`` (aliased sums or counts) and, if it has a non-null ``value``, its quantiles.

    The totals are computed in the same pass as the bucket counts, so ``rows`` is still scanned only twice.
    """
    bucketed = _with_bucket(rows.withColumns({"value": value, "copies": F.lit(1)}))
    bucket_stats = materialize(_aggregate_buckets(bucketed, keys, *totals))
    values = _with_bucket(_select_non_null_values(rows, keys, value))
    group_quantiles = _quantiles_from_target_buckets(
        values, bucket_stats.filter(F.isnotnull("band")), keys, quantiles
    )
    return null_safe_join(
        sum_by_key(bucket_stats.drop("band", "in_band", "rows"), *keys),
        group_quantiles,
        keys,
        "left",
    )


def value_counts(rows: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Count the occurrences (``copies``) of each non-null ``value`` per group."""
    return sum_by_key(_select_non_null_values(rows, keys, value), *keys, "value")


def quantiles_from_counts(
    counts: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute ``exact_quantiles`` in a single plan from the ``value_counts`` of discrete values, such as whole seconds.

    The fixed resolution bounds each bucket's cardinality, so buckets don't need to be checked for size or split.
    """
    counts = _with_bucket(counts)
    target_buckets = _find_target_buckets(
        _aggregate_buckets(counts, keys), keys, quantiles
    )
    return _aggregate_quantiles(
        null_safe_join(counts, target_buckets, [*keys, "band"]), keys, quantiles
    )


def _quantiles_from_target_buckets(
    values: DataFrame,
    bucket_stats: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, float],
) -> DataFrame:
    target_buckets = materialize(_find_target_buckets(bucket_stats, keys, quantiles))
    bucket_keys = [*keys, "band"]
    candidates = lookup_join(
        values,
        target_buckets.drop("rows"),
        {name: name for name in bucket_keys},
        "inner",
        nulls_match=True,
    )
    counts = sum_by_key(candidates, *bucket_keys, "size", "before", "value")
    if not target_buckets.filter(F.col("rows") > CROWDED_BAND).isEmpty():
        counts = _split_buckets_by_range(counts, keys)
    return _aggregate_quantiles(counts, keys, quantiles)


def _select_non_null_values(
    rows: DataFrame, keys: Sequence[str], value: Column, copies: Column | int = 1
) -> DataFrame:
    return rows.select(
        *keys, value.alias("value"), F.lit(copies).alias("copies")
    ).filter(F.isnotnull("value"))


def _with_bucket(values: DataFrame) -> DataFrame:
    return values.withColumn("band", magnitude_bin(F.col("value"), _BANDS_PER_LOG_UNIT))


def _aggregate_buckets(
    values: DataFrame, keys: Sequence[str], *totals: Column
) -> DataFrame:
    return values.groupBy(*keys, "band").agg(
        F.sum("copies").alias("in_band"), F.count("*").alias("rows"), *totals
    )


def _find_target_buckets(
    bucket_stats: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return the buckets containing a target position, with the group ``size`` and their rank offset (``before``)."""
    group_window = Window.partitionBy(*keys)
    start_rank = F.col("before")
    end_rank = F.col("through")
    conditions = [
        (start_rank <= F.ceil(_quantile_position(p)))
        & (end_rank > F.floor(_quantile_position(p)))
        for p in quantiles.values()
    ]
    return (
        bucket_stats.withColumn("size", F.sum("in_band").over(group_window))
        .withColumn("through", F.sum("in_band").over(group_window.orderBy("band")))
        .withColumn("before", end_rank - F.col("in_band"))
        .filter(reduce(operator.or_, conditions))
        .select(*keys, "band", "rows", "size", "before")
    )


def _split_buckets_by_range(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Split buckets by range partitioning, which stays balanced even when values are tightly clustered."""
    # Range boundaries come from a random sample, so materialize the result to keep them stable.
    partitioned = materialize(
        counts.repartitionByRange(*keys, "value").withColumn(
            "piece", F.spark_partition_id()
        )
    )
    split_keys = [*keys, "band", "piece"]
    offset = F.sum("copies").over(
        Window.partitionBy(*keys, "band").orderBy("piece")
    ) - F.col("copies")
    offsets = sum_by_key(partitioned.select(*split_keys, "copies"), *split_keys).select(
        *split_keys, offset.alias("offset")
    )
    return null_safe_join(partitioned, offsets, split_keys).withColumns(
        {"band": F.struct("band", "piece"), "before": F.col("before") + F.col("offset")}
    )


def _aggregate_quantiles(
    counts: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    bucket_window = Window.partitionBy(*keys, "band").orderBy("value")
    return (
        counts.withColumn(
            "last_rank", F.col("before") + F.sum("copies").over(bucket_window) - 1
        )
        .groupBy(*keys, "size")
        .agg(
            *[
                _interpolate_quantile(_quantile_position(p)).alias(name)
                for name, p in quantiles.items()
            ]
        )
    )


def _quantile_position(p: float) -> Column:
    return (F.col("size") - 1) * float(p)


def _interpolate_quantile(position: Column) -> Column:
    last_rank = F.col("last_rank")
    value = F.col("value")
    lower = F.min(F.when(last_rank >= F.floor(position), value))
    upper = F.min(F.when(last_rank >= F.ceil(position), value))
    return F.when(lower == upper, lower).otherwise(
        lower + (upper - lower) * (position - F.floor(position))
    )

"""Grouped aggregations that use partial aggregation to reduce shuffle size."""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sum_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Group by ``keys`` and sum every other column."""
    return df.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in df.columns if name not in keys]
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregations: Column
) -> DataFrame:
    """Return the latest row per key according to ``order_by``, with aggregations over all rows of that key.

    An aggregation replaces the column of the same name.
    """
    value_columns = [
        name for name in df.columns if name not in keys and name not in aggregations
    ]
    latest = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_columns), F.struct(*order_by)).alias("winner"),
        *[expr.alias(name) for name, expr in aggregations.items()],
    )
    return latest.select(*keys, "winner.*", *aggregations)


def merge_intervals(
    intervals: DataFrame, keys: Sequence[str], gap: int, **aggregations: Column
) -> DataFrame:
    """Merge each key's integer intervals [``first``, ``last``] that are at most ``gap`` apart.

    ``aggregations`` are applied in two stages, so each must aggregate the column of its own name with a function
    such as sum or max. Intervals that start in the same bucket of width ``gap + 1`` are merged before the shuffle,
    so the size of a key's window is bounded by the range it covers, regardless of its row count.
    """
    agg_exprs = [
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        *[expr.alias(name) for name, expr in aggregations.items()],
    ]
    buckets = intervals.groupBy(
        *keys, F.floor(F.col("first") / (gap + 1)).alias("stretch")
    ).agg(*agg_exprs)
    key_window = Window.partitionBy(*keys).orderBy("stretch")
    previous_max_end = F.max("last").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        buckets.withColumn("opens", F.col("first") - previous_max_end > gap)
        .withColumn("chain", F.count_if("opens").over(key_window))
        .groupBy(*keys, "chain")
        .agg(*agg_exprs)
        .drop("chain")
    )


def collect_distinct_periods(df: DataFrame, column: str) -> list:
    """Collect the sorted distinct days or months in ``column``, for use in a partition-pruning filter."""
    return sorted(row[0] for row in df.select(column).distinct().collect())


def in_periods(column: str, periods: Iterable[date | str]) -> Column:
    """Return whether ``column`` is in ``periods``, as returned by ``collect_distinct_periods``."""
    # Dates before the year 1000 are rejected as plain literals, and unset clocks produce such dates.
    return F.col(column).isin(
        [
            F.lit(str(period)).cast("date") if isinstance(period, date) else period
            for period in periods
        ]
    )


def filter_to_matching_periods(
    df: DataFrame, reference: DataFrame, column: str
) -> DataFrame:
    """Filter ``df`` to the days or months found in ``column`` of ``reference``, pruning all other partitions."""
    return df.filter(in_periods(column, collect_distinct_periods(reference, column)))

"""Deterministic hash-based sampling, so that a retried task selects the same rows."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hailway.operators.joins import lookup_join
from hailway.session import materialize, get_shuffle_partitions

_BUCKET_BITS = 12


def stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    id_columns: Sequence[str],
    rate: float,
    seed: int,
) -> DataFrame:
    """Sample exactly ceil(n * rate) of each stratum's n rows, adding a sampling ``weight`` that sums to n.

    The rows with the lowest hashes of ``id_columns`` are selected. These columns must uniquely identify each row,
    including duplicate records. The first pass counts rows per hash bucket to find each stratum's cutoff. The
    second keeps the buckets up to the cutoff and ranks each independently, so only those buckets are shuffled
    and no stratum is sorted in full.
    """
    if not 0 < rate <= 1:
        raise ValueError(f"the rate must be above 0 and at most 1, not {rate}")
    numerator, denominator = (
        Fraction(str(rate)).limit_denominator(10**9).as_integer_ratio()
    )
    hashed = df.withColumn("_ticket", F.xxhash64(F.lit(seed), *id_columns)).withColumn(
        "_band", F.shiftright("_ticket", 64 - _BUCKET_BITS)
    )

    stratum_window = Window.partitionBy(*strata)
    bucket = F.col("_band")
    cutoff_bucket = F.col("_last_band")
    sample_size = F.expr(
        f"(CAST(size AS DECIMAL(20)) * {numerator} + {denominator - 1}) DIV {denominator}"
    )
    cutoffs = (
        hashed.groupBy(*strata, bucket)
        .count()
        .withColumns(
            {
                "size": F.sum("count").over(stratum_window),
                "before": F.sum("count").over(stratum_window.orderBy(bucket))
                - F.col("count"),
            }
        )
        .withColumn("_places_left", sample_size - F.col("before"))
        .filter(F.col("_places_left").between(1, F.col("count")))
        .select(
            *strata,
            bucket.alias("_last_band"),
            "_places_left",
            (F.col("size") / sample_size).alias("weight"),
        )
    )

    join_keys = {name: name for name in strata}
    return (
        lookup_join(
            hashed,
            materialize(cutoffs),
            join_keys,
            "inner",
            where=bucket <= cutoff_bucket,
            nulls_match=True,
        )
        .withColumn(
            "_place",
            F.row_number().over(Window.partitionBy(*strata, bucket).orderBy("_ticket")),
        )
        .filter((bucket < cutoff_bucket) | (F.col("_place") <= F.col("_places_left")))
        .select(*df.columns, "weight")
    )


def bootstrap_draws(
    df: DataFrame, group_by: str, order_by: str, num_resamples: int, seed: int
) -> DataFrame:
    """Draw bootstrap samples: for each ``resample``, sample n of each group's n rows with replacement.

    The input rows are aggregates such as daily totals, uniquely identified within a group by ``order_by``.
    """
    group_window = Window.partitionBy(group_by)
    indexed = df.withColumns(
        {
            "_unit": F.row_number().over(group_window.orderBy(order_by)) - 1,
            "_units": F.count("*").over(group_window),
        }
    )
    sampled_index = F.pmod(
        F.xxhash64(F.lit(seed), group_by, "resample", "_unit"), "_units"
    )
    # The window puts each group in a single partition, so repartition before exploding.
    repartitioned = indexed.repartition(
        get_shuffle_partitions(df.sparkSession), group_by, "_unit"
    )
    draws = repartitioned.withColumn(
        "resample", F.explode(F.sequence(F.lit(1), F.lit(num_resamples)))
    ).select(group_by, "resample", sampled_index.alias("_unit"))
    return draws.join(indexed, [group_by, "_unit"]).select("resample", *df.columns)

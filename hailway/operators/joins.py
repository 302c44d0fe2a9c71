"""Joins of a very large table to a smaller one."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

from hailway.functions.clock import epoch_second
from hailway.session import materialize, get_shuffle_partitions

BROADCAST_LIMIT_SETTING = "spark.hailway.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 2**20

# Salt each key until none of its splits exceeds a quarter of an average task's rows.
_PARTS_PER_TASK = 4

_ASOF_SLOT_SECONDS = 900


def measure_size_bytes(df: DataFrame) -> int:
    """Scan ``df`` to estimate its in-memory size: 8 bytes per value, plus the length of variable-length values."""
    row_size = F.lit(8 * (len(df.columns) + 1)).cast("long")
    for field in df.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            row_size += F.zeroifnull(F.octet_length(field.name))
        elif not isinstance(field.dataType, AtomicType):
            row_size += F.zeroifnull(F.octet_length(F.to_json(field.name)))
    return df.agg(F.sum(row_size)).first()[0] or 0


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Mapping[str, Column | str],
    how: str = "left",
    where: Column | None = None,
    nulls_match: bool = False,
) -> DataFrame:
    """Add the columns of ``lookup`` to ``df`` using a skew-resistant join.

    ``on`` maps each join key of ``lookup`` to its counterpart in ``df``; the lookup keys are dropped from the result.
    ``how`` is 'left' or 'inner', ``where`` is an additional join condition, and ``nulls_match`` enables null-safe
    key comparison.

    The lookup is measured first and broadcast if it is within ``spark.hailway.broadcastLimitBytes``.
    Otherwise both sides are shuffled, and each hot key is salted in proportion to its row count.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"a lookup join is 'left' or 'inner', not {how!r}")
    join_keys = {
        f"_key_{name}": F.col(value) if isinstance(value, str) else value
        for name, value in on.items()
    }
    lookup = lookup.withColumnsRenamed(dict(zip(on, join_keys)))
    broadcast_limit = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )
    if measure_size_bytes(lookup) <= broadcast_limit:
        lookup = F.broadcast(lookup)
    else:
        df, lookup = _salt_join_inputs(df, lookup, join_keys)
        join_keys["_key_salt"] = F.col("_salt")
    conditions = [
        key.eqNullSafe(F.col(name)) if nulls_match else key == F.col(name)
        for name, key in join_keys.items()
    ]
    if where is not None:
        conditions.append(where)
    return df.join(lookup, conditions, how).drop("_salt", *join_keys)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the key columns of ``left``."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def asof_join(
    left: DataFrame, left_on: str, right: DataFrame, right_on: str, tolerance: timedelta
) -> DataFrame:
    """Join each left row to the latest right row at or before it, or to nulls if none is within ``tolerance``.

    ``left_on`` and ``right_on`` name the wall-clock timestamp columns; ``right_on`` must be unique.

    The large left side is neither sorted nor exploded. Each right row is replicated to the 15-minute slots in which
    it is the latest, which reduces the match to an equi-join and a range check on a few candidates.
    """
    tolerance_interval = F.lit(tolerance)
    start_second = epoch_second(right_on)
    slots = F.sequence(
        F.floor(start_second / _ASOF_SLOT_SECONDS),
        F.floor((start_second + 1 + tolerance.total_seconds()) / _ASOF_SLOT_SECONDS),
    )
    superseded_before_slot = (
        epoch_second("_until") < F.col("_slot") * _ASOF_SLOT_SECONDS
    )
    candidates = (
        right.withColumn("_slot", F.explode(slots))
        .withColumn(
            "_until",
            F.lead(right_on).over(Window.partitionBy("_slot").orderBy(right_on)),
        )
        .filter(F.isnull("_until") | ~superseded_before_slot)
    )
    left_ts = F.col(left_on)
    right_ts = F.col(right_on)
    in_range = left_ts.between(right_ts, right_ts + tolerance_interval) & (
        F.isnull("_until") | (left_ts < F.col("_until"))
    )
    slot = F.floor(epoch_second(left_on) / _ASOF_SLOT_SECONDS)
    return lookup_join(left, candidates, {"_slot": slot}, where=in_range).drop("_until")


def _salt_join_inputs(
    df: DataFrame, lookup: DataFrame, keys: Mapping[str, Column]
) -> tuple[DataFrame, DataFrame]:
    """Add ``_salt`` to ``df`` and replicate each lookup row for every possible ``_key_salt`` of its key."""
    num_splits = get_shuffle_partitions(df.sparkSession) * _PARTS_PER_TASK
    hot_key_columns = [f"_hot{name}" for name in keys]
    key_counts = materialize(
        df.groupBy(*keys.values()).count().toDF(*hot_key_columns, "rows")
    )
    num_salts = F.ceil(
        F.col("rows") / key_counts.agg(F.sum("rows")).scalar() * num_splits
    )
    # Safe to broadcast: each hot key has over 1 / num_splits of the rows, so there are fewer than num_splits.
    hot_keys = F.broadcast(
        key_counts.select(*hot_key_columns, num_salts.alias("_salts")).filter(
            F.col("_salts") > 1
        )
    )

    def with_salt_count(side: DataFrame, side_keys: Iterable[Column]) -> DataFrame:
        conditions = [
            key.eqNullSafe(F.col(name)) for key, name in zip(side_keys, hot_key_columns)
        ]
        return (
            side.join(hot_keys, conditions, "left")
            .fillna(1, "_salts")
            .drop(*hot_key_columns)
        )

    # Salting by input partition ID spreads even identical rows and is stable across task retries.
    salt = F.spark_partition_id() % F.col("_salts")
    exploded_salts = F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
    return (
        with_salt_count(df, keys.values()).withColumn("_salt", salt).drop("_salts"),
        with_salt_count(lookup, map(F.col, keys))
        .withColumn("_key_salt", exploded_salts)
        .drop("_salts")
        .hint("merge"),
    )

"""Data quality checks. Each check yields a row with a ``passed`` flag, so one failure never hides the others."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce
from math import inf

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, StringType, TimestampNTZType

from hailway.functions.aggregates import magnitude_bin, share_of_group_total
from hailway.functions.trips import duration_minutes, tip_percentage
from hailway.operators.groups import sum_by_key
from hailway.plans.pairs import (
    join_hourly_totals,
    aggregate_trips_by_hour,
    aggregate_weather_by_hour,
)
from hailway.schemas import MEASURE_COLUMNS, PICKUP, TRIP_KEY_COLUMNS


@dataclass(frozen=True)
class Range:
    """An inclusive range of allowed values."""

    low: float = -inf
    high: float = inf


ALLOWED_RANGES = {
    "duration": Range(0, 1440),
    "trip_distance": Range(0, 200),
    "fare_amount": Range(0),
    "tip_percentage": Range(0, 100),
    "passenger_count": Range(1, 6),
    "payment_type": Range(0, 6),
    "temperature": Range(-60, 60),
    "humidity": Range(0, 100),
    "wind_speed": Range(0),
}

# Enriched trip columns that the marts depend on, grouped by source table.
_REQUIRED_FACT_COLUMNS = [
    PICKUP,
    "passenger_count",
    "total_amount",
    "borough",
    "duree_trajet",
    "pourcentage_pourboire",
]
_REQUIRED_WEATHER_COLUMNS = [*MEASURE_COLUMNS, "weather_category"]

# Narrow enough to give each payment code and passenger count a bin of its own.
_DRIFT_BINS_PER_LOG_UNIT = 8


def preview(df: DataFrame, n: int = 10, order_by: Sequence[str] = ()) -> DataFrame:
    """Return the first ``n`` rows, numbered. The remaining columns break ties, so input order doesn't matter.

    A first pass finds the n-th value of the leading sort column, which is then used to prune the full-row scan.
    """
    columns = [
        F.col(_quote_identifier(name))
        for name in dict.fromkeys([*order_by, *df.columns])
    ]
    leading_column = columns[0]
    sort_order = [column.asc_nulls_last() for column in columns]
    first_values = df.select(leading_column).orderBy(sort_order[0]).limit(n)
    nth_value = first_values.agg(
        F.when(F.count(leading_column) == n, F.max(leading_column)).alias("value")
    )
    cutoff = nth_value.scalar()
    data_type = nth_value.schema["value"].dataType
    # Predicate pushdown needs a literal, and only these types are sure to round-trip through a string.
    if isinstance(data_type, NumericType | DateType | TimestampNTZType | StringType):
        cutoff = F.lit(nth_value.select(F.col("value").cast("string")).first()[0]).cast(
            data_type
        )
    first_rows = (
        df.filter(cutoff.isNull() | (leading_column <= cutoff))
        .orderBy(sort_order)
        .limit(n)
    )
    return first_rows.select(
        F.row_number().over(Window.orderBy(sort_order)).alias("row_no"), "*"
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Return a single row with the null count of each column."""
    return df.agg(
        *[
            F.count_if(F.isnull(_quote_identifier(name))).alias(name)
            for name in df.columns
        ]
    )


def check_primary_key(
    df: DataFrame, table_name: str, key_columns: Sequence[str]
) -> DataFrame:
    """Check that ``key_columns`` form a non-null, unique key in ``df``."""
    row_count = F.col("count")
    key_not_null = F.col("filled")
    key_counts = df.groupBy(*key_columns).count()
    key_counts = key_counts.withColumn(
        "filled", reduce(Column.__and__, map(F.isnotnull, key_columns))
    )
    return key_counts.agg(
        F.lit(table_name).alias("table_name"),
        F.zeroifnull(F.sum(row_count)).alias("total_rows"),
        F.zeroifnull(F.sum(F.when(~key_not_null, row_count))).alias("null_key_rows"),
        F.count_if(key_not_null & (row_count > 1)).alias("repeated_keys"),
        F.zeroifnull(F.sum(F.when(key_not_null, row_count - 1))).alias("surplus_rows"),
    ).withColumn(
        "passed", (F.col("null_key_rows") == 0) & (F.col("repeated_keys") == 0)
    )


def key_tests(
    trips: DataFrame, weather: DataFrame, zone_records: DataFrame
) -> DataFrame:
    """Run ``check_primary_key`` on the natural key of each input."""
    return (
        check_primary_key(trips, "taxi_trips", TRIP_KEY_COLUMNS)
        .unionByName(check_primary_key(weather, "weather_obs", ["timestamp"]))
        .unionByName(check_primary_key(zone_records, "taxi_zones", ["locationid"]))
    )


def null_tests(
    facts: DataFrame, weather: DataFrame, allowed_share: float = 0.01
) -> DataFrame:
    """Check that each enriched trip column the marts need has a null rate of at most ``allowed_share``."""
    hourly_totals = join_hourly_totals(
        aggregate_trips_by_hour(
            facts, **{name: _one_if_not_null(name) for name in _REQUIRED_FACT_COLUMNS}
        ),
        aggregate_weather_by_hour(
            weather,
            **{name: _one_if_not_null(name) for name in _REQUIRED_WEATHER_COLUMNS},
        ),
    )
    weights = dict.fromkeys(_REQUIRED_FACT_COLUMNS, "copies") | dict.fromkeys(
        _REQUIRED_WEATHER_COLUMNS, "trips"
    )
    non_null_counts = hourly_totals.agg(
        F.zeroifnull(F.sum("pairs")).alias("total_rows"),
        *[
            F.sum(F.col(f"{name}_count") * F.col(weight)).alias(name)
            for name, weight in weights.items()
        ],
    )
    total_rows = F.col("total_rows")
    null_rows = total_rows - F.zeroifnull("filled")
    return non_null_counts.unpivot(
        "total_rows", list(weights), "column_name", "filled"
    ).select(
        "column_name",
        "total_rows",
        null_rows.alias("null_rows"),
        F.try_divide(null_rows, total_rows).alias("null_share"),
        (null_rows <= total_rows * F.lit(Decimal(str(allowed_share)))).alias("passed"),
    )


def check_ranges(
    df: DataFrame, metrics: Mapping[str, Column], ranges: Mapping[str, Range]
) -> DataFrame:
    """Check each metric against the range of the same name, in a single pass over ``df``."""
    results = [
        F.struct(
            F.lit(name).alias("rule_name"),
            F.count(metric).alias("checked"),
            F.count_if(metric < ranges[name].low).alias("too_low"),
            F.count_if(metric > ranges[name].high).alias("too_high"),
            F.min(metric).cast("double").alias("min_value"),
            F.max(metric).cast("double").alias("max_value"),
        )
        for name, metric in metrics.items()
    ]
    return (
        df.agg(F.array(results).alias("findings"))
        .select(F.inline("findings"))
        .withColumn("passed", F.col("too_low") + F.col("too_high") == 0)
    )


def range_tests(trips: DataFrame, weather: DataFrame, **overrides: Range) -> DataFrame:
    """Run ``check_ranges`` on the main trip and weather metrics; ``overrides`` replace ``ALLOWED_RANGES`` by name."""
    if unknown_rules := overrides.keys() - ALLOWED_RANGES.keys():
        raise ValueError(f"no such rules: {sorted(unknown_rules)}")
    ranges = ALLOWED_RANGES | overrides
    weather_metrics = {name: F.col(name) for name in MEASURE_COLUMNS}
    return check_ranges(trips, _trip_metrics(), ranges).unionByName(
        check_ranges(weather, weather_metrics, ranges)
    )


def drift_tests(trips: DataFrame, allowed_shift: float = 0.1) -> DataFrame:
    """Check each monthly file's metrics for distribution drift against the previous available month.

    This catches changes of unit or code table that pass the range checks. ``shift`` is the total variation
    distance: the share of trips that would have to change bins for the two distributions to match. Nulls
    have their own bin. Bins are about 13% wide, so small files show some shift from sampling noise.
    """
    bins = {
        name: magnitude_bin(metric, _DRIFT_BINS_PER_LOG_UNIT)
        for name, metric in _trip_metrics().items()
    }
    shares = (
        trips.select(
            "file_month", *[bin_index.alias(name) for name, bin_index in bins.items()]
        )
        .unpivot("file_month", list(bins), "metric", "bin")
        .groupBy("file_month", "metric", "bin")
        .count()
        .withColumn("share", share_of_group_total("count", "file_month", "metric"))
        .withColumn(
            "file_no",
            F.dense_rank().over(Window.partitionBy("metric").orderBy("file_month")),
        )
    )
    # Each bin contributes to its own file's comparison and, with the opposite sign, to the next file's.
    is_current = F.col("ahead") == 0
    count = F.col("count")
    share = F.col("share")
    comparison_window = Window.partitionBy("metric", F.col("file_no") + F.col("ahead"))
    signed_shares = shares.withColumn("ahead", F.explode(F.lit([0, 1]))).select(
        F.max(F.when(is_current, F.col("file_month")))
        .over(comparison_window)
        .alias("file_month"),
        "metric",
        "bin",
        F.when(is_current, count).alias("trips"),
        F.when(~is_current, count).alias("trips_month_before"),
        F.when(is_current, share).otherwise(-share).alias("share"),
    )
    differences = sum_by_key(signed_shares, "file_month", "metric", "bin")
    return (
        sum_by_key(
            differences.withColumn("shift", F.abs("share") / 2).drop("bin", "share"),
            "file_month",
            "metric",
        )
        .dropna()
        .withColumn("passed", F.col("shift") <= allowed_shift)
    )


def _trip_metrics() -> dict[str, Column]:
    raw_metrics = {
        name: F.col(name)
        for name in ("trip_distance", "fare_amount", "passenger_count", "payment_type")
    }
    return {
        "duration": duration_minutes(),
        "tip_percentage": tip_percentage(),
        **raw_metrics,
    }


def _one_if_not_null(name: str) -> Column:
    return F.when(F.isnotnull(name), 1)


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"

"""Row-level merges into tables partitioned by day or month. Only affected partitions are rewritten."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from hailway.operators.groups import (
    collect_distinct_periods,
    in_periods,
    filter_to_matching_periods,
)
from hailway.operators.joins import null_safe_join
from hailway.session import cached
from hailway.sources.lake import Lake


def replace_by_key(
    lake: Lake, table: str, keys_df: DataFrame, df: DataFrame, partition_col: str
) -> None:
    """Delete existing rows that match ``keys_df`` and insert ``df``. The operation is idempotent.

    ``keys_df`` holds key columns of the table, including ``partition_col``, and must contain every key in ``df``.
    """
    affected_periods = []
    if lake.exists(table):
        affected_periods = collect_distinct_periods(keys_df, partition_col)
        existing_df = lake.read(table).filter(
            in_periods(partition_col, affected_periods)
        )
        df = df.unionByName(
            null_safe_join(existing_df, keys_df, keys_df.columns, "left_anti")
        )
    affected_partitions = [(str(period),) for period in affected_periods]
    lake.replace_partitions(
        table,
        df.hint("rebalance", partition_col),
        [partition_col],
        covering=affected_partitions,
    )


def merge_aggregates(
    lake: Lake,
    table: str,
    new_df: DataFrame,
    partition_col: str,
    agg_fn: Callable[[DataFrame], DataFrame],
    write_id: str,
) -> None:
    """Aggregate ``new_df`` with the existing rows in the same partitions, exactly once per ``write_id``.

    ``agg_fn`` must return at least its input columns and must not move rows between partitions.
    """

    def aggregate_and_write(df: DataFrame) -> None:
        lake.replace_partitions(
            table,
            agg_fn(df).hint("rebalance", partition_col),
            [partition_col],
            write_id=write_id,
        )

    if not lake.exists(table):
        aggregate_and_write(new_df)
        return
    with cached(new_df):
        existing_df = filter_to_matching_periods(
            lake.read(table), new_df, partition_col
        )
        aggregate_and_write(new_df.unionByName(existing_df.select(new_df.columns)))

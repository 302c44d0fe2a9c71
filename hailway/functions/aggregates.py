"""Aggregate and ranking expressions shared across reports."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def sums_and_counts(**measures: Column | str) -> list[Column]:
    """Return ``<name>_sum`` and ``<name>_count`` for each measure, as additive partial aggregates of its mean."""
    return [
        agg_expr
        for name, value in measures.items()
        for agg_expr in (
            F.sum(value).alias(f"{name}_sum"),
            F.count(value).alias(f"{name}_count"),
        )
    ]


def mean_from_sum_and_count(name: str) -> Column:
    """Compute the mean from a single row of ``sums_and_counts`` output."""
    return F.try_divide(f"{name}_sum", f"{name}_count")


def pooled_mean(name: str, weight_col: str) -> Column:
    """Compute the mean over a group of ``sums_and_counts`` rows, weighting each row by ``weight_col``."""
    row_weight = F.col(weight_col)
    return F.try_divide(
        F.sum(F.col(f"{name}_sum") * row_weight),
        F.sum(F.col(f"{name}_count") * row_weight),
    )


def correlation(x: Column | str, y: Column | str) -> Column:
    """Return the Pearson correlation of two non-null columns, or null if either is constant (where ``corr`` fails)."""
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(
        both_vary, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    )


def share_of_group_total(count_col: str, *group_keys: str) -> Column:
    """Return each row's fraction of its group total. Intended for pre-aggregated rows."""
    return F.col(count_col) / F.sum(count_col).over(Window.partitionBy(*group_keys))


def magnitude_bin(value: Column, bins_per_log_unit: int) -> Column:
    """Return a bin index that increases with ``value``. The log scale keeps the bin count small for any doubles."""
    return F.floor(
        F.signum(value) * F.log(F.abs(value.cast("double")) + 1) * bins_per_log_unit
    )

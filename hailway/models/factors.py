"""Multiplicative models of trip counts, fitted one factor at a time (iterative proportional fitting).

Each cell is a calendar hour or a (zone, time slot) pair, so the cell count is independent of trip volume.
"""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


class Factor(NamedTuple):
    """A multiplier per group of ``keys``, shrunk towards 1 by a pseudocount of ``prior`` trips."""

    name: str
    keys: Sequence[Column | str]
    prior: float = 0


def fit_factors(cells: DataFrame, factors: Sequence[Factor]) -> DataFrame:
    """Add a column for each factor and their product ``rate``, the expected ``trips`` per unit of ``exposure``.

    Each factor is the ratio of its group's observed trips to the trips expected from the other factors. Factors
    are fitted in order, and a factor listed more than once is refitted.
    """
    factor_columns: dict[str, Column] = {}

    def multiply_factors(exclude: str | None = None) -> Column:
        return math.prod(
            (column for name, column in factor_columns.items() if name != exclude),
            start=F.lit(1.0),
        )

    for name, keys, prior in factors:
        window = Window.partitionBy(*keys)
        observed = F.zeroifnull(F.sum("trips").over(window)) + prior
        expected = (
            F.zeroifnull(
                F.sum(multiply_factors(exclude=name) * F.col("exposure")).over(window)
            )
            + prior
        )
        cells = cells.withColumn(name, F.zeroifnull(F.try_divide(observed, expected)))
        factor_columns[name] = F.col(name)
    return cells.withColumn("rate", multiply_factors())


def fit_factors_to_convergence(
    cells: DataFrame, factors: Mapping[str, str], tolerance: float
) -> DataFrame:
    """Add a column for each factor (a mapping of name to key column) so that their product fits ``trips``.

    Iteration stops when the L1 change in fitted counts is at most ``tolerance`` times the total trips. Sparse counts
    need thousands of iterations, so the fit runs in memory in one task: a century of hours is under a million cells.
    """

    def fit_in_memory(table: pa.Table) -> pa.Table:
        trips = table["trips"].fill_null(0).to_numpy()
        group_indices = {
            name: table[key]
            .combine_chunks()
            .dictionary_encode("encode")
            .indices.to_numpy()
            for name, key in factors.items()
        }
        factor_values = {name: np.ones(len(table)) for name in factors}
        fitted = np.ones(len(table))
        previous = np.zeros(len(table))
        while np.abs(fitted - previous).sum() > tolerance * trips.sum():
            previous = fitted
            for name, indices in group_indices.items():
                observed = np.bincount(indices, trips)
                expected = np.bincount(indices, fitted)
                scale = (observed / np.where(expected > 0, expected, 1))[indices]
                factor_values[name], fitted = (
                    factor_values[name] * scale,
                    fitted * scale,
                )
        return pa.table(dict(zip(table.column_names, table.columns)) | factor_values)

    schema = cells.withColumns({name: F.lit(0.0) for name in factors}).schema
    return cells.groupBy().applyInArrow(fit_in_memory, schema.toNullable())

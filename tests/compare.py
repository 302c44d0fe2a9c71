"""Helpers for comparing Spark results with each other and with DuckDB query results."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

TABLES = [
    "taxi_trips",
    "taxi_trips_reissue",
    "taxi_zones",
    "zone_csv_lines",
    "weather_obs",
    "weather_files",
]


def run_sql(sql: str, dataset_dir: str) -> pa.Table:
    """Run ``sql`` in DuckDB against the tables in ``dataset_dir``."""
    with duckdb.connect() as conn:
        for table in TABLES:
            path = Path(dataset_dir, f"{table}.parquet")
            conn.execute(
                f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return pa.table(conn.sql(sql))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order. Floats use a tolerance, as summation order varies."""
    actual = _to_sorted_table(actual)
    expected = _to_sorted_table(expected)
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\ninstead of\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"the nulls of {name} differ"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            row_index = next(
                i
                for i, (a, b) in enumerate(
                    zip(actual_col.to_pylist(), expected_col.to_pylist())
                )
                if a != b
            )
            raise AssertionError(
                f"{actual.slice(row_index, 1).to_pylist()} instead of {expected.slice(row_index, 1).to_pylist()}"
            )


def _to_sorted_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    table = pa.table(
        {
            name: table[name].cast(_normalize_type(table[name].type))
            for name in table.column_names
        }
    )
    non_float_columns = {
        name: table[name]
        for name in table.column_names
        if not pa.types.is_floating(table[name].type)
    }
    sort_keys = non_float_columns | {
        name: pc.round(table[name], 6)
        for name in table.column_names
        if name not in non_float_columns
    }
    return table.take(
        pc.sort_indices(
            pa.table(sort_keys), [(name, "ascending") for name in sort_keys]
        )
    )


def _normalize_type(dtype: pa.DataType) -> pa.DataType:
    """Normalize timestamp types to timezone-naive UTC and all string types to ``pa.string()``."""
    if pa.types.is_timestamp(dtype):
        return pa.timestamp("us")
    return (
        pa.string()
        if pa.types.is_large_string(dtype) or pa.types.is_string_view(dtype)
        else dtype
    )

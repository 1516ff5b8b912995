"""Helpers for comparing tables regardless of row order, with a tolerance for floating-point values."""

from __future__ import annotations

from functools import cache
from operator import eq
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from meterhouse.plain_sql import statement
from meterhouse.sources.schemas import RAW_SCHEMAS


@cache
def _connect_duckdb(source_dir: str) -> duckdb.DuckDBPyConnection:
    conn = duckdb.connect()
    for name in RAW_SCHEMAS:
        path = Path(source_dir, f"{name}.parquet")
        conn.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return conn


def run_sql(source_dir: str, sql: str) -> pa.Table:
    """Run a query against the raw tables in DuckDB, independently of Spark."""
    return _connect_duckdb(source_dir).sql(sql).to_arrow_table()


def run_reference_sql(source_dir: str, name: str) -> pa.Table:
    """Run one of the package's reference SQL files in DuckDB."""
    return run_sql(source_dir, statement(name))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both tables have the same columns and rows, ignoring row order."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in actual.column_names if name not in float_cols]
    sort_keys = [(name, "ascending") for name in (*exact_cols, *float_cols)]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in (*exact_cols, *float_cols):
        if name in float_cols:
            actual_values, expected_values = (
                table[name].cast(pa.float64()).to_numpy()
                for table in (actual, expected)
            )
            matches = np.isclose(
                actual_values, expected_values, rtol=1e-9, atol=1e-9, equal_nan=True
            )
            matches &= (
                actual[name].is_null().to_numpy() == expected[name].is_null().to_numpy()
            )
        elif actual[name].equals(expected[name]):
            continue
        else:
            matches = np.array(
                list(map(eq, actual[name].to_pylist(), expected[name].to_pylist()))
            )
        if not matches.all():
            row_index = int(np.argmin(matches))
            raise AssertionError(
                f"{(~matches).sum()} rows differ in {name}, first:\n"
                f"got    {actual.slice(row_index, 1).to_pylist()}\nwanted {expected.slice(row_index, 1).to_pylist()}"
            )

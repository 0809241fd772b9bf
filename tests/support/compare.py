"""Helpers for comparing Spark results with their reference SQL definitions."""

from __future__ import annotations

from functools import cache
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from fairband.queries.definitions import sql_definitions
from fairband.sources.feeds import SCHEMAS
from tests.support.landing import NEXT_SESSION

TOLERANCE = 1e-9

get_sql_definitions = cache(sql_definitions)


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each feed in ``data_dir``."""
    conn = duckdb.connect()
    conn.sql("SET TimeZone = 'UTC'")
    conn.sql("SET enable_progress_bar = false")
    for table in SCHEMAS:
        path = Path(data_dir) / f"{table}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        conn.sql(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
    return conn


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    """Run the named SQL definition in DuckDB and return the result as an Arrow table."""
    with connect(data_dir) as conn:
        return conn.sql(get_sql_definitions()[name]).to_arrow_table()


def load_recent_returns(data_dir: str) -> pd.DataFrame:
    """Load the last 60 daily returns, one column per ticker with a complete, non-constant series."""
    returns = run_reference_sql("returns_history", data_dir).to_pandas()
    pivoted = returns.pivot(index="date", columns="ticker", values="daily_return")
    complete = pivoted.loc[:NEXT_SESSION].tail(60).dropna(axis="columns")
    return complete.loc[:, complete.std() >= 1e-9]


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types, nulls and rows match, ignoring row order and float rounding error."""
    actual, expected = (_to_sorted_table(data) for data in (actual, expected))
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-12, atol=TOLERANCE, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            row_pairs = zip(actual.to_pylist(), expected.to_pylist())
            first_mismatch = next((a, b) for a, b in row_pairs if a[name] != b[name])
            raise AssertionError(f"{name} differs, first in {first_mismatch}")


def _to_sorted_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data if isinstance(data, pa.Table) else data.toArrow()
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])

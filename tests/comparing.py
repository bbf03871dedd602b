"""Assertion helpers for comparing Spark results with SQL results and plain Python values."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a query in DuckDB, registering each Parquet file in ``data_dir`` as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def _row_sort_key(row: Sequence) -> list:
    """Sort by non-float columns first so that rounding errors cannot misalign rows."""
    exact_key = [
        (False, 0) if isinstance(v, float) or v is None else (True, v) for v in row
    ]
    approx_key = [(v is None, f"{v:.6g}" if isinstance(v, float) else "") for v in row]
    return [exact_key, approx_key]


def _values_match(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, (int, float)):
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b


def _rows(table: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        table = zip(*(column.to_pylist() for column in table.columns))
    return sorted(map(tuple, table), key=_row_sort_key)


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that both inputs have the same rows, including duplicates, in any order."""
    actual, expected = _rows(actual), _rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = all(
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows != {len(expected)} rows"


def assert_matches_sql(result: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the result matches the SQL query's column names, types and rows."""
    actual = result.toArrow()
    expected = run_sql(query, data_dir)
    assert [(c.name, c.type) for c in actual.schema] == [
        (c.name, c.type) for c in expected.schema
    ]
    assert_same_rows(actual, expected)

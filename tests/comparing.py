"""Helpers for comparing results regardless of row order."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def open_dataset(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with a view for each table in the dataset."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_rows(rows) -> list[tuple]:
    def sort_key(row):
        floats = [round(value, 7) for value in row if isinstance(value, float)]
        return repr([value for value in row if not isinstance(value, float)]), floats

    return sorted(map(_normalize_value, rows), key=sort_key)


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    return type(left) is type(right) and left == right


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Return the rows as sorted tuples, with timestamps in UTC."""
    return _sort_rows(df.toArrow().to_pylist())


def assert_rows(df: DataFrame, expected) -> None:
    """Assert that a DataFrame has exactly the expected rows, within floating-point tolerance."""
    actual = collect_sorted_rows(df)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row!r:.600} != {expected_row!r:.600}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame's columns and rows match a DuckDB query over the same dataset."""
    with open_dataset(data_dir) as connection:
        expected = connection.sql(sql)
        assert df.columns == expected.columns, f"{df.columns} != {expected.columns}"
        assert_rows(df, expected.fetchall())

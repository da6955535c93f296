"""Helpers for comparing Spark results with DuckDB and plain Python references."""

import math
from datetime import UTC, datetime

import duckdb
from pyspark.sql import DataFrame

from tweetloom.schemas import INPUT_TABLES
from tweetloom.sql import build_statement


def _normalize_timestamps(value):
    """Recursively convert timezone-aware datetimes to naive UTC."""
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    if isinstance(value, dict):
        return {key: _normalize_timestamps(item) for key, item in value.items()}
    if isinstance(value, list):
        return [_normalize_timestamps(item) for item in value]
    return value


def collect_rows(frame: DataFrame) -> list[dict]:
    """Collect a DataFrame's rows as dictionaries."""
    return _normalize_timestamps(frame.toArrow().to_pylist())


def column_of(frame: DataFrame) -> list:
    """Collect the values of a DataFrame's first column."""
    return _normalize_timestamps(frame.toArrow().column(0).to_pylist())


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def sql_rows(connection: duckdb.DuckDBPyConnection, sql: str) -> list[dict]:
    """Run a SQL query and return its rows as dictionaries."""
    result = connection.sql(sql)
    return _normalize_timestamps(
        [dict(zip(result.columns, row)) for row in result.fetchall()]
    )


def reference_rows(data_dir: str, name: str) -> list[dict]:
    """Run the library's named reference SQL file in DuckDB and return its rows."""
    return sql_rows(connect(data_dir), build_statement(name))


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(left, dict) and isinstance(right, dict):
        return list(left) == list(right) and all(
            _values_match(left[key], right[key]) for key in left
        )
    return type(left) is type(right) and left == right


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that rows match in any order, with a tolerance for floats. Column order must match."""

    def sort_key(row: dict) -> tuple:
        floats = [value for value in row.values() if isinstance(value, float)]
        return [
            repr(value) for value in row.values() if not isinstance(value, float)
        ], floats

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert _values_match(
            actual_row, expected_row
        ), f"got    {actual_row}\nwanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def spy_row_counts(monkeypatch, module, name: str) -> list[int]:
    """Patch a module's function and return a list that records each call's output row count."""
    original, counts = getattr(module, name), []

    def spy(*args, **kwargs) -> DataFrame:
        df = original(*args, **kwargs)
        counts.append(df.count())
        return df

    monkeypatch.setattr(module, name, spy)
    return counts

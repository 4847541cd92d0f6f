"""Helpers for comparing Spark results against DuckDB."""

from math import isclose
from pathlib import Path
from typing import NamedTuple

import duckdb
from pyspark.sql import DataFrame

from candlewick.schemas import INPUTS

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


class Result(NamedTuple):
    """A collected DataFrame."""

    dtypes: list[tuple[str, str]]
    rows: list

    @classmethod
    def of(cls, df: DataFrame) -> "Result":
        return cls(df.dtypes, df.collect())


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table in ``folder``."""
    connection = duckdb.connect()
    for table in INPUTS:
        path = Path(folder, f"{table}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
    return connection


def assert_same_rows(actual: list, expected: list) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for ours, theirs in zip(actual, expected):
        assert ours == theirs or all(
            map(_values_match, ours, theirs)
        ), f"{ours} is not {theirs}"
    assert list(map(len, actual)) == list(
        map(len, expected)
    ), f"{len(actual)}, not {len(expected)}"


def assert_matches_sql(
    actual: Result, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that ``actual`` has the same columns, types and rows as the result of ``sql``."""
    expected = connection.sql(sql)
    dtypes = [
        _SPARK_TYPES.get(str(dtype).lower(), str(dtype).lower())
        for dtype in expected.types
    ]
    assert actual.dtypes == list(
        zip(expected.columns, dtypes)
    ), f"{actual.dtypes} against {dtypes}"
    assert_same_rows(actual.rows, expected.fetchall())


def _values_match(ours, theirs) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-13)
    return ours == theirs


def _sort_key(row: tuple) -> tuple:
    exact_key = [
        (value is None, None if isinstance(value, float) else value) for value in row
    ]
    return exact_key, [value for value in row if isinstance(value, float)]

"""Helpers for order-insensitive row comparison and for querying test tables with DuckDB."""

import math
import os
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame

from tastemill.sources.tables import SCHEMAS, table_path

_DUCKDB_TYPES = {"int": "INTEGER", "string": "VARCHAR"}


def _sort_key(row: Sequence) -> tuple:
    non_floats = [
        (value is not None, value) for value in row if not isinstance(value, float)
    ]
    return repr(non_floats), [
        round(value, 6) for value in row if isinstance(value, float)
    ]


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def assert_rows_equal(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable, tolerance=2e-9
) -> None:
    """Assert that two results have the same rows in any order, with floats within `tolerance`."""
    actual_rows, expected_rows = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        matches = all(
            _values_match(a, b, tolerance)
            for a, b in zip(row, expected_row, strict=True)
        )
        assert matches, f"found {row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `folder`."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = table_path(folder, name)
        if os.path.exists(path):
            files = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.read_parquet(files).create_view(name)
    return connection


def fetch_sql_rows(folder: str, sql: str) -> list[tuple]:
    """Run a SQL query against the tables in `folder` and return its rows."""
    with connect_duckdb(folder) as connection:
        return connection.sql(sql).fetchall()


def assert_matches_sql(result_df: DataFrame, folder: str, sql: str) -> int:
    """Assert that a DataFrame matches a SQL query's schema and rows; return the row count."""
    with connect_duckdb(folder) as connection:
        relation = connection.sql(sql)
        schema = [
            (name, _DUCKDB_TYPES.get(dtype, dtype.upper()))
            for name, dtype in result_df.dtypes
        ]
        expected_schema = list(zip(relation.columns, map(str, relation.types)))
        assert (
            schema == expected_schema
        ), f"found columns {schema}, expected {expected_schema}"
        expected_rows = relation.fetchall()
    assert_rows_equal(result_df, expected_rows)
    return len(expected_rows)

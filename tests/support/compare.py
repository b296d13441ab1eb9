"""Helpers for order-insensitive comparison of results with expected rows."""

import math
from collections.abc import Iterable
from datetime import UTC, datetime

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from transitlake.sources.tables import TABLE_SCHEMAS, table_path


def parametrize_queries(*query_names: str) -> pytest.MarkDecorator:
    """Parametrize a test to run against the `result` of each named query."""
    return pytest.mark.parametrize("query", query_names)


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as sorted tuples, with timestamps normalized to naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    values = [
        [_plain(value) for value in column.to_pylist()] for column in table.columns
    ]
    return in_order(zip(*values))


def in_order(unsorted_rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        float_values = [value for value in row if isinstance(value, float)]
        return (
            repr([value for value in row if not isinstance(value, float)]),
            float_values,
        )

    return sorted(map(tuple, unsorted_rows), key=sort_key)


def _plain(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def assert_rows(result: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    actual_rows = rows(result)
    expected_rows = in_order(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row), f"{actual_row} != {expected_row}"
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _values_match(found, expected) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9)
    return found == expected


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a query in DuckDB, with the tables in `data_dir` registered as views."""
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            conn.read_parquet(table_path(data_dir, name)).create_view(name)
        return conn.sql(sql).to_arrow_table()


def assert_matches_sql(result: pa.Table, sql: str, data_dir: str) -> None:
    """Assert that `result` has the same column names, types and rows as the query's output."""
    expected = run_sql(sql, data_dir)
    assert columns(result) == columns(expected)
    assert_rows(result, rows(expected))


def columns(table: pa.Table) -> list[str]:
    return [field.simpleString() for field in from_arrow_schema(table.schema)]

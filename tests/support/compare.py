"""Helpers for comparing Spark results against DuckDB."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each Parquet file in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, ordered: bool = False
) -> None:
    """Assert that two tables have the same columns and rows, within floating-point tolerance."""
    assert actual.column_names == expected.column_names
    actual_rows = _to_comparable_rows(actual, ordered)
    expected_rows = _to_comparable_rows(expected, ordered)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        differences = {
            name: pair
            for name, *pair in zip(actual.column_names, actual_row, expected_row)
            if not _values_match(*pair)
        }
        assert (
            not differences
        ), f"(actual, expected) differ in {differences} on row {actual_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _to_comparable_rows(table: pa.Table, ordered: bool) -> list[tuple]:
    columns = [
        [
            value.replace(tzinfo=None) if isinstance(value, datetime) else value
            for value in _cast_to_utc(column).to_pylist()
        ]
        for column in table.columns
    ]
    non_float_indices = [
        index
        for index, column in enumerate(table.columns)
        if not pa.types.is_floating(column.type)
    ]
    sort_indices = non_float_indices + [
        index for index in range(table.num_columns) if index not in non_float_indices
    ]
    rows = list(zip(*columns))
    return (
        rows
        if ordered
        else sorted(
            rows,
            key=lambda row: [
                (row[index] is None, row[index]) for index in sort_indices
            ],
        )
    )


def _cast_to_utc(column: pa.ChunkedArray) -> pa.ChunkedArray:
    return (
        column.cast(pa.timestamp("us", "UTC"))
        if pa.types.is_timestamp(column.type)
        else column
    )


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-10, abs_tol=1e-10)
    return actual == expected and type(actual) is type(expected)

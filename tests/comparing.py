"""Helpers for comparing Spark results with reference SQL run in DuckDB."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def _sort_key(value):
    if isinstance(value, list):
        return 1, [_sort_key(entry) for entry in value]
    if isinstance(value, float):
        # An irrational offset keeps short decimals (e.g. a mean of cents) off rounding boundaries.
        return 1, float(f"{value + math.pi / 1000:.10g}")
    return (0, 0) if value is None else (1, value)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    fields_doubles_last = sorted(
        table.schema, key=lambda field: "double" in str(field.type)
    )
    rows = zip(*(table[field.name].to_pylist() for field in fields_doubles_last))
    return sorted(rows, key=lambda row: [_sort_key(value) for value in row])


def _is_close(left, right) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def _type_name(data_type: pa.DataType) -> str:
    return (
        f"{data_type.value_type}[]" if pa.types.is_list(data_type) else str(data_type)
    )


def assert_same_tables(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows in any order, comparing doubles to nine digits."""
    schemas = [
        [(f.name, _type_name(f.type)) for f in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], schemas
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert _is_close(actual_row, expected_row), (actual_row, expected_row)


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    """Assert that two DataFrames match, using `assert_same_tables`."""
    assert_same_tables(actual.toArrow(), expected.toArrow())


def run_duckdb_query(sql: str, data_dir: str) -> pa.Table:
    """Run the SQL in DuckDB against the tables in ``data_dir``."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame matches the reference SQL's result, using `assert_same_tables`."""
    assert_same_tables(actual.toArrow(), run_duckdb_query(sql, data_dir))

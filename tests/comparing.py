"""Helpers for comparing DataFrames with DuckDB query results and with each other, as multisets of rows."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def query_duckdb(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        return connection.sql(sql).to_arrow_table()


def rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as sorted tuples, converting timestamps to naive UTC."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    columns = (
        c.cast(pa.timestamp("us")) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    )
    return sort_rows(zip(*(column.to_pylist() for column in columns)))


def sort_rows(records: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first. Floats are excluded from the sort key because of possible rounding differences."""
    return sorted(
        records,
        key=lambda row: [(v is not None, v) for v in row if not isinstance(v, float)],
    )


def assert_same_rows(actual: list[tuple], expected: Iterable[tuple]) -> None:
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that ``df`` has the same column names, types and rows as the DuckDB query result."""
    actual = df.toArrow()
    expected = query_duckdb(sql, data_dir)
    assert _columns(actual) == _columns(
        expected
    ), f"{_columns(actual)} != {_columns(expected)}"
    assert_same_rows(rows(actual), rows(expected))


def at(text: str) -> datetime:
    """Parse an ISO timestamp, defaulting the date to 2020-03-02 if only a time is given."""
    return datetime.fromisoformat(text if "-" in text else f"2020-03-02 {text}")


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _is_close(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other

"""Assertions that compare query results regardless of row order."""

import math
from collections.abc import Iterable
from datetime import datetime

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from twotrack.schemas import TABLES


def _normalize_value(value):
    if isinstance(value, datetime):
        return round(value.timestamp() * 1_000_000)
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    return repr(value) if isinstance(value, list | dict) else value


def _sorted_rows(rows: pa.Table | Iterable[tuple]) -> list[tuple]:
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    normalized = [tuple(map(_normalize_value, row)) for row in rows]
    return sorted(
        normalized,
        key=lambda row: [
            f"{value + 0:.6g}" if isinstance(value, float) else str(value)
            for value in row
        ],
    )


def assert_rows(
    actual: DataFrame | pa.Table, expected: pa.Table | Iterable[tuple]
) -> None:
    """Assert that the rows match in any order, comparing floats with a tolerance for rounding error."""
    actual_rows = _sorted_rows(
        actual.toArrow() if isinstance(actual, DataFrame) else actual
    )
    expected_rows = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if actual_row != expected_row:
            approx_row = (
                pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
                for value in expected_row
            )
            assert actual_row == tuple(approx_row)
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(actual: pa.Table, sql: str, data_dir: str) -> None:
    """Assert that columns, types and rows match the result of ``sql`` in DuckDB over the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(sql).to_arrow_table()
    assert [(field.name, field.type.id) for field in actual.schema] == [
        (field.name, field.type.id) for field in expected.schema
    ]
    assert_rows(actual, expected)

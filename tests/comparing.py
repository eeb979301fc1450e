"""Helpers for comparing job output with a reference SQL query."""

import math
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(source_dir: str, sql: str) -> pa.Table:
    """Run a query with in-process DuckDB against the raw Parquet tables in ``source_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(source_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, preserving order and converting timestamps to naive UTC datetimes."""
    table = result.toArrow() if isinstance(result, DataFrame) else result

    def strip_timezone(value):
        return value.replace(tzinfo=None) if isinstance(value, datetime) else value

    return [tuple(map(strip_timezone, row.values())) for row in table.to_pylist()]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | list[tuple]
) -> None:
    """Assert that rows match in any order, including duplicates. Only floats are compared with a tolerance."""
    if not isinstance(expected, list):
        assert actual.schema.names == expected.schema.names
        expected = collect_rows(expected)
    actual_rows = sorted(collect_rows(actual), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    for one, other in zip(actual_rows, expected_rows):
        assert len(one) == len(other) and all(
            map(_values_match, one, other)
        ), f"\n  got {one}\n want {other}"
    assert len(actual_rows) == len(expected_rows)


def _sort_key(row: tuple) -> list:
    exact_keys = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    float_keys = [
        math.inf if math.isnan(value) else value
        for value in row
        if isinstance(value, float)
    ]
    return [[value is None for value in row], exact_keys, float_keys]


def _values_match(one, other) -> bool:
    if isinstance(one, float) and not isinstance(other, Decimal | None):
        return math.isclose(one, other, rel_tol=1e-9) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other

"""Helpers for comparing query results, ignoring row order."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = ("vehicle_reports", "feed_files", "lean_snapshots", "feed_polls", "grid_polls")


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def as_tuples(rows: DataFrame | pa.Table | list) -> list[tuple]:
    """Convert rows to tuples. Timestamp columns become naive UTC datetimes."""
    if isinstance(rows, list):
        return [tuple(row) for row in rows]
    return list(
        zip(
            *(
                column.cast(_normalize_arrow_type(column.type)).to_pylist()
                for column in _collect_if_dataframe(rows).columns
            )
        )
    )


def assert_same_rows(
    actual: DataFrame | pa.Table | list, expected: DataFrame | pa.Table | list
) -> None:
    """Assert that both inputs have the same rows in any order, with a float tolerance of 1e-9.

    If both are tables, their column names and types must also match.
    """
    actual, expected = _collect_if_dataframe(actual), _collect_if_dataframe(expected)
    if isinstance(actual, pa.Table) and isinstance(expected, pa.Table):
        schemas = [
            [(field.name, _normalize_arrow_type(field.type)) for field in t.schema]
            for t in (actual, expected)
        ]
        assert schemas[0] == schemas[1], f"columns {schemas[0]} instead of {schemas[1]}"
    actual_rows, expected_rows = (
        sorted(as_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for left, right in zip(actual_rows, expected_rows):
        rows_match = left == right or (
            len(left) == len(right) and all(map(_values_match, left, right))
        )
        assert rows_match, f"{left} instead of {right}"


def _collect_if_dataframe(rows: DataFrame | pa.Table | list) -> pa.Table | list:
    return rows.toArrow() if isinstance(rows, DataFrame) else rows


def _normalize_arrow_type(data_type: pa.DataType) -> pa.DataType:
    return pa.timestamp("us") if pa.types.is_timestamp(data_type) else data_type


def _sort_key(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        f"{value + 0.0:.10g}" for value in row if isinstance(value, float)
    ]


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other

"""Test helpers for comparing Spark results with equivalent DuckDB queries."""

from __future__ import annotations

import math
from importlib.resources import files
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from varloom.plans import estimates
from varloom.plans.catalog import with_definitions


def run_sql(tables_dir: str | Path, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in `tables_dir`."""
    with duckdb.connect() as connection:
        for path in Path(tables_dir).glob("*.parquet"):
            source_path = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{source_path}')"
            )
        return pa.table(connection.sql(statement))


def fetch_sql_rows(tables_dir: str | Path, statement: str) -> list[tuple]:
    """Run a statement with the shared SQL definitions available and return its sorted rows."""
    return to_sorted_rows(run_sql(tables_dir, with_definitions(statement)))


def fetch_ground_truth(tables_dir: str | Path, name: str) -> list[tuple]:
    """Return the exact results for an estimate by running `<name>.sql` from `estimates`."""
    return fetch_sql_rows(
        tables_dir, files(estimates).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )


def to_sorted_rows(table: pa.Table | DataFrame) -> list[tuple]:
    """Return all rows as tuples, sorted deterministically by value."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def _sort_key(value: object) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, (list, tuple)):
        return (1, tuple(map(_sort_key, value)))
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, float(f"{value:.7g}"))
    return (1, value)


def _close(a: object, b: object) -> bool:
    if isinstance(a, dict) and isinstance(b, dict):
        return list(a) == list(b) and _close(list(a.values()), list(b.values()))
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(map(_close, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b and type(a) is type(b)


def assert_tables_equal(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, integer widths and rows match, ignoring row order."""
    if isinstance(actual, DataFrame):
        actual = actual.toArrow()
    assert actual.column_names == expected.column_names
    for got, want in zip(actual.schema, expected.schema):
        if pa.types.is_integer(got.type) or pa.types.is_integer(want.type):
            assert got.type == want.type, f"{got.name}: {got.type} is not {want.type}"
    actual_rows = to_sorted_rows(actual)
    expected_rows = to_sorted_rows(expected)
    for got, want in zip(actual_rows, expected_rows):
        assert _close(got, want), f"\nfound  {got}\nwanted {want}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, not {len(expected_rows)}"

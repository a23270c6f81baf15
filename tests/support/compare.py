"""Helpers for comparing Spark results with independently computed rows."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tillhouse.definitions import with_shared_ctes
from tillhouse.schemas import RAW_TABLES


def run_sql(data_dir: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the raw tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in RAW_TABLES:
            path = Path(data_dir, f"{name}.parquet")
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM '{source}'")
        result = connection.sql(query)
        return result.columns, result.fetchall()


def run_reference_query(data_dir: str, query: str) -> list[tuple]:
    """Return the rows of a query that may use the ``sales`` and ``labelled_sales`` CTEs."""
    return run_sql(data_dir, with_shared_ctes(query))[1]


def assert_matches_sql(actual: DataFrame, data_dir: str, query: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the query result."""
    columns, rows = run_sql(data_dir, query)
    assert actual.columns == columns
    assert_same_rows(actual, rows)


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that both inputs have the same rows in any order, with a small tolerance for floats."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for found, wanted in zip(actual, expected):
        rows_match = found == wanted or (
            len(found) == len(wanted) and all(map(_values_match, found, wanted))
        )
        assert rows_match, f"{found} is not {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _sort_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    def non_float_sort_key(row: tuple) -> list:
        return [
            (value is not None, value) for value in row if not isinstance(value, float)
        ]

    collected_rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(map(tuple, collected_rows), key=non_float_sort_key)


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and wanted is not None:
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted

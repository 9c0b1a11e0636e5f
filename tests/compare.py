"""Assertion helpers that compare tables regardless of row order."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from lodgewind.schemas import INPUT_TABLES


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows by non-float columns first, so rounding errors do not change the order."""
    rows = [tuple(row) for row in rows]
    num_columns = len(rows[0]) if rows else 0
    is_float = [
        any(isinstance(row[index], float) for row in rows)
        for index in range(num_columns)
    ]
    sort_order = sorted(range(num_columns), key=is_float.__getitem__)
    return sorted(
        rows, key=lambda row: [(row[index] is None, row[index]) for index in sort_order]
    )


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-8, abs_tol=1e-8)
    return actual == expected


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
):
    """Assert that rows and duplicate counts match, comparing floats with a tolerance."""
    actual, expected = (
        _sort_rows(rows.collect() if isinstance(rows, DataFrame) else rows)
        for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(actual, expected, strict=True):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against the input tables and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        relation = connection.sql(sql)
        return list(relation.columns), relation.fetchall()


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the DuckDB query result."""
    columns, rows = run_sql(sql, data_dir)
    assert actual.columns == columns
    assert_rows_equal(actual, rows)

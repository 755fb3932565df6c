"""Helpers for comparing Spark results with DuckDB query results over the same tables."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def _sort_key(row: Sequence) -> tuple:
    """Sort by non-float values first so that floating-point error does not change the row order."""
    exact_values = [
        (index, value)
        for index, value in enumerate(row)
        if not isinstance(value, float | None)
    ]
    return (
        [index for index, _ in exact_values],
        exact_values,
        [value for value in row if isinstance(value, float)],
    )


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], ordered: bool = False
) -> None:
    """Assert that the rows are equal, including duplicates. Floats are compared with a small tolerance."""
    actual, expected = [tuple(row) for row in actual], [tuple(row) for row in expected]
    if not ordered:
        actual, expected = sorted(actual, key=_sort_key), sorted(
            expected, key=_sort_key
        )
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(
    result_df: DataFrame, sql: str, data_dir: str, ordered: bool = False
) -> int:
    """Assert that the DataFrame matches the query's columns and rows, and return the row count."""
    columns, rows = run_sql(sql, data_dir)
    assert result_df.columns == columns, f"{result_df.columns} != {columns}"
    assert_same_rows(result_df.collect(), rows, ordered)
    return len(rows)

"""Helpers for inspecting results and comparing them with DuckDB queries over the same files."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from loanloom.sources.schemas import SOURCE_SCHEMAS


def run_sql(source_dir: str | Path, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the source tables and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in SOURCE_SCHEMAS:
            path = Path(source_dir) / f"{name}.parquet"
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{file_pattern}')"
            )
        result = connection.execute(query)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(
    actual_df: DataFrame, source_dir: str | Path, query: str
) -> None:
    """Assert equal columns (in order) and rows (in any order), comparing doubles to 9 digits."""
    columns, expected = run_sql(source_dir, query)
    assert actual_df.columns == columns
    assert_same_rows(actual_df.collect(), expected)


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted rows as tuples, or sorted values when a single column is given."""
    rows = sorted(map(tuple, df.select(*columns or ["*"]).collect()), key=_sort_key)
    return [row[0] for row in rows] if len(columns) == 1 else rows


def get_file_mtimes(directory: str | Path) -> dict[Path, int]:
    """Map each file to its modification time, so tests can detect writes."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def assert_same_rows(actual: list, expected: list) -> None:
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _values_equal(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def _sort_key(value: object) -> tuple:
    if isinstance(value, (tuple, list)):
        return (1, [_sort_key(item) for item in value])
    if isinstance(value, float):
        return (1, float(f"{value:.7g}"))
    return (0,) if value is None else (1, value)


def _values_equal(left: object, right: object) -> bool:
    if type(left) is not type(right):
        return False
    if isinstance(left, (tuple, list)):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    if isinstance(left, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right

"""Helpers for comparing Spark results with equivalent DuckDB SQL queries and for inspecting query plans."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def _normalize_value(value):
    """Convert lists to tuples and strip time zones. Timestamps arrive in UTC, matching the SQL's naive timestamps."""
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    return tuple(value) if isinstance(value, list) else value


def _sort_rows(rows) -> list[tuple]:
    normalized = (tuple(map(_normalize_value, row)) for row in rows)
    return sorted(
        normalized,
        key=lambda row: [
            (value is None, value) for value in row if not isinstance(value, float)
        ],
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls last, with timestamps in UTC regardless of the system time zone."""
    table = (df.select(*columns) if columns else df).toArrow()
    return _sort_rows(
        zip(*(column.to_pylist() for column in table.columns), strict=True)
    )


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return its column names and sorted rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.sql(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{source}')"
            )
        result = connection.sql(sql)
        return list(result.columns), _sort_rows(result.fetchall())


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected and type(actual) is type(expected)


def assert_same_rows(actual: list[tuple], expected) -> None:
    """Assert that the rows match, reporting the first mismatch. Floats are compared with a small tolerance."""
    expected = _sort_rows(expected)
    for got, want in zip(actual, expected, strict=False):
        assert len(got) == len(want) and all(
            map(_values_match, got, want)
        ), f"got {got}, expected {want}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame and the SQL result have the same columns, in order, and the same rows."""
    columns, expected = run_sql(sql, data_dir)
    assert df.columns == columns, f"got the columns {df.columns}, expected {columns}"
    assert_same_rows(collect_sorted_rows(df), expected)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. After an action on the same DataFrame, this is the final executed plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the DataFrame and count the shuffle records written. It must have been planned with AQE disabled."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    total = 0
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange":
            total += node.metrics().apply("shuffleRecordsWritten").value()
        nodes += map(node.children().apply, range(node.children().size()))
    return total

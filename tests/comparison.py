"""Compare Spark and DuckDB results as multisets of rows."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

TABLES = (
    "landing_files",
    "landing_lines",
    "trip_records",
    "payment_labels",
    "city_events",
    "city_zones",
)

# Maps each Spark type to its DuckDB equivalent.
SQL_TYPES = {
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "string": "VARCHAR",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
    "array<string>": "VARCHAR[]",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database loaded with the tables in ``data_dir``."""
    connection = duckdb.connect()
    for table in TABLES:
        path = Path(data_dir, f"{table}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create(table)
    return connection


def assert_matches_sql(
    result: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that ``result`` has the same column names, types and rows as the DuckDB query."""
    expected = connection.sql(sql)
    assert [(name, SQL_TYPES[dtype]) for name, dtype in result.dtypes] == [
        (name, str(dtype)) for name, dtype in zip(expected.columns, expected.types)
    ]
    assert_same_rows(
        zip(*(column.to_pylist() for column in result.toArrow())), expected.fetchall()
    )


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, treating NaNs as equal and comparing doubles with a tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for left, right in zip(actual, expected):
        assert left == right or (
            len(left) == len(right) and all(map(_values_match, left, right))
        ), f"{left} is not {right}"


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float | int):
        return math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-12) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected


def _sort_key(row: tuple) -> tuple[str, list[float]]:
    """Sort by exact values first, so that floating-point error cannot change the order."""
    exact_values = [
        0.0 if isinstance(value, float) and not math.isnan(value) else value
        for value in row
    ]
    return repr(exact_values), [
        value for value in row if isinstance(value, float) and not math.isnan(value)
    ]

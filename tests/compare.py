"""Order-insensitive assertions for comparing results with reference SQL or expected rows."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tallyvault.sources.schemas import SCHEMAS

SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "DATE": "date",
    "BOOLEAN": "boolean",
    "TIMESTAMP": "timestamp_ntz",
}


def connect(data_dir) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(data_dir) / f"{table}.parquet"
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
    return connection


def sort_rows(rows) -> list[tuple]:
    """Convert rows or a DataFrame to tuples, sorted by non-float values first, then by floats."""
    if isinstance(rows, DataFrame):
        rows = rows.collect()

    def sort_key(row):
        exact_key = [
            (value is not None, 0 if isinstance(value, float) else value)
            for value in row
        ]
        return exact_key, [value for value in row if isinstance(value, float)]

    return sorted((tuple(row) for row in rows), key=sort_key)


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(actual, expected) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert len(actual_row) == len(expected_row) and all(
                map(_values_match, actual_row, expected_row)
            ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir) -> None:
    """Assert that the result matches the SQL query's column names, types and rows."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        types = [SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in expected.types]
        assert result.dtypes == list(zip(expected.columns, types)), (
            result.dtypes,
            types,
        )
        assert_same_rows(result, expected.fetchall())

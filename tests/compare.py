"""Assertions that compare a DataFrame with DuckDB results or expected rows, ignoring row order."""

import math
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame

from intake_analytics.sources.tables import SOURCE_SCHEMAS

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each source table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SOURCE_SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def fetch_sql_rows(data_dir: str, query: str) -> list[tuple]:
    with connect(data_dir) as connection:
        return connection.execute(query).fetchall()


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that column names, types and rows match, ignoring the wall-clock run timestamp."""
    df = df.drop("week_processed")
    sql_schema = fetch_sql_rows(data_dir, f"DESCRIBE {query}")
    assert df.dtypes == [
        (name, _SPARK_TYPES.get(dtype, dtype)) for name, dtype, *_ in sql_schema
    ]
    assert_same_rows(df.collect(), fetch_sql_rows(data_dir, query))


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match as multisets, allowing floating-point error from summation order."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _sort_key(row: tuple) -> list[str]:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys + [
        f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
    ]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-9)
    return left == right

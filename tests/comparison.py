"""Helpers for comparing a Spark result with a DuckDB query over the same tables."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from windrow.jobs.sql import with_shared_views

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BLOB": "binary",
    "BOOLEAN": "boolean",
    "DOUBLE": "double",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        files = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.read_parquet(str(files)).create_view(table_path.stem)
    return connection


def query_duckdb(sql: str, data_dir: str) -> list[tuple]:
    """Run a query in DuckDB and return its rows. The query may reference the shared views."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(with_shared_views(sql)).fetchall()


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that columns, types and rows match the DuckDB result, comparing doubles with a small tolerance."""
    with connect_duckdb(data_dir) as connection:
        relation = connection.sql(sql)
        expected_dtypes = [
            (name, _SPARK_TYPES[str(dtype)])
            for name, dtype in zip(relation.columns, relation.types)
        ]
        expected = sorted(relation.fetchall(), key=_sort_key)
    assert result_df.dtypes == expected_dtypes

    actual = sorted(map(tuple, result_df.collect()), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            map(_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def _sort_key(row: tuple) -> list:
    return [(value is None, value) for value in row if not isinstance(value, float)]


def _close(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other

"""Assertions for comparing Spark results with DuckDB query results and with each other."""

import math
import os
from datetime import datetime

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from feedloom.sources.tables import TABLE_SCHEMAS, table_path

# Rounded columns may differ by one in the last decimal place when the exact value is a rounding tie.
_COLUMN_TOLERANCES = {"ma5s": 1e-6, "rsi14": 1e-4, "rsi_with_last": 1e-4}


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = table_path(data_dir, name)
            if os.path.exists(path):
                file_glob = f"{path}/*.parquet" if os.path.isdir(path) else path
                connection.read_parquet(file_glob).create_view(name)
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(
    result_df: DataFrame, data_dir: str, query: str, free=()
) -> None:
    """Assert that the result matches the query's rows and that its only extra columns are those in ``free``."""
    expected = run_sql(data_dir, query)
    assert sorted(result_df.columns) == sorted([*expected.column_names, *free])
    assert expected.num_rows > 0
    assert_same_rows(result_df.select(expected.column_names), expected)


def assert_same_rows(
    actual: DataFrame, expected: DataFrame | pa.Table | list[tuple]
) -> None:
    """Assert that rows match in any order, comparing doubles to nine digits or within the column's tolerance."""
    columns = actual.columns
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for row, expected_row in zip(actual_rows, expected_rows, strict=True):
        if row != expected_row:
            for name, value, expected_value in zip(
                columns, row, expected_row, strict=True
            ):
                assert _values_match(
                    name, value, expected_value
                ), f"{name}: {row} instead of {expected_row}"


def _sorted_rows(rows) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns), strict=True)
    normalized_rows = [tuple(_normalize_value(value) for value in row) for row in rows]
    return sorted(
        normalized_rows,
        key=lambda row: (repr([v for v in row if type(v) is not float]), repr(row)),
    )


def _normalize_value(value):
    return f"{value.timestamp():.6f}" if isinstance(value, datetime) else value


def _values_match(name: str, actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(
            actual,
            expected,
            rel_tol=1e-9,
            abs_tol=_COLUMN_TOLERANCES.get(name, 1e-10) * 1.001,
        )
    return actual == expected

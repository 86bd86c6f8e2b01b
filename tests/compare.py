"""Helpers for comparing Spark results with expected rows and DuckDB query results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame

from tillcards.definitions import sql_definition
from tillcards.sources.schemas import SCHEMAS

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect(warehouse_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in `warehouse_dir`."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.read_parquet(f"{warehouse_dir}/{table}.parquet").create_view(table)
    return connection


def query_sql_definition(
    warehouse_dir: str, name: str, query: str = "SELECT * FROM result"
) -> list[tuple]:
    """Return the rows of `query`, with the SQL definition `name` available as the CTE `result`."""
    return (
        connect(warehouse_dir)
        .sql(f"WITH result AS ({sql_definition(name)}) {query}")
        .fetchall()
    )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    collected = map(tuple, df.select(*columns or "*").collect())
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the initial physical plan, or the final one once `df` has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order. Doubles use a tolerance, as summation order varies."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"


def assert_matches_sql(df: DataFrame, warehouse_dir: str, sql: str) -> None:
    """Assert that `df` has the column names, types and rows of a non-empty DuckDB query result."""
    expected = connect(warehouse_dir).sql(sql)
    expected_types = [
        SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert sorted(df.dtypes) == sorted(zip(expected.columns, expected_types))
    expected_rows = expected.select(*df.columns).fetchall()
    assert expected_rows, "two empty results would prove nothing"
    assert_same_rows(df.collect(), expected_rows)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def _sort_key(row: Sequence) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    rounded_floats = [
        f"{value + 0.0:.6g}" if isinstance(value, float) else "" for value in row
    ]
    return exact_values, rounded_floats

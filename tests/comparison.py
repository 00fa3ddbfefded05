"""Helpers for creating test DataFrames and comparing results with expected rows or reference SQL."""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Callable, Iterable
from fractions import Fraction
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from retailflow.check_sql import check_sql, with_views
from retailflow.sources.schemas import SCHEMAS


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the feeds in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def run_sql_with_views(sql: str, data_dir: str) -> list[tuple]:
    """Run a query that may reference the shared views and return its rows."""
    return run_sql(with_views(sql), data_dir)[1]


def get_sql_columns(query: Callable, data_dir: str) -> list[str]:
    return run_sql(f"{check_sql(query)} LIMIT 0", data_dir)[0]


def create_df(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from local rows, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [value for value in row if isinstance(value, float)]


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return type(left) is type(right) and left == right


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows match, ignoring order and floating-point rounding error."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    mismatches = [
        (a, e) for a, e in zip(actual, expected) if not all(map(_values_equal, a, e))
    ]
    if len(actual) != len(expected):
        extra = Counter(actual) - Counter(expected)
        missing = Counter(expected) - Counter(actual)
        examples = f"extra {list(extra)[:3]}, missing {list(missing)[:3]}"
        raise AssertionError(f"{len(actual)} rows for {len(expected)}; {examples}")
    assert not mismatches, f"{len(mismatches)} rows differ, first {mismatches[:2]}"


def _with_parsed_payload(rows: list[tuple], columns: list[str]) -> list[tuple]:
    """Normalize the JSON ``payload`` column to compare exact values, ignoring key order and formatting."""

    def normalize_json(payload: str) -> str:
        return json.dumps(
            json.loads(payload, parse_float=Fraction), sort_keys=True, default=repr
        )

    return [
        tuple(
            normalize_json(value) if name == "payload" else value
            for name, value in zip(columns, row)
        )
        for row in rows
    ]


def assert_matches_sql(result_df: DataFrame, query: Callable, data_dir: str) -> None:
    columns, rows = run_sql(check_sql(query), data_dir)
    assert result_df.columns == columns
    assert_same_rows(
        _with_parsed_payload(result_df.collect(), columns),
        _with_parsed_payload(rows, columns),
    )

"""Compare Spark and DuckDB results as multisets of rows."""

import math
from collections import Counter
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from rewardlens.plans.sql import with_shared_ctes
from rewardlens.sources.schemas import SPECS


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory database with a view for each raw Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SPECS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def run_sql(data_dir: str | Path, query: str) -> list[tuple]:
    """Run a DuckDB query that may reference the shared CTEs and return its rows."""
    return connect_duckdb(data_dir).sql(with_shared_ctes(query)).fetchall()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, converting timezone-aware timestamps to naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(
        zip(
            *[
                [_normalize_value(value) for value in column.to_pylist()]
                for column in table.columns
            ]
        )
    )


def assert_same_rows(
    actual: DataFrame | list[tuple], expected: DataFrame | list[tuple]
) -> None:
    """Assert that the rows are equal as multisets, comparing floats within a tolerance."""
    actual_rows, expected_rows = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else map(tuple, rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    if len(actual_rows) == len(expected_rows) and all(
        map(_rows_close, actual_rows, expected_rows)
    ):
        return
    unexpected = Counter(actual_rows) - Counter(expected_rows)
    missing = Counter(expected_rows) - Counter(actual_rows)
    raise AssertionError(
        f"{len(actual_rows)} rows instead of {len(expected_rows)}\n"
        f"unexpected: {list(unexpected)[:3]}\nmissing: {list(missing)[:3]}"
    )


def assert_matches_sql(actual_df: DataFrame, query: str, data_dir: str | Path) -> None:
    """Assert that the schema and rows match a self-contained DuckDB query run on ``data_dir``."""
    actual = actual_df.toArrow()
    expected = connect_duckdb(data_dir).sql(query).to_arrow_table()
    assert [(field.name, _normalize_type(field.type)) for field in actual.schema] == [
        (field.name, _normalize_type(field.type)) for field in expected.schema
    ]
    assert_same_rows(collect_rows(actual), collect_rows(expected))


def _normalize_type(data_type: pa.DataType) -> str:
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _sort_key(row: tuple):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _rows_close(left: tuple, right: tuple) -> bool:
    return len(left) == len(right) and all(
        (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(left, right)
    )

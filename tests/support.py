"""Helpers for building test tables and comparing results."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path
from types import ModuleType

import duckdb
import pytest
from pyspark.sql import DataFrame

_SPARK_TYPES = {
    "INTEGER": "int",
    "VARCHAR": "string",
    "TIMESTAMP": "timestamp_ntz",
    "BLOB": "binary",
}


def write_data_folder(data_dir: Path, **tables: DataFrame) -> str:
    """Write each DataFrame to `<data_dir>/<name>.parquet` and return the directory path."""
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/**/*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection


def jobs_with_reference_sql(jobs: ModuleType, statements: ModuleType) -> list:
    """Return (job, SQL) pytest parameters for each job with a reference SQL statement of the same name."""
    names = [
        name
        for name in vars(statements)
        if name[0].isupper() and hasattr(jobs, name.lower())
    ]
    return [
        pytest.param(
            getattr(jobs, name.lower()), getattr(statements, name), id=name.lower()
        )
        for name in names
    ]


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as a list of plain tuples."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    tolerance: float = 1e-7,
) -> None:
    """Assert that rows match, ignoring order. Floats may differ by `tolerance`, relative or absolute."""
    actual_rows = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else map(tuple, actual),
        key=_sort_key,
    )
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match DuckDB's result for `sql` over the same tables."""
    expected = connect_duckdb(data_dir).sql(sql)
    assert df.dtypes == [
        (name, _spark_type(str(dtype)))
        for name, dtype in zip(expected.columns, expected.types)
    ]
    assert_rows(df, expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _spark_type(dtype: str) -> str:
    return (
        f"array<{_spark_type(dtype[:-2])}>"
        if dtype.endswith("[]")
        else _SPARK_TYPES.get(dtype, dtype.lower())
    )


def _sort_key(row: tuple) -> tuple:
    exact = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float | list)
    ]
    return (
        exact,
        [value is None for value in row],
        [round(value, 6) for value in row if isinstance(value, float)],
    )


def _is_close(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected

"""Helpers for comparing results, ignoring row order and tolerating float differences from summation order."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {
    "varchar": "string",
    "integer": "int",
    "hugeint": "bigint",
    "timestamp": "timestamp_ntz",
}


def run_sql(
    sql: str, data_dir: Path | str
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run `sql` in DuckDB over the tables in `data_dir` and return the schema (with Spark type names) and rows."""
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            connection.read_parquet(str(files)).create_view(table.stem)
        result = connection.sql(sql)
        return (
            list(zip(result.columns, map(_spark_type, map(str, result.types)))),
            result.fetchall(),
        )


def sorted_rows(result: DataFrame | Iterable[tuple]) -> list[tuple]:
    if isinstance(result, DataFrame):
        result = zip(*(column.to_pylist() for column in result.toArrow().columns))
    return sorted(map(tuple, result), key=_sort_key)


def assert_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    actual = sorted_rows(actual)
    expected = sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: Path | str) -> None:
    expected_dtypes, expected_rows = run_sql(sql, data_dir)
    assert (
        result.dtypes == expected_dtypes
    ), f"got {result.dtypes}, expected {expected_dtypes}"
    assert_rows(result, expected_rows)


def _spark_type(name: str) -> str:
    if name.endswith("[]"):
        return f"array<{_spark_type(name[:-2])}>"
    return _SPARK_TYPES.get(name.lower(), name.lower())


def _sort_key(row: tuple) -> tuple:
    non_floats = [value for value in row if not isinstance(value, float)]
    return repr(non_floats), [
        f"{value + 0.0:.6g}" if isinstance(value, float) else "" for value in row
    ]


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b

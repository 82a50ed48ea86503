"""Compare Spark results with expected rows or with a DuckDB statement, ignoring row order."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from redeemark.statements import statement

SPARK_TYPES = {
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
    "BOOLEAN": "boolean",
    "DOUBLE[]": "array<double>",
}


def run_sql(sql: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run ``sql`` in DuckDB on the tables in ``data_dir``; return its columns, with Spark type names, and its rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        result = connection.sql(sql)
        columns = [
            (name, SPARK_TYPES.get(str(dtype), str(dtype)))
            for name, dtype in zip(result.columns, result.types)
        ]
        return columns, result.fetchall()


def query_statement(
    name: str, columns: str, data_dir: str, condition: str = "true"
) -> list[tuple]:
    """Select ``columns`` from the named SQL statement, filtered by ``condition``."""
    return run_sql(
        f"SELECT {columns} FROM ({statement(name)}) WHERE {condition}", data_dir
    )[1]


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``result`` has the same column names, types and rows as the output of ``sql``."""
    columns, rows = run_sql(sql, data_dir)
    assert result.dtypes == columns
    assert_same_rows(result, rows)


def assert_same_rows(
    result: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that both inputs have the same rows, including duplicates, within floating-point tolerance."""
    actual_rows, expected_rows = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (result, expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} instead of {expected_row}"


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return 1, [_sort_key(item) for item in value]
    if value is None:
        return 0, 0
    return 1, round(value + 1.2345e-8, 7) if isinstance(value, float) else value


def _values_match(one, other) -> bool:
    if isinstance(one, (list, tuple)) and isinstance(other, (list, tuple)):
        return len(one) == len(other) and all(map(_values_match, one, other))
    if isinstance(one, float) and other is not None:
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=2e-9)
    return one == other

"""Helpers for comparing results regardless of row order."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tallyline.sources.tables import SCHEMAS

SPARK_TYPE_NAMES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect(config={"threads": 1})
    for name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection


def _spark_type(name: str) -> str:
    return (
        f"array<{_spark_type(name[:-2])}>"
        if name.endswith("[]")
        else SPARK_TYPE_NAMES[name]
    )


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=1e-8, abs_tol=1e-9)
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_values_match, left, right))
    return left == right


def _sort_rows(rows: Iterable) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact_values = [
            repr(value) for value in row if not isinstance(value, (float, type(None)))
        ]
        return exact_values, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows(actual: DataFrame | Iterable, expected: DataFrame | Iterable) -> None:
    """Assert that both inputs have the same rows in any order, within floating-point tolerance."""
    collected = (
        rows.collect() if isinstance(rows, DataFrame) else rows
        for rows in (actual, expected)
    )
    actual_rows, expected_rows = map(_sort_rows, collected)
    differences = [
        pair for pair in zip(actual_rows, expected_rows) if not _values_match(*pair)
    ]
    assert (
        not differences
    ), f"{len(differences)} rows differ, first {str(differences[0])[:600]}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``result`` has the same columns, types and rows as the DuckDB query."""
    with connect(data_dir) as connection:
        cursor = connection.execute(sql)
        expected_dtypes = [
            (name, _spark_type(str(dtype))) for name, dtype, *_ in cursor.description
        ]
        assert (
            result.dtypes == expected_dtypes
        ), f"{result.dtypes}, expected {expected_dtypes}"
        assert_rows(result, cursor.fetchall())


def read_output_lines(output_dir: Path) -> list[str]:
    """Read the lines of a directory's part files, in file name order."""
    parts = sorted(output_dir.glob("part-*"))
    return [line for part in parts for line in part.read_text().split("\n")[:-1]]


def rows_scanned(rows: DataFrame) -> int:
    """Return the number of rows a filtered scan reads after file and page skipping."""
    rows.collect()
    scan = rows._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()

"""Helpers for comparing Spark results with equivalent DuckDB queries."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tests.support.tables import arrow_to_tuples


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the plain Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in statement:
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(file_pattern)).create_view(path.stem)
        return pa.table(connection.sql(statement))


def _sort_key(row: tuple) -> tuple:
    return tuple((value is None, 0 if value is None else value) for value in row)


def _values_equal(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other


def assert_same_table(
    actual: pa.Table, expected: pa.Table, in_order: bool = False
) -> None:
    """Assert that both tables have the same column names, column types and rows."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    row_lists = [arrow_to_tuples(actual), arrow_to_tuples(expected)]
    if not in_order:
        row_lists = [sorted(rows, key=_sort_key) for rows in row_lists]
    for actual_row, expected_row in zip(*row_lists, strict=True):
        assert actual_row == expected_row or all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def assert_matches_sql(
    result_df: DataFrame, statement: str, data_dir: str, in_order: bool = False
) -> None:
    """Assert that the DataFrame matches DuckDB's result for the statement on the dataset."""
    assert_same_table(result_df.toArrow(), run_sql(statement, data_dir), in_order)

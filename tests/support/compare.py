"""Helpers for comparing results regardless of row order, with a floating-point tolerance."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from kneepoint.definitions import build_job_sql
from kneepoint.schema import TABLE_SCHEMAS


def run_sql(input_dir, statement: str) -> pa.Table:
    """Run a DuckDB statement against a directory of input tables and return the result."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(input_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        return pa.table(connection.sql(statement))


def to_records(rows: DataFrame | pa.Table | list[dict]) -> list[dict]:
    """Convert a DataFrame or Arrow table to a list of dicts. Lists are returned unchanged."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    return rows.to_pylist() if isinstance(rows, pa.Table) else rows


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that both results contain the same rows, including duplicates, in any order."""
    actual, expected = (
        sorted(to_records(rows), key=_sort_key) for rows in (actual, expected)
    )
    for row, expected_row in zip(actual, expected):
        assert row.keys() == expected_row.keys()
        mismatches = {
            k: (row[k], expected_row[k])
            for k in row
            if not _is_close(row[k], expected_row[k], tolerance)
        }
        assert not mismatches, f"{mismatches} in {row}"
    assert len(actual) == len(expected)


def assert_matches_sql_definition(result_df: DataFrame, job: str, input_dir) -> None:
    """Assert that the result's columns, types and rows match the job's SQL definition."""
    actual = result_df.toArrow()
    expected = run_sql(input_dir, build_job_sql(job))
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def _sort_key(row: dict) -> tuple:
    values = [row[name] for name in sorted(row)]
    non_float_key = [
        "" if isinstance(value, float) else repr(value) for value in values
    ]
    return non_float_key, [value for value in values if isinstance(value, float)]


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected

"""Helpers for comparing results against expected rows and reference SQL."""

import io
import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from personmonth.queries.definitions import build_query_sql
from personmonth.schemas import INPUT_TABLES


def collect_rows(table: DataFrame | pa.Table | Iterable) -> list[tuple]:
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        return list(zip(*(column.to_pylist() for column in table.columns)))
    return [tuple(row) for row in table]


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that rows match in any order, comparing floats with a relative tolerance."""
    actual_rows, expected_rows = (
        sorted(collect_rows(table), key=_sort_key) for table in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = all(
            _is_close(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert (
            rows_match
        ), f"got {actual_row}, expected {expected_row} ({len(actual_rows)} and {len(expected_rows)} rows)"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def count_rows_per_file(directory: Path) -> dict[Path, int]:
    """Return the row count of each Parquet part file under a directory."""
    return {
        file: pq.read_metadata(file).num_rows
        for file in directory.rglob("part-*.parquet")
    }


def run_reference_sql(query_name: str, tables_dir: str) -> pa.Table:
    """Run a query's reference SQL in DuckDB to get the expected result."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table in INPUT_TABLES:
            path = Path(tables_dir, f"{table}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                conn.read_parquet(str(files)).create_view(table)
        return conn.sql(build_query_sql(query_name)).to_arrow_table()


def assert_matches_reference_sql(
    result_df: DataFrame, query_name: str, tables_dir: str
) -> None:
    actual = result_df.toArrow()
    expected = run_reference_sql(query_name, tables_dir)
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert_same_rows(actual, expected)


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [
        str(value.timestamp()) if isinstance(value, datetime) else repr(value)
        for value in row
        if not isinstance(value, float)
    ]
    return non_float_keys, [
        f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
    ]


def _is_close(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(a, b, rel_tol=tolerance, abs_tol=1e-12)
    return a == b

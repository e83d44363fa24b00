"""Helpers for comparing a job's result with SQL output or expected rows, ignoring row order."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(statement: str, data_dir) -> pa.Table:
    """Run a SQL statement in DuckDB with the tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(statement))


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC)
    return value + 0.0 if isinstance(value, float) else value


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, preserving order and converting timezone-aware timestamps to UTC."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(
        zip(
            *(
                [_normalize_value(v) for v in column.to_pylist()]
                for column in table.columns
            )
        )
    )


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(v) for v in row if not isinstance(v, float)]
    return non_floats, [f"{v:.6e}" if isinstance(v, float) else "" for v in row]


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected


def assert_rows(
    result: DataFrame | list[tuple], expected: list[tuple], tolerance=1e-9
) -> None:
    actual = sorted(
        result if isinstance(result, list) else collect_rows(result), key=_sort_key
    )
    expected = sorted(
        (tuple(map(_normalize_value, row)) for row in expected), key=_sort_key
    )
    for actual_row, expected_row in zip(actual, expected):
        rows_match = all(
            _is_close(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert (
            rows_match
        ), f"found {actual_row}, expected {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def _normalize_schema(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(arrow_type: pa.DataType) -> str:
        if pa.types.is_timestamp(arrow_type):
            return "instant" if arrow_type.tz else "clock"
        return str(arrow_type).removeprefix("large_").partition("<")[0]

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def assert_matches_sql(result: DataFrame, statement: str, data_dir) -> None:
    """Assert that the schema (column names, order and types) and rows match the SQL output."""
    actual = result.toArrow()
    expected = run_sql(statement, data_dir)
    assert _normalize_schema(actual) == _normalize_schema(
        expected
    ), f"{_normalize_schema(actual)} is not {_normalize_schema(expected)}"
    assert_rows(collect_rows(actual), collect_rows(expected))

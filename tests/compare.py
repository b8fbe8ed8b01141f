"""Helpers for comparing Spark results with the DuckDB reference SQL."""

import math
from importlib.resources import files
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from filmledger.registry import discover_queries
from filmledger.sources.inputs import TABLES
from filmledger.sqltext import load_sql

QUERIES = discover_queries()
SQL_STATEMENTS = {
    name: load_sql(f"{package}/{name}")
    for name, query in QUERIES.items()
    for package in [query.__module__.split(".")[1]]
    if files("filmledger").joinpath(f"{package}/{name}.sql").is_file()
}


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run ``sql`` in DuckDB against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in TABLES:
            path = Path(data_dir, f"{table.name}.parquet")
            if path.exists():
                pattern = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table.name} AS FROM read_parquet('{pattern}')"
                )
        return connection.sql(sql).to_arrow_table()


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    """Return the result of ``run_sql`` as a list of tuples."""
    return _to_tuples(run_sql(sql, data_dir))


def assert_matches_sql(
    df: DataFrame, sql: str, data_dir: str, in_order: bool = False
) -> None:
    """Assert that column names, types and values match, within floating-point tolerance."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    actual_rows = _to_tuples(actual)
    expected_rows = _to_tuples(expected)
    if not in_order:
        actual_rows.sort(key=_non_float_values)
        expected_rows.sort(key=_non_float_values)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def _get_column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(field.name, field.type) for field in table.schema]


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _non_float_values(row: tuple) -> list[str]:
    return [repr(value) for value in row if not isinstance(value, float)]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected

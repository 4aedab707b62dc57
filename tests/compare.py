"""Helpers for comparing query results as multisets of rows, ignoring row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from touchline.definitions import get_sql_definition
from touchline.sources.feeds import table_path
from touchline.sources.schemas import FEEDS, SIDE_INPUTS

TABLES = [feed.table for feed in FEEDS] + list(SIDE_INPUTS)


def run_reference_sql(name: str, input_root: str) -> pa.Table:
    """Run the named SQL definition against the input tables in DuckDB."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in TABLES:
            path = Path(table_path(input_root, table))
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(get_sql_definition(name)).to_arrow_table()


def rows_of(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as a sorted list of tuples, with timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    values = [table[name].to_pylist() for name in columns or table.column_names]
    return sort_rows(zip(*values, strict=True))


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: [_sort_key(value) for value in row])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that the rows match on the columns of ``expected``, with a tolerance for floats."""
    columns = (
        expected.columns if isinstance(expected, DataFrame) else expected.column_names
    )
    actual_rows = rows_of(actual, *columns)
    expected_rows = rows_of(expected, *columns)
    for left, right in zip(actual_rows, expected_rows, strict=False):
        assert left == right or all(
            map(_values_match, left, right)
        ), f"{columns}\n{left}\n{right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _sort_key(value) -> tuple:
    if isinstance(value, list):
        value = [_sort_key(element) for element in value]
    return (value is not None, round(value, 6) if isinstance(value, float) else value)


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other

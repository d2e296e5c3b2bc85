"""Helpers to compare a query's column names, types and rows with a DuckDB reference result."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from barmill.schemas import DATASET_SCHEMAS


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a SQL query in DuckDB against the tables in a dataset directory."""
    with duckdb.connect() as connection:
        for name in DATASET_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(name)
        return pa.table(connection.sql(sql))


def _type_name(column_type: pa.DataType) -> str:
    if pa.types.is_list(column_type):
        return f"list of {column_type.value_type}"
    return str(column_type)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Return the rows in an order that is insensitive to floating-point rounding errors."""
    exact_mask = [
        not pa.types.is_floating(column_type) for column_type in table.schema.types
    ]

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            repr(value) for value, is_exact in zip(row, exact_mask) if is_exact
        ]
        return exact_values, [
            f"{value:.6g}" for value in row if isinstance(value, float)
        ]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _values_match(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        both_nan = math.isnan(found) and math.isnan(expected)
        return both_nan or math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-12)
    return found == expected


def assert_same_rows(result: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that both inputs have the same columns, types and rows, ignoring row order."""
    found = result.toArrow() if isinstance(result, DataFrame) else result
    schemas = [
        [(f.name, _type_name(f.type)) for f in table.schema]
        for table in (found, expected)
    ]
    assert schemas[0] == schemas[1], f"{schemas[0]} instead of {schemas[1]}"
    assert (
        found.num_rows == expected.num_rows
    ), f"{found.num_rows} rows, not {expected.num_rows}"
    for row, expected_row in zip(_sorted_rows(found), _sorted_rows(expected)):
        assert all(
            map(_values_match, row, expected_row)
        ), f"{row} instead of {expected_row}"

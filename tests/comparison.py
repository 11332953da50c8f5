"""Helpers for comparing Spark results with DuckDB query results."""

from __future__ import annotations

import json
from decimal import Decimal
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

# JSON string columns, compared ignoring whitespace, key order and number formatting.
JSON_COLUMNS = {"raw", "row_text"}


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB statement with each table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET timezone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(statement))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order. Only floats are compared with a tolerance."""
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} are not {expected.column_names}"
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema.types} are not {expected.schema.types}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert actual[name].is_null().equals(expected[name].is_null()), name
            atol = 1e-12 if name.endswith("price") or "_price_" in name else 1e-9
            np.testing.assert_allclose(
                actual[name].to_numpy(),
                expected[name].to_numpy(),
                1e-9,
                atol,
                err_msg=name,
            )
        elif not actual[name].equals(expected[name]):
            for row_index, (actual_value, expected_value) in enumerate(
                zip(
                    _get_column_values(actual, name), _get_column_values(expected, name)
                )
            ):
                assert (
                    actual_value == expected_value
                ), f"{name}: {actual_value!r} is not {expected_value!r} in {actual.slice(row_index, 1).to_pylist()}"


def _sort_rows(table: pa.Table) -> pa.Table:
    columns = [column for column in table.schema if column.name not in JSON_COLUMNS]
    sort_columns = sorted(columns, key=lambda column: pa.types.is_floating(column.type))
    return table.sort_by([(column.name, "ascending") for column in sort_columns])


def _get_column_values(table: pa.Table, name: str) -> list:
    values = table[name].to_pylist()
    return (
        [json.loads(text, parse_float=Decimal) for text in values]
        if name in JSON_COLUMNS
        else values
    )

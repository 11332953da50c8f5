"""Helpers for building small test inputs and collecting results as plain Python values."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence
from datetime import UTC, datetime
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martsmith.sources.schemas import TABLE_SPECS

Rows = Iterable[Sequence]


class Line(NamedTuple):
    """A row of the restaurant's ``order_lines`` table."""

    row_id: int
    order_id: str
    created_at: datetime | None = None
    item_id: str | None = None
    quantity: int | None = None
    cust_id: int | None = None
    delivery: bool | None = None
    add_id: int | None = None


def utc(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def parse_naive_datetime(text: str) -> datetime:
    """Parse an ISO 8601 string as a timezone-naive datetime."""
    return datetime.fromisoformat(text)


def _to_arrow_table(schema: StructType, rows: Rows) -> pa.Table:
    """Convert rows to an Arrow table, filling missing trailing columns with nulls."""
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def create_df(spark: SparkSession, table_or_ddl: str, rows: Rows) -> DataFrame:
    """Create a DataFrame using the named input table's schema or a DDL schema string."""
    schema = (
        TABLE_SPECS[table_or_ddl].input_schema
        if table_or_ddl in TABLE_SPECS
        else StructType.fromDDL(table_or_ddl)
    )
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def write_parquet_file(path: Path, table_name: str, rows: Rows) -> str:
    """Write rows of an input table to one Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(TABLE_SPECS[table_name].input_schema, rows), path)
    return str(path)


def write_tables(data_dir: Path, **tables: Rows) -> str:
    """Write every input table to a data directory. Omitted tables are written empty."""
    for name in TABLE_SPECS:
        write_parquet_file(data_dir / f"{name}.parquet", name, tables.get(name, ()))
    return str(data_dir)


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls first."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows: Rows) -> list[tuple]:
    """Sort rows ascending with nulls first, matching the order of ``values``."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def evaluate_expression(
    spark: SparkSession,
    expression: Callable[..., Column],
    table_or_ddl: str,
    rows: Rows,
) -> list:
    """Call ``expression`` with all columns and return its value for each row, in input order."""
    input_df = create_df(spark, table_or_ddl, rows)
    return (
        input_df.select(expression(*(input_df[name] for name in input_df.columns)))
        .toArrow()[0]
        .to_pylist()
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def make_coin_record(coin_id: object, price: object = 1, **fields: object) -> dict:
    """Build a market feed record."""
    return {
        "id": coin_id,
        "symbol": "sym",
        "name": "Name",
        "current_price": price,
        **fields,
    }


def make_country_record(name: object, cca3: str | None, **fields: object) -> dict:
    """Build a country feed record."""
    return {"name": {"common": name}, "cca3": cca3, **fields}


def make_response_row(
    response_id: int, fetched_at: str, body: list | str | None, status: int | None = 200
) -> tuple:
    """Build a raw response row for either feed. A list body is serialized to JSON; a string is used as is."""
    return (
        response_id,
        utc(fetched_at),
        status,
        json.dumps(body) if isinstance(body, list) else body,
    )

"""Table schemas and constraints: types, nullability, string lengths, unique keys and foreign keys.

Files do not enforce these constraints, so loads and validation checks read them from here.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql.types import DataType, StringType, StructField, StructType, VarcharType


def required(name: str, data_type: DataType) -> StructField:
    """Declare a non-nullable column."""
    return StructField(name, data_type, nullable=False)


def optional(name: str, data_type: DataType) -> StructField:
    """Declare a nullable column."""
    return StructField(name, data_type, nullable=True)


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key constraint: ``column`` references ``parent_column`` in the ``parent`` table."""

    column: str
    parent: str
    parent_column: str
    enforced: bool = True


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and constraints. ``unique`` lists the unique columns, primary key first."""

    name: str
    columns: tuple[StructField, ...]
    unique: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    clock_times: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        """The primary key column."""
        return self.unique[0]

    @property
    def required_columns(self) -> list[str]:
        """The names of the non-nullable columns."""
        return [column.name for column in self.columns if not column.nullable]

    @property
    def max_lengths(self) -> dict[str, int]:
        """The maximum length of each varchar column, in characters."""
        return {
            c.name: c.dataType.length
            for c in self.columns
            if isinstance(c.dataType, VarcharType)
        }

    @property
    def stored_schema(self) -> StructType:
        """The schema of validated rows."""
        return StructType(
            [
                StructField(c.name, _to_storage_type(c.dataType), c.nullable)
                for c in self.columns
            ]
        )

    @property
    def input_schema(self) -> StructType:
        """The schema of raw input rows, with every column nullable."""
        return self.stored_schema.toNullable()

    def enforced_keys(self, parent_tables: Collection[str]) -> list[ForeignKey]:
        """Return the foreign keys that reference any of ``parent_tables`` and are enforced on load."""
        return [
            key
            for key in self.foreign_keys
            if key.enforced and key.parent in parent_tables
        ]


def _to_storage_type(data_type: DataType) -> DataType:
    return StringType() if isinstance(data_type, VarcharType) else data_type

"""Readers for the restaurant's input tables, grouped by how the jobs use them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martsmith.plans.restaurant.ingredients import KitchenTables
from martsmith.plans.restaurant.staff import WorkforceTables
from martsmith.sources.inputs import read_inputs
from martsmith.sources.schemas import CUSTOMERS, RESTAURANT_TABLES

# No report needs customer names, so an export may omit the customers table.
EXPORTED_TABLES = tuple(
    table.name for table in RESTAURANT_TABLES if table is not CUSTOMERS
)


def read_exports(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read all exported tables, keyed by table name."""
    return dict(zip(EXPORTED_TABLES, read_inputs(spark, data_dir, *EXPORTED_TABLES)))


def read_sales(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the order line and menu tables."""
    return read_inputs(spark, data_dir, "order_lines", "menu_items")


def read_kitchen(spark: SparkSession, data_dir: str) -> KitchenTables:
    """Read the menu, recipe and ingredient tables."""
    return KitchenTables(
        *read_inputs(spark, data_dir, "menu_items", "recipes", "ingredients")
    )


def read_workforce(spark: SparkSession, data_dir: str) -> WorkforceTables:
    """Read the staff and shift tables."""
    return WorkforceTables(*read_inputs(spark, data_dir, "staff", "shifts"))

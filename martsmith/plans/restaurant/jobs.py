"""Entry points for the restaurant's load, report and validation jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martsmith.operators.quality import require_passing
from martsmith.plans.restaurant import inspection, load, reports
from martsmith.plans.restaurant.inputs import read_exports
from martsmith.plans.restaurant.tables import RestaurantTables
from martsmith.session import scratch_scope


def load_restaurant(
    spark: SparkSession,
    landing: str,
    warehouse: str,
    crlf: bool = False,
    unique_sku: bool = False,
) -> DataFrame:
    """Overwrite each table that has a landed CSV, quarantine invalid rows, and return loaded and rejected counts."""
    table_names = load.landed_tables(spark, landing)
    if not table_names:
        raise FileNotFoundError(f"No restaurant table has landed in {landing}")
    with scratch_scope():
        landed_tables = load.read_landed(
            spark, landing, table_names, _line_separator(crlf)
        )
        return load.load_tables(
            landed_tables, RestaurantTables(spark, warehouse), unique_sku
        )


def run_restaurant(
    spark: SparkSession,
    landing: str,
    warehouse: str,
    crlf: bool = False,
    unique_sku: bool = False,
) -> DataFrame:
    """Load the landed tables, rebuild the order, ingredient cost, stock and staff cost reports, and return totals."""
    load_restaurant(spark, landing, warehouse, crlf, unique_sku)
    reports.build_reports(spark, warehouse)
    return reports.compute_report_totals(spark, warehouse)


def append_menu(
    spark: SparkSession,
    landing: str,
    warehouse: str,
    crlf: bool = False,
    unique_sku: bool = False,
) -> DataFrame:
    """Append menu items from the landed CSV to the menu table, and return the reason for any rejection."""
    items = load.read_landed(spark, landing, ["menu_items"], _line_separator(crlf))[
        "menu_items"
    ]
    validated_items = load.append_menu_items(
        items, RestaurantTables(spark, warehouse), unique_sku
    )
    return validated_items.select("item_id", "sku", "reject_reason")


def check_restaurant(spark: SparkSession, data: str) -> None:
    """Validate the restaurant's tables against their schema. Fail the run if any error-level check fails."""
    require_passing(inspection.build_constraint_report(read_exports(spark, data)))


def truncate_restaurant_table(spark: SparkSession, warehouse: str, table: str) -> None:
    """Truncate a restaurant table, cascading to the tables that reference it."""
    RestaurantTables(spark, warehouse).truncate(table)


def _line_separator(crlf: bool) -> str:
    return "\r\n" if crlf else "\n"

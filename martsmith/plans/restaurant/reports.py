"""The four reports saved in the warehouse alongside the restaurant's tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, zeroifnull

from martsmith.plans.restaurant import ingredients, sales, staff, stock
from martsmith.plans.restaurant.inputs import read_kitchen, read_workforce
from martsmith.session import run_concurrently
from martsmith.sources.inputs import read_input, read_inputs
from martsmith.sources.tables import read_table, save_table

# The SQL expression that is summed to compute each report's total.
_TOTAL_EXPRESSIONS = {
    "orders": "quantity * item_price",
    "ingredient_cost": "ingredient_cost",
    "stock": "remaining_weight",
    "staff_cost": "staff_cost",
}


def build_reports(spark: SparkSession, warehouse: str) -> None:
    """Atomically overwrite each report from the loaded tables. The stock report reads the saved cost report."""
    lines, menu, addresses = read_inputs(
        spark, warehouse, "order_lines", "menu_items", "addresses"
    )

    def save_report(name: str, report: DataFrame) -> DataFrame:
        return save_table(report, _report_path(warehouse, name)).read()

    def save_order_report() -> None:
        save_report("orders", sales.build_order_report(lines, menu, addresses))

    def save_cost_and_stock_reports() -> None:
        costs = save_report(
            "ingredient_cost",
            ingredients.build_cost_report(lines, read_kitchen(spark, warehouse)),
        )
        save_report(
            "stock",
            stock.build_remaining_stock_report(
                costs, read_input(spark, warehouse, "inventory")
            ),
        )

    def save_staff_cost_report() -> None:
        save_report(
            "staff_cost",
            staff.cost_report(
                read_input(spark, warehouse, "rota"), read_workforce(spark, warehouse)
            ),
        )

    run_concurrently(
        spark, [save_order_report, save_cost_and_stock_reports, save_staff_cost_report]
    )


def compute_report_totals(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute the ``row_count`` and ``total`` of each saved report."""

    def summarize_report(name: str) -> DataFrame:
        total = zeroifnull(F.sum(expr(_TOTAL_EXPRESSIONS[name]))).cast("double")
        report = read_table(spark, _report_path(warehouse, name))
        return report.agg(
            lit(name).alias("report_name"),
            count("*").alias("row_count"),
            total.alias("total"),
        )

    return reduce(DataFrame.union, map(summarize_report, _TOTAL_EXPRESSIONS))


def _report_path(warehouse: str, name: str) -> str:
    return f"{warehouse}/{name}_report"

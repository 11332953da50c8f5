"""Entry points for the order jobs."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from martsmith.operators.quality import DataCheckError, require_passing
from martsmith.plans.orders import export, incremental, marts
from martsmith.sources.database import require_database
from martsmith.sources.inputs import read_input, read_inputs, read_landing


def build_order_marts(
    spark: SparkSession, data: str, warehouse: str, run_date: date | None = None
) -> DataFrame:
    """Rebuild and validate the order marts. Raises after the build if any error-level check fails."""
    tables = marts.OrderMarts.at(spark, warehouse)
    sources = read_inputs(spark, data, "orders", "lineitem")
    if errors := marts.build_order_marts(
        *sources, tables, run_date or datetime.now(UTC).date()
    ):
        raise DataCheckError("; ".join(errors))
    return tables.checks.read()


def check_orders(spark: SparkSession, data: str, run_date: date | None = None) -> None:
    """Run the data quality checks without overwriting the order marts. Raises if any error-level check fails."""
    sources = read_inputs(spark, data, "orders", "lineitem")
    require_passing(
        marts.check_without_building(*sources, run_date or datetime.now(UTC).date())
    )


def refresh_order_fact(
    spark: SparkSession,
    data: str,
    landing: str,
    warehouse: str,
    batch: int,
    period: str = "month",
) -> None:
    """Merge a numbered batch of landed line items into the incremental order fact table, unless already applied."""
    fact = incremental.get_incremental_fact_table(spark, warehouse, period)
    new_lines = read_landing(spark, landing, "lineitem")
    incremental.apply_line_batch(
        fact, read_input(spark, data, "orders"), new_lines, batch
    )


def export_orders(spark: SparkSession, data: str) -> None:
    """Insert staged orders into the database configured for the session, skipping those already present."""
    export.export_orders(read_input(spark, data, "orders"), require_database(spark))

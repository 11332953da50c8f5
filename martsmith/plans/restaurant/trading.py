"""Reports comparing sales with costs. Both sides are aggregated by day or hour before the join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from martsmith.functions.times import wall_clock_date, hour_of
from martsmith.plans.restaurant.ingredients import KitchenTables
from martsmith.plans.restaurant.sales import (
    order_count,
    total_sales,
    sum_units_by_item,
    with_prices,
)
from martsmith.plans.restaurant.staff import (
    WorkforceTables,
    compute_daily_totals,
    deduplicate_rota,
    compute_hourly_staffing,
    seconds_to_hours,
)


def compute_daily_profit(
    lines: DataFrame,
    kitchen: KitchenTables,
    rota: DataFrame,
    workforce: WorkforceTables,
) -> DataFrame:
    """Compute daily profit as sales minus ingredient and staff costs. Missing prices and costs count as 0."""
    daily_sales = (
        sum_units_by_item(
            lines, wall_clock_date(col("created_at")).alias("business_date")
        )
        .join(kitchen.item_costs(), "item_id", "left")
        .groupBy("business_date")
        .agg(
            total_sales().alias("sales"),
            F.sum(col("quantity") * col("item_cost")).alias("ingredient_cost"),
        )
    )
    daily_wages = compute_daily_totals(deduplicate_rota(rota), workforce).select(
        col("work_date").alias("business_date"),
        seconds_to_hours(col("rate_seconds")).alias("staff_cost"),
    )
    return (
        daily_sales.join(daily_wages, "business_date", "full")
        .fillna(0)
        .withColumn("profit", col("sales") - col("ingredient_cost") - col("staff_cost"))
    )


def compare_labour_to_sales(
    lines: DataFrame, menu: DataFrame, rota: DataFrame, workforce: WorkforceTables
) -> DataFrame:
    """Return staff hours, wages, orders and sales for every clock hour with staffing or orders."""
    hourly_sales = (
        with_prices(lines, menu)
        .groupBy(hour_of(col("created_at")).alias("hour_start"))
        .agg(order_count(), total_sales().alias("sales"))
    )
    return (
        compute_hourly_staffing(rota, workforce)
        .join(hourly_sales, "hour_start", "full")
        .fillna(0)
    )

"""Denormalized order report and sales dashboard metrics.

All order lines are included, even voids, refunds and duplicates. A line with a null quantity or an
unknown item has a null amount, and a sum over only null amounts is null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, desc, hour, lit

from martsmith.functions.decimals import safe_divide
from martsmith.functions.times import wall_clock_date
from martsmith.operators.joins import join_dimension
from martsmith.operators.ranking import top_n
from martsmith.operators.skew import repartition_by_source_size, estimate_task_count

MONEY_TYPE = "decimal(28,2)"
ADDRESS_COLUMNS = (
    "delivery_address1",
    "delivery_address2",
    "delivery_city",
    "delivery_zipcode",
)


def with_prices(lines: DataFrame, menu: DataFrame, *extra_columns: str) -> DataFrame:
    """Join the menu on ``item_id`` to add ``item_price`` and any ``extra_columns``."""
    return join_dimension(
        lines, menu.select("item_id", "item_price", *extra_columns), "item_id"
    )


def total_sales() -> Column:
    """Return an aggregate expression that sums quantity times price."""
    return (
        F.sum(col("quantity") * col("item_price")).cast(MONEY_TYPE).alias("total_sales")
    )


def total_items() -> Column:
    """Return an aggregate expression that sums quantities."""
    return F.sum("quantity").alias("total_items")


def order_count() -> Column:
    """Return an aggregate expression that counts distinct orders."""
    return count_distinct("order_id").alias("order_count")


def get_last_trading_day(lines: DataFrame) -> Column:
    """Return the latest order date, or null for empty input, as a literal so that scans can skip files."""
    return lit(lines.agg(wall_clock_date(F.max("created_at"))).first()[0]).cast("date")


def sum_units_by_item(lines: DataFrame, *group_columns: Column | str) -> DataFrame:
    """Sum ``quantity`` by item and ``group_columns``. Pre-aggregating avoids joining and fanning out every line."""
    return lines.groupBy("item_id", *group_columns).agg(
        F.sum("quantity").alias("quantity")
    )


def build_order_report(
    lines: DataFrame, menu: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Enrich each order line with its menu item and address. Unmatched lines are kept with nulls."""
    with_addresses = join_dimension(lines.drop("cust_id"), addresses, "add_id")
    item_columns = ("item_cat", "item_name")
    return with_prices(with_addresses, menu, *item_columns).select(
        "row_id",
        "order_id",
        "item_price",
        "quantity",
        *item_columns,
        "created_at",
        *ADDRESS_COLUMNS,
        "delivery",
    )


def compute_sales_kpis(lines: DataFrame, menu: DataFrame) -> DataFrame:
    """Return one row with total orders, sales and items, the average order value and the unpriced line count."""
    is_unpriced = col("quantity").isNull() | col("item_price").isNull()
    return with_prices(lines, menu).agg(
        order_count().alias("total_orders"),
        total_sales(),
        total_items(),
        safe_divide(total_sales(), order_count()).alias("average_order_value"),
        count_if(is_unpriced).alias("unpriced_lines"),
    )


def aggregate_by_category(lines: DataFrame, menu: DataFrame) -> DataFrame:
    """Aggregate sales, items and orders by menu category, with each category's share of total sales."""
    # The unpartitioned window is safe because it holds only one row per category.
    grand_total = F.sum("total_sales").over(Window.partitionBy())
    return (
        with_prices(lines, menu, "item_cat")
        .groupBy("item_cat")
        .agg(total_sales(), total_items(), order_count())
        .withColumn("sales_share", safe_divide(col("total_sales"), grand_total))
    )


def get_best_sellers(lines: DataFrame, menu: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` menu items by units sold, combining all sizes of an item."""
    units_by_item = sum_units_by_item(lines.filter(col("quantity").isNotNull())).join(
        menu, "item_id"
    )
    totals = units_by_item.groupBy("item_name").agg(total_items(), total_sales())
    return top_n(totals, [desc("total_items"), "item_name"], n, "sales_rank").select(
        "sales_rank", *totals.columns
    )


def aggregate_by_hour_of_day(lines: DataFrame, menu: DataFrame) -> DataFrame:
    """Aggregate orders and sales by hour of day across all dates."""
    return (
        with_prices(lines, menu)
        .groupBy(hour("created_at").alias("hour_of_day"))
        .agg(order_count(), total_sales())
    )


def by_address(lines: DataFrame, menu: DataFrame, addresses: DataFrame) -> DataFrame:
    """Aggregate orders and sales by exact address text. Unknown addresses share one row with null address columns."""
    order_lines = lines.select("order_id", "item_id", "quantity", "add_id")
    with_addresses = join_dimension(
        order_lines, addresses, "add_id", tasks=estimate_task_count(lines)
    )
    priced = with_prices(with_addresses, menu).select(
        "order_id", *ADDRESS_COLUMNS, "quantity", "item_price"
    )
    return (
        repartition_by_source_size(priced, ["order_id"], lines)
        .groupBy(*ADDRESS_COLUMNS)
        .agg(order_count(), total_sales())
    )


def aggregate_by_delivery_mode(lines: DataFrame, menu: DataFrame) -> DataFrame:
    """Aggregate orders, sales and average order value by delivery mode (delivery or pick-up)."""
    average_order_value = safe_divide(total_sales(), order_count()).alias(
        "average_order_value"
    )
    return (
        with_prices(lines, menu)
        .groupBy("delivery")
        .agg(order_count(), total_sales(), average_order_value)
    )


def find_duplicate_lines(lines: DataFrame, menu: DataFrame) -> DataFrame:
    """Return one row per group of lines that differ only in ``row_id``, with the sales added by the duplicates."""
    duplicates = (
        lines.groupBy(*lines.drop("row_id").columns)
        .agg(
            F.min("row_id").alias("first_row_id"), (count("*") - 1).alias("extra_lines")
        )
        .filter(col("extra_lines") > 0)
    )
    extra_sales = (col("extra_lines") * col("quantity") * col("item_price")).cast(
        MONEY_TYPE
    )
    return with_prices(duplicates, menu).select(
        "first_row_id",
        "order_id",
        "created_at",
        "item_id",
        "quantity",
        "extra_lines",
        extra_sales.alias("extra_sales"),
    )

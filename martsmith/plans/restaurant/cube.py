"""Exact sales metrics for every combination of dashboard filters.

A cube with distinct counts would shuffle each order sixteen times. However, most orders span only a few
cells (combinations of dimension values). Comparing each cell with the order's preceding cells identifies
the grouping sets in which it is the order's first occurrence, and summing those flags gives the distinct
count. Only wide orders, which span many cells, carry their IDs through the cube.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    col,
    count,
    count_distinct,
    get,
    lag,
    lit,
    struct,
    when,
)

from martsmith.functions.times import month_of
from martsmith.operators.joins import join_dimension
from martsmith.operators.skew import repartition_by_source_size, estimate_task_count
from martsmith.operators.subtotals import with_grand_total
from martsmith.plans.restaurant.sales import (
    MONEY_TYPE,
    total_items,
    total_sales,
    with_prices,
)

# Maps each dimension to the bit it sets in the grouping ID when it is rolled up.
DIMENSIONS = {"sales_month": 8, "item_cat": 4, "delivery_city": 2, "delivery": 1}

_GROUPING_IDS = range(2 ** len(DIMENSIONS))
_MAX_NARROW_ORDER_CELLS = 6


def dashboard_cube(
    lines: DataFrame, menu: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Aggregate orders, sales and items for every grouping set. ``rolled_up`` is a bitmask of the omitted dimensions."""
    is_first_occurrence = col("wide_order").isNull() & (
        bit_get("repeats", F.grouping_id().cast("int")) == 0
    )
    order_count = F.sum(
        when(is_first_occurrence, col("cells")).otherwise(0)
    ) + count_distinct("wide_order")
    sum_exprs = F.sum("total_sales").cast(MONEY_TYPE).alias("total_sales"), F.sum(
        "total_items"
    ).alias("total_items")
    cube = (
        _flag_repeated_orders(_aggregate_order_cells(lines, menu, addresses))
        .groupBy(*DIMENSIONS, "repeats", "wide_order")
        .agg(count("*").alias("cells"), *sum_exprs)
        .cube(*DIMENSIONS)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            order_count.alias("order_count"),
            *sum_exprs,
        )
        .select("rolled_up", *DIMENSIONS, "order_count", "total_sales", "total_items")
    )
    return with_grand_total(
        cube,
        ["rolled_up", *DIMENSIONS],
        {"rolled_up": _GROUPING_IDS[-1], "order_count": 0},
    )


def _aggregate_order_cells(
    lines: DataFrame, menu: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Aggregate sales and items by order and all four dimensions."""
    cities = addresses.select("add_id", "delivery_city")
    lines_with_city = join_dimension(
        lines.drop("row_id", "cust_id"),
        cities,
        "add_id",
        tasks=estimate_task_count(lines),
    )
    priced_lines = (
        with_prices(lines_with_city, menu, "item_cat")
        .withColumn("sales_month", month_of(col("created_at")))
        .select("order_id", *DIMENSIONS, "quantity", "item_price")
    )
    partitioned_lines = repartition_by_source_size(priced_lines, ["order_id"], lines)
    return partitioned_lines.groupBy("order_id", *DIMENSIONS).agg(
        total_sales(), total_items()
    )


def _flag_repeated_orders(cells: DataFrame) -> DataFrame:
    """Add ``wide_order``, the order ID for wide orders only, and ``repeats``, a bitmask used for all other orders.

    The mask has one bit per grouping set, which is set if a preceding cell of the order maps to the same cube row.
    """
    # Window partition size is bounded by the number of cube cells, regardless of an order's line count.
    order_window = Window.partitionBy("order_id").orderBy(*DIMENSIONS)
    cell_count = count("*").over(
        order_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    lag_columns = {
        f"earlier_{offset}": lag(struct(*DIMENSIONS), offset).over(order_window)
        for offset in range(1, _MAX_NARROW_ORDER_CELLS)
    }
    repeat_mask = reduce(
        lambda acc, mask: acc.bitwiseOR(mask),
        (_shared_groupings_mask(col(name)) for name in lag_columns),
    )
    wide_order_id = when(cell_count > _MAX_NARROW_ORDER_CELLS, col("order_id"))
    return cells.withColumns(lag_columns | {"wide_order": wide_order_id}).withColumn(
        "repeats", repeat_mask
    )


def _shared_groupings_mask(other_cell: Column) -> Column:
    """Return a bitmask of the grouping sets that roll up every dimension where the row differs from ``other_cell``."""
    diff_mask = sum(
        when(col(name).eqNullSafe(other_cell[name]), 0).otherwise(bit)
        for name, bit in DIMENSIONS.items()
    )
    mask_lookup = [
        sum(
            1 << grouping_id
            for grouping_id in _GROUPING_IDS
            if bits & grouping_id == bits
        )
        for bits in _GROUPING_IDS
    ]
    return when(other_cell.isNull(), 0).otherwise(get(lit(mask_lookup), diff_mask))

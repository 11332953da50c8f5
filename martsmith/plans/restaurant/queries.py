"""Restaurant queries over a directory of input tables. Output tables are written to scratch space."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martsmith.plans.restaurant import (
    baskets,
    estimates,
    ingredients,
    inspection,
    sales,
    staff,
    stock,
    trading,
)
from martsmith.plans.restaurant.cube import dashboard_cube
from martsmith.plans.restaurant.demand import (
    backtest_forecast,
    forecast_ahead,
    build_purchase_plan,
)
from martsmith.plans.restaurant.inputs import (
    EXPORTED_TABLES,
    read_exports,
    read_kitchen,
    read_sales,
    read_workforce,
)
from martsmith.plans.restaurant.reports import build_reports, compute_report_totals
from martsmith.session import create_scratch_dir
from martsmith.sources.inputs import read_input, read_inputs
from martsmith.sources.tables import save_table


def _read_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "order_lines")


def _read_rota_and_workforce(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, staff.WorkforceTables]:
    return read_input(spark, data_dir, "rota"), read_workforce(spark, data_dir)


def restaurant_constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the tables against their key, not-null, length and foreign key constraints.

    One row per check, including passing checks. Uniqueness checks count duplicated values and the others
    count rows. Only the foreign key from inventory to the menu has warning severity.
    """
    return inspection.build_constraint_report(read_exports(spark, data_dir))


def restaurant_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orphaned foreign key values with the row count for each.

    ``first_row_id`` identifies an example row. Inventory is matched to ingredients here, as in the
    stock reports.
    """
    return inspection.find_orphan_keys(read_exports(spark, data_dir))


def restaurant_table_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and first five rows of each table.

    Rows are sorted by the table's key and serialized as JSON, for quick inspection of a new
    export.
    """
    return inspection.preview_tables(read_exports(spark, data_dir))


def restaurant_order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join every order line to its menu item and delivery address.

    This is the denormalized table behind the sales dashboard. No lines are dropped or cleaned: an
    unknown item or address leaves the corresponding columns null.
    """
    return sales.build_order_report(
        *read_sales(spark, data_dir), read_input(spark, data_dir, "addresses")
    )


def restaurant_kpi_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total orders, total sales, total items and average order value.

    Returns one row. Refunds reduce the totals, and ``unpriced_lines`` counts the lines excluded from
    sales because of a missing quantity or an unknown item.
    """
    return sales.compute_sales_kpis(*read_sales(spark, data_dir))


def sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales, items and orders by menu category, with each category's share of sales.

    An order is counted in every category it has a line in. Lines with an unknown item are grouped under
    a null category.
    """
    return sales.aggregate_by_category(*read_sales(spark, data_dir))


def top_selling_items(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the top ``n`` dishes by units sold, across all sizes.

    Refunds are deducted, and ties are broken by name.
    """
    return sales.get_best_sellers(*read_sales(spark, data_dir), n)


def orders_and_sales_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders and sales by hour of day, across all days.

    Lines are grouped by the wall-clock hour in which they were entered, so an order can count in two hours.
    """
    return sales.aggregate_by_hour_of_day(*read_sales(spark, data_dir))


def orders_by_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders and sales by address, for display on a map.

    Address rows with identical text are treated as one address. ``address_matching`` also merges
    spelling variants.
    """
    return sales.by_address(
        *read_sales(spark, data_dir), read_input(spark, data_dir, "addresses")
    )


def orders_by_delivery_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare orders, sales and average order value between delivery and pick-up.

    Lines are grouped by their own delivery flag, and lines with a null flag form a third row.
    """
    return sales.aggregate_by_delivery_mode(*read_sales(spark, data_dir))


def sales_dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the dashboard cube over month, category, city and delivery mode.

    Distinct order counts are not additive, so all sixteen grouping sets are precomputed.
    ``rolled_up`` is a bitmask of the dimensions a row does not filter by: 8 for month, 4 for category,
    2 for city and 1 for delivery mode.
    """
    cube = dashboard_cube(
        *read_sales(spark, data_dir), read_input(spark, data_dir, "addresses")
    )
    return save_table(cube, create_scratch_dir(spark, "sales-cube")).read()


def order_lines_rung_twice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate order lines and the extra sales they add.

    One row per group of lines that are identical except for ``row_id``. The other reports do not
    deduplicate them.
    """
    return sales.find_duplicate_lines(*read_sales(spark, data_dir))


def basket_item_pairs(
    spark: SparkSession, data_dir: str, min_orders: int = 3
) -> DataFrame:
    """Find pairs of menu items that are ordered together, with support, confidence and lift.

    Each pair appears once, if it occurs in at least ``min_orders`` orders. Baskets exclude voids, refunds
    and unknown items. A lift above 1 means the items co-occur more often than expected by chance.
    """
    return baskets.compute_item_pair_metrics(*read_sales(spark, data_dir), min_orders)


def ingredient_quantity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ingredients and units ordered for every ordered menu item.

    An item that is unknown or has no recipe produces one row with a null ingredient. A duplicated
    recipe row doubles its ``order_quantity``.
    """
    return ingredients.build_quantity_report(
        _read_order_lines(spark, data_dir), read_kitchen(spark, data_dir)
    )


def ingredient_cost_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and save the weight and cost of each ingredient used by each ordered menu item.

    One row per item, ingredient and recipe quantity. The unit cost is pack price divided by pack
    size, or null if the size is 0. This table is the input to the stock reports.
    """
    costs = ingredients.build_cost_report(
        _read_order_lines(spark, data_dir), read_kitchen(spark, data_dir)
    )
    return save_table(costs, create_scratch_dir(spark, "ingredient-costs")).read()


def ingredient_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total quantity and cost of each ingredient across all orders.

    Ingredients are grouped by ID, since names are not unique. Those not used by any ordered item are omitted.
    """
    return ingredients.aggregate_by_ingredient(
        _read_order_lines(spark, data_dir), read_kitchen(spark, data_dir)
    )


def menu_item_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each menu item's ingredient cost, unit margin and total margin across all orders.

    ``uncosted_rows`` counts the recipe rows with an unknown ingredient or a pack size of 0. If it is
    nonzero, the cost is understated.
    """
    return ingredients.compute_item_margins(
        _read_order_lines(spark, data_dir), read_kitchen(spark, data_dir)
    )


def stock_remaining_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the remaining weight and percentage of each ingredient from the saved cost report.

    One row per inventory lot of an ordered ingredient, or a single row if it has no lots. The
    ingredient's total usage is subtracted from each lot, so the remainder can be negative.
    """
    return stock.build_remaining_stock_report(
        ingredient_cost_report(spark, data_dir),
        read_input(spark, data_dir, "inventory"),
    )


def stock_table_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the stock table, then update every row with its total and remaining weight.

    One row per cost report row and inventory lot of its ingredient. The table is saved with both
    weights null and then updated in a single commit.
    """
    stock_rows = stock.build_stock_rows(
        ingredients.build_cost_report(
            _read_order_lines(spark, data_dir), read_kitchen(spark, data_dir)
        ),
        read_input(spark, data_dir, "inventory"),
    )
    table = save_table(stock_rows, create_scratch_dir(spark, "stock"))
    stock.update_weights(table)
    return table.read()


def stock_run_out_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the time at which each ingredient's opening stock ran out.

    This is the first time cumulative usage exceeded the total of its lots, even if a later refund
    restored the stock. It is null for an ingredient that never ran out.
    """
    inventory = read_input(spark, data_dir, "inventory")
    return stock.find_stockout_times(
        _read_order_lines(spark, data_dir), read_kitchen(spark, data_dir), inventory
    )


def staff_cost_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hours and wages for every rota entry, counting overnight shifts in full.

    Resent rows are deduplicated. An entry with an unknown employee, an unknown shift or an invalid
    time is kept with a null cost.
    """
    return staff.cost_report(*_read_rota_and_workforce(spark, data_dir))


def staff_cost_same_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hours and wages for every rota entry, assuming each shift starts and ends on the same day.

    Hours are end time minus start time, so overnight shifts are negative. Use ``staff_cost_report`` for wages.
    """
    return staff.cost_report(
        *_read_rota_and_workforce(spark, data_dir), overnight=False
    )


def staff_weekly_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly hours, wages and overtime beyond forty hours for each employee.

    Weeks begin on Monday, and a shift is assigned entirely to the week it starts in. Overtime is paid at
    the regular rate.
    """
    return staff.compute_weekly_hours(*_read_rota_and_workforce(spark, data_dir))


def rota_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find employees booked on overlapping shifts, including overnight shifts.

    One row per overlapping pair of a known employee's entries, with the start and duration of the
    overlap. Back-to-back shifts do not count as overlapping.
    """
    return staff.find_overlapping_shifts(*_read_rota_and_workforce(spark, data_dir))


def labour_and_sales_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare staffed hours and wages with orders and sales for every clock hour.

    Shifts are prorated across the hours they cover. An hour with only staff or only orders has zeros
    for the missing metrics, which reveals over- and understaffing.
    """
    return trading.compare_labour_to_sales(
        *read_sales(spark, data_dir), *_read_rota_and_workforce(spark, data_dir)
    )


def restaurant_daily_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily profit as sales minus ingredient and staff costs.

    One row per day with an order line or a rota entry. An overnight shift is charged to the day it
    starts, and missing prices and costs count as 0.
    """
    return trading.compute_daily_profit(
        _read_order_lines(spark, data_dir),
        read_kitchen(spark, data_dir),
        *_read_rota_and_workforce(spark, data_dir),
    )


def approx_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct orders and customers per day, per month and overall from saved daily sketches.

    Unlike distinct counts, sketches can be merged, so longer periods do not rescan the order lines.
    Estimates are typically within 1%; ``line_count`` is exact.
    """
    sketch_table = save_table(
        estimates.build_daily_sketches(_read_order_lines(spark, data_dir)),
        create_scratch_dir(spark, "daily-sketches"),
    )
    return estimates.estimate_counts_by_period(sketch_table.read())


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of order value, per month and overall.

    An order is assigned to the month of its first line. Each estimate is an actual order value with a
    relative rank error of at most 1/2,000.
    """
    return estimates.estimate_order_value_quantiles(*read_sales(spark, data_dir))


def approx_busiest_addresses(
    spark: SparkSession, data_dir: str, min_share: float = 0.0002
) -> DataFrame:
    """Find the most frequent addresses by approximate share of order lines.

    Includes every address on at least ``min_share`` of the lines, and none below half that share.
    """
    return estimates.find_frequent_addresses(
        _read_order_lines(spark, data_dir), min_share
    )


def item_demand_forecast(
    spark: SparkSession, data_dir: str, days: int = 14
) -> DataFrame:
    """Backtest each menu item's demand forecast against actuals, holding out the last ``days`` days.

    ``baseline_units`` repeats the last week before the holdout period. The forecast is worth using as
    long as it outperforms this baseline.
    """
    return backtest_forecast(*read_sales(spark, data_dir), days)


def ingredient_purchase_plan(
    spark: SparkSession, data_dir: str, days: int = 14
) -> DataFrame:
    """Compute the packs of each ingredient to buy to cover forecast demand for the next ``days`` days.

    One row per ingredient. Negative stock is treated as zero, and the pack count is null if the pack
    size is 0.
    """
    lines = _read_order_lines(spark, data_dir)
    kitchen = read_kitchen(spark, data_dir)
    ordered_weights = ingredients.compute_ordered_weights(lines, kitchen)
    stock_levels = stock.stock_levels(
        ordered_weights, kitchen.ingredients, read_input(spark, data_dir, "inventory")
    )
    return build_purchase_plan(
        forecast_ahead(lines, kitchen.menu, days), stock_levels, kitchen
    )

"""Ingredient stock levels, computed from opening inventory and usage by orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, least, lit, zeroifnull

from martsmith.functions.decimals import safe_divide
from martsmith.functions.times import MINUTE, wall_clock_date, wall_clock_period_index
from martsmith.operators.joins import join_dimension
from martsmith.operators.series import with_running_aggregates
from martsmith.plans.restaurant.ingredients import KitchenTables
from martsmith.session import materialize
from martsmith.sources.tables import Table


def _select_inventory_lots(inventory: DataFrame) -> DataFrame:
    # Despite its name, the inventory's item_id column holds an ingredient ID.
    return inventory.select(col("item_id").alias("ing_id"), "inv_id", "quantity")


def with_remaining_weight(stock: DataFrame) -> DataFrame:
    """Set ``total_inv_weight`` (the lot weight) and ``remaining_weight``, which may be negative."""
    lot_weight = col("ing_weight").cast("long") * col("quantity")
    return stock.withColumns(
        {
            "total_inv_weight": lot_weight,
            "remaining_weight": lot_weight - col("ordered_weight"),
        }
    )


def build_remaining_stock_report(costs: DataFrame, inventory: DataFrame) -> DataFrame:
    """Compare each inventory lot with its ingredient's total ordered weight from the ingredient cost report."""
    return (
        costs.groupBy("ing_id", "ing_name", "ing_weight")
        .agg(F.sum("ordered_weight").alias("ordered_weight"))
        .join(_select_inventory_lots(inventory), "ing_id", "left")
        .select(
            "ing_id", "inv_id", "ing_name", "ordered_weight", "ing_weight", "quantity"
        )
        .transform(with_remaining_weight)
        .withColumn(
            "remaining_pct",
            100 * safe_divide(col("remaining_weight"), col("total_inv_weight")),
        )
    )


def build_stock_rows(costs: DataFrame, inventory: DataFrame) -> DataFrame:
    """Join cost report rows that have an ingredient to its inventory lots, leaving the derived weights null."""
    return (
        costs.filter(col("ing_id").isNotNull())
        .join(_select_inventory_lots(inventory), "ing_id", "left")
        .select(
            "item_id",
            "ing_id",
            "recipe_quantity",
            "inv_id",
            "ordered_weight",
            "ing_weight",
            "quantity",
        )
        .withColumns(
            dict.fromkeys(
                ("total_inv_weight", "remaining_weight"), lit(None).cast("long")
            )
        )
    )


def update_weights(stock: Table) -> None:
    """Recompute the total and remaining weights for every row of the stock table in a single commit."""
    stock.rewrite(with_remaining_weight)


def compute_opening_weights(ingredients: DataFrame, inventory: DataFrame) -> DataFrame:
    """Compute each ingredient's ``opening_weight`` across all its lots, or 0 if it has none."""
    pack_counts = (
        _select_inventory_lots(inventory)
        .groupBy("ing_id")
        .agg(F.sum("quantity").alias("packs"))
    )
    opening_weight = (col("ing_weight") * zeroifnull("packs")).alias("opening_weight")
    return ingredients.join(pack_counts, "ing_id", "left").select(
        "ing_id", opening_weight
    )


def stock_levels(
    usage: DataFrame, ingredients: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Compute each ingredient's opening, used and remaining weight, given the ``ordered_weight`` in ``usage``."""
    return (
        compute_opening_weights(ingredients, inventory)
        .join(
            usage.groupBy("ing_id").agg(F.sum("ordered_weight").alias("used_weight")),
            "ing_id",
            "left",
        )
        .fillna({"used_weight": 0})
        .withColumn("remaining_weight", col("opening_weight") - col("used_weight"))
    )


def find_stockout_times(
    lines: DataFrame, kitchen: KitchenTables, inventory: DataFrame
) -> DataFrame:
    """Return each ingredient's opening and used weight, and the first time cumulative usage exceeded its stock.

    Daily totals narrow the search to a few candidate days. Only the order lines from those days are
    then joined to the ingredient and sorted.
    """
    lines = lines.filter(col("quantity").isNotNull()).select(
        "item_id",
        "quantity",
        "created_at",
        wall_clock_date(col("created_at")).alias("day"),
    )
    opening_weights = compute_opening_weights(kitchen.ingredients, inventory)
    daily_usage = materialize(
        _compute_daily_usage(lines, kitchen.portions(), opening_weights), "daily-use"
    )
    candidates = daily_usage.filter("may_run_out").join(kitchen.portions(), "ing_id")
    candidates = materialize(
        candidates.select("item_id", "day", "ing_id", "portion", "morning_weight"),
        "run-out-days",
    )
    usage_events = (
        join_dimension(lines, candidates, ["item_id", "day"], "inner")
        .groupBy("ing_id", "day", "morning_weight", "created_at")
        .agg(F.sum(col("quantity") * col("portion")).alias("used"))
    )
    minute = wall_clock_period_index(col("created_at"), MINUTE)
    stockouts = (
        with_running_aggregates(
            usage_events,
            ["ing_id", "day"],
            ["created_at"],
            minute,
            {"used": (F.sum, col("used"))},
        )
        .filter(col("used") > col("morning_weight"))
        .groupBy("ing_id")
        .agg(F.min("created_at").alias("run_out_at"))
    )
    levels = stock_levels(
        daily_usage.withColumnRenamed("used", "ordered_weight"),
        kitchen.ingredients,
        inventory,
    )
    return levels.drop("remaining_weight").join(stockouts, "ing_id", "left")


def _compute_daily_usage(
    lines: DataFrame, portions: DataFrame, opening_weights: DataFrame
) -> DataFrame:
    """Compute daily net usage and ``morning_weight`` per ingredient, flagging candidate days for its first stockout."""
    quantity = col("quantity")
    portion = col("portion")
    morning_weight = col("morning_weight")
    sold = col("sold") * portion
    refunded = col("refunded") * portion
    preceding_days = (
        Window.partitionBy("ing_id")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    has_prior_stockout = count_if(col("used") > morning_weight).over(preceding_days) > 0
    return (
        lines.groupBy("item_id", "day")
        .agg(
            F.sum(greatest(quantity, lit(0))).alias("sold"),
            F.sum(least(quantity, lit(0))).alias("refunded"),
        )
        .join(portions, "item_id")
        .groupBy("ing_id", "day")
        .agg(
            F.sum(sold + refunded).alias("used"),
            F.sum(greatest(sold, refunded)).alias("used_before_refunds"),
        )
        .join(opening_weights, "ing_id")
        .withColumn(
            "morning_weight",
            col("opening_weight") - zeroifnull(F.sum("used").over(preceding_days)),
        )
        .withColumn(
            "may_run_out",
            (col("used_before_refunds") > morning_weight) & ~has_prior_stockout,
        )
    )

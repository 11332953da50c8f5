"""Ingredient usage and costs for ordered menu items.

Order lines are aggregated by item before the recipe join, so all downstream steps scale with the
size of the menu.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, zeroifnull

from martsmith.functions.decimals import safe_divide
from martsmith.plans.restaurant.sales import sum_units_by_item


class KitchenTables(NamedTuple):
    """The menu, recipe and ingredient tables."""

    menu: DataFrame
    recipes: DataFrame
    ingredients: DataFrame

    def recipe_rows(self) -> DataFrame:
        """Return the ``sku``, ``ing_id`` and ``recipe_quantity`` of every recipe row."""
        return self.recipes.select("recipe_id", "ing_id", "quantity").toDF(
            "sku", "ing_id", "recipe_quantity"
        )

    def portions(self) -> DataFrame:
        """Return the ``portion`` of each ingredient per unit of each item, summing duplicate recipe rows."""
        item_recipes = self.menu.join(self.recipe_rows(), "sku")
        return item_recipes.groupBy("item_id", "ing_id").agg(
            F.sum("recipe_quantity").alias("portion")
        )

    def item_costs(self) -> DataFrame:
        """Return the menu with ``item_cost`` and the number of recipe rows that have no unit cost."""
        recipe_costs = (
            self.recipe_rows()
            .join(self.ingredients, "ing_id", "left")
            .groupBy("sku")
            .agg(
                F.sum(col("recipe_quantity") * _unit_cost()).alias("item_cost"),
                count_if(_unit_cost().isNull()).alias("uncosted_rows"),
            )
        )
        return self.menu.join(recipe_costs, "sku", "left").fillna({"uncosted_rows": 0})


def _unit_cost() -> Column:
    return safe_divide(col("ing_price"), col("ing_weight"))


def _aggregate_ordered_ingredients(
    lines: DataFrame, kitchen: KitchenTables
) -> DataFrame:
    # Two identical recipe rows for an item share a grouping key, which doubles its order quantity.
    return (
        sum_units_by_item(lines)
        .join(kitchen.menu, "item_id", "left")
        .join(kitchen.recipe_rows(), "sku", "left")
        .groupBy("item_id", "ing_id", "recipe_quantity", "sku", "item_name")
        .agg(F.sum("quantity").alias("order_quantity"))
        .join(kitchen.ingredients, "ing_id", "left")
    )


def build_quantity_report(lines: DataFrame, kitchen: KitchenTables) -> DataFrame:
    """Return each item's ordered units, with one row per ingredient, or one row with nulls if it has none."""
    return _aggregate_ordered_ingredients(lines, kitchen).select(
        "item_id",
        "ing_id",
        "recipe_quantity",
        "sku",
        "item_name",
        "ing_name",
        "order_quantity",
    )


def build_cost_report(lines: DataFrame, kitchen: KitchenTables) -> DataFrame:
    """Return the quantity report rows with the weight used and its cost. The cost is null if the pack size is 0."""
    ordered_weight = col("order_quantity") * col("recipe_quantity")
    return _aggregate_ordered_ingredients(lines, kitchen).select(
        "item_id",
        "ing_id",
        "recipe_quantity",
        "item_name",
        "ing_name",
        "ing_price",
        "ing_weight",
        "order_quantity",
        ordered_weight.alias("ordered_weight"),
        _unit_cost().alias("unit_cost"),
        (ordered_weight * _unit_cost()).alias("ingredient_cost"),
    )


def compute_ordered_weights(lines: DataFrame, kitchen: KitchenTables) -> DataFrame:
    """Compute the ``ordered_weight`` of each ingredient used by an ordered item."""
    usage = sum_units_by_item(lines).join(kitchen.portions(), "item_id")
    return usage.groupBy("ing_id").agg(
        F.sum(col("quantity") * col("portion")).alias("ordered_weight")
    )


def aggregate_by_ingredient(lines: DataFrame, kitchen: KitchenTables) -> DataFrame:
    """Compute the total weight and cost of each ingredient across all orders."""
    total_cost = (col("ordered_weight") * _unit_cost()).alias("total_cost")
    weights = compute_ordered_weights(lines, kitchen).join(
        kitchen.ingredients, "ing_id", "left"
    )
    return weights.select(
        "ing_id", "ing_name", "ing_meas", "ordered_weight", total_cost
    )


def compute_item_margins(lines: DataFrame, kitchen: KitchenTables) -> DataFrame:
    """Compute each menu item's cost, unit margin and total margin on all units sold."""
    unit_margin = col("item_price") - col("item_cost")
    units_sold = zeroifnull("quantity")
    return (
        kitchen.item_costs()
        .join(sum_units_by_item(lines), "item_id", "left")
        .select(
            "item_id",
            "item_name",
            "item_price",
            "item_cost",
            "uncosted_rows",
            unit_margin.alias("unit_margin"),
            units_sold.alias("units_sold"),
            (units_sold * unit_margin).alias("total_margin"),
        )
    )

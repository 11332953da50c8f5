"""Market basket analysis of menu items that are ordered together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_set,
    count,
    explode,
    posexplode,
    sort_array,
    when,
)

from martsmith.operators.joins import join_dimension
from martsmith.session import materialize


def get_purchase_lines(lines: DataFrame, menu: DataFrame) -> DataFrame:
    """Return the order lines for purchases, excluding voids, refunds and unknown items."""
    return join_dimension(
        lines.filter(col("quantity") > 0),
        menu.select("item_id"),
        "item_id",
        "left_semi",
    )


def compute_item_pair_metrics(
    lines: DataFrame, menu: DataFrame, min_orders: int
) -> DataFrame:
    """Compute support, confidence and lift for item pairs that co-occur in at least ``min_orders`` orders."""
    cooccurrences = materialize(
        _count_cooccurrences(get_purchase_lines(lines, menu)), "item-pairs"
    )
    item_counts = cooccurrences.filter(col("item_a") == col("item_b"))
    pair_orders = col("pair_orders")
    orders_with_a = col("orders_with_a")
    orders_with_b = col("orders_with_b")
    total_orders = item_counts.agg(F.sum("orders_led")).scalar()
    return (
        cooccurrences.filter(
            (col("item_a") < col("item_b")) & (pair_orders >= min_orders)
        )
        .join(
            item_counts.select("item_a", pair_orders.alias("orders_with_a")), "item_a"
        )
        .join(
            item_counts.select("item_b", pair_orders.alias("orders_with_b")), "item_b"
        )
        .select(
            "item_a",
            "item_b",
            "pair_orders",
            (pair_orders / total_orders).alias("support"),
            (pair_orders / orders_with_a).alias("confidence_a_to_b"),
            (pair_orders / orders_with_b).alias("confidence_b_to_a"),
            (pair_orders / orders_with_a * (total_orders / orders_with_b)).alias(
                "lift"
            ),
        )
    )


def _count_cooccurrences(purchase_lines: DataFrame) -> DataFrame:
    """Count the orders containing each pair ``item_a`` <= ``item_b``, and those in which ``item_a`` sorts first.

    This avoids a self-join on order lines. Each order is reduced to its item set, which is bounded by the
    menu size, and identical sets are grouped into one row. Each task then pre-aggregates its pair counts
    before the shuffle.
    """
    baskets = (
        purchase_lines.groupBy("order_id")
        .agg(sort_array(collect_set("item_id")).alias("items"))
        .groupBy("items")
        .agg(count("*").alias("orders"))
    )
    position = col("place")
    return (
        baskets.select("*", posexplode("items").alias("place", "item_a"))
        .withColumn(
            "item_b", explode(F.slice("items", position + 1, array_size("items")))
        )
        .groupBy("item_a", "item_b")
        .agg(
            F.sum("orders").alias("pair_orders"),
            F.sum(when(position == 0, col("orders"))).alias("orders_led"),
        )
    )

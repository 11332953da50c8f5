"""Incremental batch updates to the order fact table, without a full rebuild."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, make_date, struct, trunc

from martsmith.functions.times import wall_clock_date
from martsmith.plans.orders.marts import (
    AMOUNT_COLUMNS,
    ORDER_COLUMNS,
    item_summary,
    order_fact,
    with_discount,
)
from martsmith.plans.orders.staging import stage_line_items, stage_orders
from martsmith.session import materialize, scratch_scope
from martsmith.sources.commits import Batch
from martsmith.sources.tables import Partitioning, Table

_WRITER_ID = "line_items"
_AMOUNT_COLUMNS = ("gross_item_sales_amount", "item_discount_amount")


def get_incremental_fact_table(
    spark: SparkSession, warehouse_dir: str, period: str = "month"
) -> Table:
    """Return the order fact table with a ``last_batch`` column, partitioned by order 'week', 'month' or 'year'.

    ``period`` should roughly match the order date range of a batch, and is fixed once the table is created.
    """
    partitioning = Partitioning(
        f"order_{period}", trunc(wall_clock_date(col("order_date")), period)
    )
    return Table(
        spark,
        f"{warehouse_dir}/running_order_fact",
        f"{ORDER_COLUMNS}, {AMOUNT_COLUMNS}, last_batch int",
        partitioning,
    )


def apply_line_batch(
    fact: Table, orders: DataFrame, new_lines: DataFrame, batch_id: int
) -> None:
    """Upsert a batch of line items into the fact table. Only new orders are looked up in ``orders``.

    Only partitions with affected orders are rewritten, and their other rows are not shuffled. Batches must
    arrive in ascending order. ``batch_id`` is committed with the rows, so applying a batch is idempotent.
    """
    batch = Batch(_WRITER_ID, batch_id)
    if fact.has_taken(batch):
        return
    with scratch_scope():
        increments = materialize(
            item_summary(with_discount(stage_line_items(new_lines))), "added-amounts"
        )
        in_key_range = col("order_key").between(
            *increments.agg(F.min("order_key"), F.max("order_key")).first()
        )

        def upsert_orders(existing: DataFrame) -> DataFrame:
            unmatched = increments.join(existing, "order_key", "left_anti")
            new_orders = order_fact(
                stage_orders(orders).filter(in_key_range), unmatched
            )
            return (
                _merge_amounts(existing.drop("last_batch"), increments)
                .unionByName(new_orders)
                .withColumn("last_batch", lit(batch_id))
            )

        fact.revise(
            upsert_orders,
            increments.select("order_key"),
            ["order_key"],
            in_key_range,
            batch=batch,
        )
    fact.compact()


def _merge_amounts(existing: DataFrame, increments: DataFrame) -> DataFrame:
    """Add ``increments`` to the amounts of matching orders, ignoring nulls. Both inputs have one row per order."""
    joined = existing.join(
        increments.select("order_key", struct(*_AMOUNT_COLUMNS).alias("added")),
        "order_key",
    )
    sums = {
        name: coalesce(col(name) + col("added")[name], name, col("added")[name])
        for name in _AMOUNT_COLUMNS
    }
    return joined.withColumns(sums).drop("added")


def refresh_by_ship_year(
    fact: Table, orders: DataFrame, lineitem: DataFrame, first_year: int
) -> None:
    """Apply unshipped lines and those shipped before ``first_year`` as batch 0, then one batch per ship year."""
    ship_date = col("l_shipdate")
    remaining_lines = lineitem.filter(ship_date >= _year_start(first_year))
    ship_years = sorted(
        row[0] for row in remaining_lines.select(F.year(ship_date)).distinct().collect()
    )
    apply_line_batch(
        fact,
        orders,
        lineitem.filter(ship_date.isNull() | (ship_date < _year_start(first_year))),
        0,
    )
    for year in ship_years:
        in_year = (ship_date >= _year_start(year)) & (ship_date < _year_start(year + 1))
        apply_line_batch(fact, orders, lineitem.filter(in_year), year)


def _year_start(year: int) -> Column:
    return make_date(lit(year), lit(1), lit(1)).cast("timestamp_ntz")

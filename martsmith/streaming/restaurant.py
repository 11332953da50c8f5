"""Streaming restaurant aggregates: hourly sales, stock levels, customer visits and staff cost."""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from martsmith.functions.times import (
    hour_of,
    month_of,
    wall_clock_period_index,
    week_of,
)
from martsmith.operators.upsert import add_up, upsert
from martsmith.plans.restaurant.ingredients import (
    KitchenTables,
    compute_ordered_weights,
)
from martsmith.plans.restaurant.sales import total_items, total_sales, with_prices
from martsmith.plans.restaurant.staff import (
    WorkforceTables,
    compute_daily_totals,
    deduplicate_rota,
    seconds_to_hours,
)
from martsmith.plans.restaurant.stock import stock_levels
from martsmith.session import materialize, persisted
from martsmith.sources.commits import Batch
from martsmith.sources.tables import Partitioning, Table
from martsmith.streaming.batches import Progress, for_each_batch

LOW_STOCK_PCT = Decimal(20)
VISIT_GAP = timedelta(minutes=30)

_SALES_SCHEMA = """
    hour_start timestamp_ntz, item_cat string, line_count bigint, total_items bigint, total_sales decimal(28,2)"""
_STOCK_SCHEMA = "ing_id string, opening_weight bigint, used_weight bigint, remaining_weight bigint, status string"
_VISIT_SCHEMA = """
    cust_id bigint, visit_start timestamp_ntz, visit_end timestamp_ntz, line_count bigint, total_sales decimal(28,2)"""
_WAGE_SCHEMA = """
    work_date date, entries bigint, total_hours double, staff_cost double, uncosted_entries bigint,
    seconds bigint, rate_seconds decimal(38,2)"""


def get_hourly_sales_table(spark: SparkSession, warehouse: str) -> Table:
    """Return the table of line counts, item counts and sales per clock hour and menu category."""
    return Table(spark, f"{warehouse}/hourly_sales", _SALES_SCHEMA)


def start_hourly_sales_stream(
    order_lines: DataFrame, menu: DataFrame, sales_table: Table, config: Progress
) -> StreamingQuery:
    """Start a stream that aggregates order lines by event-time hour, with no limit on lateness."""
    hourly_sales = (
        with_prices(order_lines, menu, "item_cat")
        .groupBy(hour_of(col("created_at")).alias("hour_start"), "item_cat")
        .agg(count("*").alias("line_count"), total_items(), total_sales())
    )

    def upsert_batch(updates_df: DataFrame, _: Batch) -> None:
        sales_table.merge(updates_df, partial(upsert, key=["hour_start", "item_cat"]))

    sales_table.create_if_missing()
    return for_each_batch(hourly_sales, upsert_batch, config, "update")


def get_stock_table(spark: SparkSession, warehouse: str) -> Table:
    """Return the table of opening, used and remaining weight and status ('ok', 'low' or 'out') per ingredient."""
    return Table(spark, f"{warehouse}/stock_levels", _STOCK_SCHEMA)


def start_stock_stream(
    order_lines: DataFrame,
    kitchen: KitchenTables,
    inventory: DataFrame,
    stock_table: Table,
    config: Progress,
    low_pct: Decimal = LOW_STOCK_PCT,
) -> StreamingQuery:
    """Start a stream that deducts orders from stock. Stock is low below ``low_pct`` percent of its opening weight."""
    remaining = col("remaining_weight")
    is_low = remaining * lit(Decimal(100)) < col("opening_weight") * lit(
        Decimal(low_pct)
    )
    status = when(remaining <= 0, "out").when(is_low, "low").otherwise("ok")

    def compute_levels(usage_df: DataFrame) -> DataFrame:
        return stock_levels(usage_df, kitchen.ingredients, inventory).withColumn(
            "status", status
        )

    def select_usage(existing_df: DataFrame) -> DataFrame:
        return existing_df.select("ing_id", col("used_weight").alias("ordered_weight"))

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        batch_usage = compute_ordered_weights(batch_df, kitchen)
        stock_table.rewrite(
            lambda existing_df: compute_levels(
                select_usage(existing_df).union(batch_usage)
            ),
            batch=batch,
        )

    if not stock_table.exists():
        stock_table.rewrite(
            lambda existing_df: compute_levels(select_usage(existing_df))
        )
    return for_each_batch(
        order_lines.select("item_id", "quantity"), process_batch, config
    )


def get_visit_table(spark: SparkSession, warehouse: str) -> Table:
    """Return the customer visits table, partitioned by the week of ``visit_end``."""
    by_week = Partitioning("end_week", week_of(col("visit_end")))
    return Table(spark, f"{warehouse}/customer_visits", _VISIT_SCHEMA, by_week)


def start_visits_stream(
    order_lines: DataFrame,
    menu: DataFrame,
    visit_table: Table,
    config: Progress,
    gap: timedelta = VISIT_GAP,
) -> StreamingQuery:
    """Start a stream that sessionizes order lines into customer visits, split by inactivity longer than ``gap``.

    A late-arriving line extends or merges adjacent existing visits. Only directories containing a visit
    within ``gap`` of a new line are rewritten.
    """

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        # Lines in the same gap-sized time bucket always belong to the same visit, so they can be pre-aggregated.
        buckets = batch_df.groupBy(
            "cust_id", wall_clock_period_index(col("created_at"), gap).alias("slot")
        ).agg(
            F.min("created_at").alias("visit_start"),
            F.max("created_at").alias("visit_end"),
            count("*").alias("line_count"),
            total_sales(),
        )
        partial_visits = materialize(buckets.drop("slot"), "visit-pieces")
        start = col("visit_start")
        end = col("visit_end")
        merge_ranges = partial_visits.select(
            "cust_id", start - lit(gap), end + lit(gap)
        ).toDF("customer", "earliest", "latest")
        first_week, *bounds = merge_ranges.agg(
            *(
                value.cast("string")
                for value in (
                    week_of(F.min("earliest")),
                    F.min("earliest"),
                    F.max("latest"),
                )
            )
        ).first()
        if not first_week:
            return
        earliest, latest = (lit(bound).cast("timestamp_ntz") for bound in bounds)
        visit_table.revise(
            lambda matched_df: _merge_sessions(
                matched_df.unionByName(partial_visits), gap
            ),
            wanted=merge_ranges,
            on=(col("cust_id") == col("customer"))
            & (end >= col("earliest"))
            & (start <= col("latest")),
            within=(end >= earliest) & (start <= latest),
            partitions=[
                week for week in visit_table.partitions() if week >= first_week
            ],
            batch=batch,
        )
        visit_table.compact()

    visit_table.create_if_missing()
    customer_lines = with_prices(order_lines.filter(col("cust_id").isNotNull()), menu)
    return for_each_batch(
        customer_lines.select("cust_id", "created_at", "quantity", "item_price"),
        process_batch,
        config,
    )


def _merge_sessions(partial_visits: DataFrame, gap: timedelta) -> DataFrame:
    """Merge partial visits that are at most ``gap`` apart. The window holds at most two rows per time bucket."""
    customer_window = Window.partitionBy("cust_id").orderBy("visit_start", "visit_end")
    max_previous_end = F.max("visit_end").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_visits.withColumn(
            "follows_a_pause", col("visit_start") > max_previous_end + lit(gap)
        )
        .withColumn("visit", count_if("follows_a_pause").over(customer_window))
        .groupBy("cust_id", "visit")
        .agg(
            F.min("visit_start").alias("visit_start"),
            F.max("visit_end").alias("visit_end"),
            F.sum("line_count").alias("line_count"),
            F.sum("total_sales").alias("total_sales"),
        )
    )


class WageTables(NamedTuple):
    """Tables for daily hours and wages (with their exact underlying sums) and for already processed rota rows."""

    days: Table
    counted: Table

    @classmethod
    def at(cls, spark: SparkSession, warehouse: str) -> WageTables:
        """Return handles to the tables in a warehouse directory, whether or not they exist yet."""
        by_month = Partitioning("rota_month", month_of(col("rota_date")))
        hours = seconds_to_hours(zeroifnull("seconds"))
        cost = seconds_to_hours(zeroifnull("rate_seconds"))
        derived_columns = {"total_hours": hours, "staff_cost": cost}
        return cls(
            days=Table(
                spark,
                f"{warehouse}/daily_staff_cost",
                _WAGE_SCHEMA,
                derived=derived_columns,
            ),
            counted=Table(
                spark,
                f"{warehouse}/counted_rota_rows",
                "row_id bigint, rota_date timestamp_ntz",
                by_month,
            ),
        )


def start_staff_cost_stream(
    rota: DataFrame, workforce: WorkforceTables, tables: WageTables, config: Progress
) -> StreamingQuery:
    """Stream deduplicated rota rows into daily totals. Duplicates share a date, so only that month is scanned."""

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        # Mark rows as processed last, so a batch replayed after a failure sees the same rows as new.
        with persisted(
            deduplicate_rota(batch_df).join(
                tables.counted.read_alongside(batch_df), "row_id", "left_anti"
            )
        ) as new_df:
            tables.days.merge(
                compute_daily_totals(new_df, workforce),
                partial(add_up, key=["work_date"]),
                batch=batch,
            )
            tables.counted.append(new_df, batch)
        tables.counted.compact()

    for table in tables:
        table.create_if_missing()
    return for_each_batch(rota.drop("rota_id"), process_batch, config)

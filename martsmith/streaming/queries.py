"""Streaming queries that process all input in a data directory, with tables and checkpoints in scratch space."""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from martsmith.functions.times import utc_date
from martsmith.plans.countries.load import CountryTables
from martsmith.plans.countries.records import COUNTRY_COLUMNS
from martsmith.plans.market.checks import trace_keys
from martsmith.plans.market.records import VALUE_COLUMNS
from martsmith.plans.market.tables import MarketTables
from martsmith.plans.restaurant.inputs import read_kitchen, read_workforce
from martsmith.session import configure_session, create_scratch_dir
from martsmith.sources.inputs import read_input, stream_input
from martsmith.streaming import market, restaurant
from martsmith.streaming.batches import Progress
from martsmith.streaming.countries import start_countries_stream


def stream_market_rates_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and upsert streamed market responses, and return the rate fact table.

    The table starts empty and keeps the latest valid record per coin and minute, regardless of arrival order.
    """
    fact_table = MarketTables.at(spark, create_scratch_dir(spark, "stream")).fact
    responses = stream_input(configure_session(spark), data_dir, "market_responses")
    market.start_rates_stream(
        responses, fact_table, Progress.beside(fact_table)
    ).awaitTermination()
    return fact_table.read().select(*VALUE_COLUMNS, "response_id")


def stream_market_staged_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming load and reconcile each staged (coin, minute) key with the fact and quarantine tables.

    ``raw`` and ``staged_response_id`` come from the key's latest record, valid or not. The price and
    ``fact_response_id`` come from its latest valid record, and ``quarantined`` counts its invalid records.
    """
    tables = MarketTables.at(spark, create_scratch_dir(spark, "stream"))
    responses = stream_input(configure_session(spark), data_dir, "market_responses")
    market.start_market_stream(
        responses, tables, Progress.beside(tables.staging)
    ).awaitTermination()
    return trace_keys(
        tables.staging.read(), tables.fact.read(), tables.quarantine.read()
    )


def stream_market_sliding_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price statistics per coin over 24-hour windows that slide by one hour.

    Windows start on the hour and are end-exclusive, so each rate falls in 24 of them. Late rates are included.
    """
    window_table = market.get_window_table(spark, create_scratch_dir(spark, "stream"))
    rates = stream_input(spark, data_dir, "coin_rates")
    market.start_sliding_stats_stream(
        rates, window_table, Progress.beside(window_table)
    ).awaitTermination()
    return window_table.read().drop("price_sum", "last_ts", "window_date")


def stream_market_price_alerts(
    spark: SparkSession,
    data_dir: str,
    threshold_pct: Decimal = market.ALERT_THRESHOLD_PCT,
) -> DataFrame:
    """Return an alert for each time a coin's price moved by ``threshold_pct`` since its previous alert.

    A coin's first positive price is its initial baseline, and each alert resets the baseline, so both
    gradual drift and sudden jumps are detected.
    """
    tables = market.AlertTables.at(spark, create_scratch_dir(spark, "stream"))
    rates = stream_input(spark, data_dir, "coin_rates")
    market.start_price_alerts_stream(
        rates, tables, Progress.beside(tables.alerts), threshold_pct
    ).awaitTermination()
    return tables.alerts.read().drop("alert_month")


def stream_countries_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each streamed response exactly once and return the flattened country table.

    Each row carries its response ID and record number, which are used to detect redelivered responses.
    """
    loads_table = CountryTables.at(spark, create_scratch_dir(spark, "stream")).loads
    responses = stream_input(configure_session(spark), data_dir, "country_responses")
    start_countries_stream(
        responses, loads_table, Progress.beside(loads_table)
    ).awaitTermination()
    load_date = utc_date(col("fetched_at")).alias("load_date")
    return loads_table.read().select(
        "response_id", "record_no", load_date, *COUNTRY_COLUMNS
    )


def stream_hourly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales per clock hour and menu category, including late-arriving order lines.

    Order lines are aggregated by event time, not arrival time.
    """
    sales_table = restaurant.get_hourly_sales_table(
        spark, create_scratch_dir(spark, "stream")
    )
    order_lines = stream_input(spark, data_dir, "order_lines")
    menu = read_input(spark, data_dir, "menu_items")
    restaurant.start_hourly_sales_stream(
        order_lines, menu, sales_table, Progress.beside(sales_table)
    ).awaitTermination()
    return sales_table.read()


def stream_stock_levels(
    spark: SparkSession, data_dir: str, low_pct: Decimal = restaurant.LOW_STOCK_PCT
) -> DataFrame:
    """Return each ingredient's remaining stock and stock status after all orders.

    ``status`` is 'out' when nothing remains, 'low' below ``low_pct`` percent of the opening weight, and
    'ok' otherwise.
    """
    stock_table = restaurant.get_stock_table(spark, create_scratch_dir(spark, "stream"))
    order_lines = stream_input(spark, data_dir, "order_lines")
    inventory = read_input(spark, data_dir, "inventory")
    kitchen = read_kitchen(spark, data_dir)
    restaurant.start_stock_stream(
        order_lines,
        kitchen,
        inventory,
        stock_table,
        Progress.beside(stock_table),
        low_pct,
    ).awaitTermination()
    return stock_table.read()


def stream_customer_visits(
    spark: SparkSession, data_dir: str, gap: timedelta = restaurant.VISIT_GAP
) -> DataFrame:
    """Sessionize each customer's order lines into visits, including add-on orders and late-arriving lines.

    Inactivity longer than ``gap`` ends a visit, so a late line can merge two visits. Open visits are
    included.
    """
    visit_table = restaurant.get_visit_table(spark, create_scratch_dir(spark, "stream"))
    order_lines = stream_input(spark, data_dir, "order_lines")
    menu = read_input(spark, data_dir, "menu_items")
    restaurant.start_visits_stream(
        order_lines, menu, visit_table, Progress.beside(visit_table), gap
    ).awaitTermination()
    return visit_table.read().drop("end_week")


def stream_daily_staff_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily staff hours and cost from a rota feed that redelivers rows.

    Each row is counted once, no matter how late a duplicate arrives. ``uncosted_entries`` counts entries
    without a known staff member or a valid shift.
    """
    tables = restaurant.WageTables.at(spark, create_scratch_dir(spark, "stream"))
    rota = stream_input(spark, data_dir, "rota")
    workforce = read_workforce(spark, data_dir)
    restaurant.start_staff_cost_stream(
        rota, workforce, tables, Progress.beside(tables.days)
    ).awaitTermination()
    return tables.days.read().drop("seconds", "rate_seconds")

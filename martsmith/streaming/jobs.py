"""Entry points for the streaming jobs.

Each job streams Parquet files from a landing directory and stores its tables and checkpoint in the
warehouse. With an ``interval`` it runs until stopped; without one it processes all available data
and exits, which suits scheduled runs. ``max_files`` limits the number of files per micro-batch.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from martsmith.plans.countries.load import CountryTables
from martsmith.plans.market.tables import MarketTables
from martsmith.plans.restaurant.inputs import read_kitchen, read_workforce
from martsmith.sources.inputs import read_input, stream_landing
from martsmith.streaming import countries, market, restaurant
from martsmith.streaming.batches import Progress


def follow_market(
    spark: SparkSession,
    landing: str,
    warehouse: str,
    interval: str | None = None,
    max_files: int | None = None,
) -> None:
    """Load incoming market responses through staging into the rate fact and quarantine tables."""
    responses_df = stream_landing(spark, landing, "market_responses", max_files)
    tables = MarketTables.at(spark, warehouse)
    market.start_market_stream(
        responses_df, tables, Progress.through(landing, tables.staging, interval)
    ).awaitTermination()


def follow_rates(
    spark: SparkSession,
    landing: str,
    warehouse: str,
    interval: str | None = None,
    max_files: int | None = None,
) -> None:
    """Upsert incoming market responses directly into the rate fact table, bypassing staging and quarantine."""
    responses_df = stream_landing(spark, landing, "market_responses", max_files)
    fact_table = MarketTables.at(spark, warehouse).fact
    market.start_rates_stream(
        responses_df, fact_table, Progress.beside(fact_table, interval)
    ).awaitTermination()


def follow_sliding_stats(
    spark: SparkSession,
    landing: str,
    warehouse: str,
    interval: str | None = None,
    max_files: int | None = None,
) -> None:
    """Update each coin's 24-hour sliding window statistics from incoming rates."""
    rates_df = stream_landing(spark, landing, "coin_rates", max_files)
    window_table = market.get_window_table(spark, warehouse)
    market.start_sliding_stats_stream(
        rates_df, window_table, Progress.beside(window_table, interval)
    ).awaitTermination()


def follow_price_alerts(
    spark: SparkSession,
    landing: str,
    warehouse: str,
    interval: str | None = None,
    max_files: int | None = None,
) -> None:
    """Emit an alert whenever a coin's price change since its previous alert reaches the threshold."""
    rates_df = stream_landing(spark, landing, "coin_rates", max_files)
    tables = market.AlertTables.at(spark, warehouse)
    market.start_price_alerts_stream(
        rates_df, tables, Progress.beside(tables.alerts, interval)
    ).awaitTermination()


def follow_countries(
    spark: SparkSession,
    landing: str,
    warehouse: str,
    interval: str | None = None,
    max_files: int | None = None,
) -> None:
    """Append incoming country responses, skipping duplicates."""
    responses_df = stream_landing(spark, landing, "country_responses", max_files)
    loads_table = CountryTables.at(spark, warehouse).loads
    countries.start_countries_stream(
        responses_df, loads_table, Progress.through(landing, loads_table, interval)
    ).awaitTermination()


def follow_hourly_sales(
    spark: SparkSession,
    landing: str,
    warehouse: str,
    interval: str | None = None,
    max_files: int | None = None,
) -> None:
    """Update hourly sales per category from incoming order lines and the warehouse's menu table."""
    lines_df = stream_landing(spark, landing, "order_lines", max_files)
    menu_df = read_input(spark, warehouse, "menu_items")
    sales_table = restaurant.get_hourly_sales_table(spark, warehouse)
    restaurant.start_hourly_sales_stream(
        lines_df, menu_df, sales_table, Progress.beside(sales_table, interval)
    ).awaitTermination()


def follow_stock(
    spark: SparkSession,
    landing: str,
    warehouse: str,
    interval: str | None = None,
    max_files: int | None = None,
) -> None:
    """Update stock levels by deducting the recipe ingredients of incoming order lines from inventory."""
    lines_df = stream_landing(spark, landing, "order_lines", max_files)
    kitchen = read_kitchen(spark, warehouse)
    inventory_df = read_input(spark, warehouse, "inventory")
    stock_table = restaurant.get_stock_table(spark, warehouse)
    restaurant.start_stock_stream(
        lines_df,
        kitchen,
        inventory_df,
        stock_table,
        Progress.beside(stock_table, interval),
    ).awaitTermination()


def follow_visits(
    spark: SparkSession,
    landing: str,
    warehouse: str,
    interval: str | None = None,
    max_files: int | None = None,
) -> None:
    """Sessionize incoming order lines into customer visits, using prices from the warehouse's menu table."""
    lines_df = stream_landing(spark, landing, "order_lines", max_files)
    menu_df = read_input(spark, warehouse, "menu_items")
    visit_table = restaurant.get_visit_table(spark, warehouse)
    restaurant.start_visits_stream(
        lines_df, menu_df, visit_table, Progress.beside(visit_table, interval)
    ).awaitTermination()


def follow_staff_cost(
    spark: SparkSession,
    landing: str,
    warehouse: str,
    interval: str | None = None,
    max_files: int | None = None,
) -> None:
    """Update daily hours and wages from incoming rota rows and the warehouse's staff and shift tables."""
    rota_df = stream_landing(spark, landing, "rota", max_files)
    workforce = read_workforce(spark, warehouse)
    tables = restaurant.WageTables.at(spark, warehouse)
    restaurant.start_staff_cost_stream(
        rota_df, workforce, tables, Progress.beside(tables.days, interval)
    ).awaitTermination()

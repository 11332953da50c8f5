"""Order queries over a directory of input tables. Output tables are written to scratch space."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martsmith.plans.orders import checks, incremental
from martsmith.session import create_empty_df, create_scratch_dir
from martsmith.sources.database import Database, require_database
from martsmith.sources.inputs import read_input, read_inputs
from martsmith.sources.views import publish_view, create_scratch_database

# Fixed so that these reports are reproducible. The daily run passes the current date instead.
RUN_DATE = date(2001, 6, 30)
FIRST_INCREMENTAL_YEAR = 2000
FIRST_VERSION_END_DATE = date(2000, 1, 1)


def _read_sources(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_inputs(spark, data_dir, "orders", "lineitem")


def order_test_failures(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the orders that fail a row-level check, so they can be traced and fixed.

    One row per check and order, with the number of failing rows. In addition to the build's checks,
    this reports orders with duplicate line numbers.
    """
    return checks.find_failing_orders(*_read_sources(spark, data_dir), run_date)


def order_fact_incremental_refresh(
    spark: SparkSession, data_dir: str, first_year: int = FIRST_INCREMENTAL_YEAR
) -> DataFrame:
    """Build the order fact table incrementally by ship year. The result matches a full rebuild.

    Unshipped lines and lines shipped before ``first_year`` form batch 0. The remaining lines use their
    ship year as the batch number. ``last_batch`` is the latest batch that updated the order.
    """
    fact_table = incremental.get_incremental_fact_table(
        spark, create_scratch_dir(spark, "running-order-fact"), "year"
    )
    incremental.refresh_by_ship_year(
        fact_table, *_read_sources(spark, data_dir), first_year
    )
    return fact_table.read().select(*fact_table.schema.names)

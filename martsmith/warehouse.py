"""Entry points for warehouse-level operations."""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp

from martsmith.catalog import QUERIES
from martsmith.plans.market.statistics import (
    STATS_VIEW,
    publish_rate_views,
    compute_stats_24h,
)
from martsmith.plans.market.tables import MarketTables
from martsmith.sources import files, tables
from martsmith.sources.schemas import COIN_RATES
from martsmith.sources.views import publish_view


def query(
    spark: SparkSession, name: str, data: str, warehouse: str | None = None
) -> DataFrame:
    """Run a named query. If ``warehouse`` is given, overwrite its table of the same name with the result.

    Rows are sorted by all columns, starting with the key.
    """
    result = QUERIES[name](spark, data)
    return (
        tables.save_table(result, f"{warehouse}/{name}").read() if warehouse else result
    ).orderBy(*result.columns)


def views(spark: SparkSession, warehouse: str, database: str = "default") -> list[str]:
    """Publish all stored tables and the 24-hour statistics as catalog views that reflect subsequent loads."""
    names = tables.list_table_names(spark, warehouse)
    for name in names:
        tables.publish_table_view(spark, f"{warehouse}/{name}", database)
    if COIN_RATES.name in names:
        publish_rate_views(MarketTables.at(spark, warehouse).fact, database)
        names.append(STATS_VIEW)
    return names


def sql(spark: SparkSession, warehouse: str, statement: str) -> DataFrame:
    """Run a Spark SQL query against the current snapshot of each warehouse table, using only temporary views."""
    snapshots = {
        name: tables.read_table(spark, f"{warehouse}/{name}")
        for name in tables.list_table_names(spark, warehouse)
    }
    if COIN_RATES.name in snapshots:
        snapshots[STATS_VIEW] = compute_stats_24h(
            snapshots[COIN_RATES.name], current_timestamp()
        ).orderBy("coin_id")
    with ExitStack() as stack:
        for name, df in snapshots.items():
            publish_view(df, name)
            stack.callback(spark.catalog.dropTempView, name)
        return spark.sql(statement)


def unused_folders(spark: SparkSession, warehouse: str) -> list[str]:
    """List directories left by old versions, dropped tables and aborted jobs, which a retention job may delete."""
    names = files.list_matching_names(spark, f"{warehouse}/*")
    return [
        folder
        for name in names
        for folder in tables.unused_folders(spark, f"{warehouse}/{name}")
    ]

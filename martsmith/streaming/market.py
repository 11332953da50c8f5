"""Streaming queries for market ingestion, sliding window statistics and price alerts."""

from __future__ import annotations

from datetime import UTC, datetime
from decimal import Decimal
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, max_by, sequence, when
from pyspark.sql.streaming import StreamingQuery

from martsmith.functions.decimals import safe_divide
from martsmith.functions.times import (
    DAY,
    HOUR,
    floor_instant,
    month_of,
    period_index,
    period_start,
    shifted,
    utc_date,
)
from martsmith.operators.anchors import detect_anchor_moves
from martsmith.operators.upsert import upsert
from martsmith.plans.market.load import fact_rows, load_market, upsert_rates
from martsmith.plans.market.records import parse_feed_records
from martsmith.plans.market.tables import MarketTables
from martsmith.session import persisted
from martsmith.sources.commits import Batch
from martsmith.sources.tables import Partitioning, Table
from martsmith.streaming.batches import Progress, for_each_batch

WINDOW_HOURS = 24
ALERT_THRESHOLD_PCT = Decimal(5)

_WINDOW_SCHEMA = """
    coin_id string, window_start timestamp, snapshots bigint, avg_price double, min_price decimal(20,8),
    max_price decimal(20,8), last_price decimal(20,8), price_sum decimal(38,8), last_ts timestamp"""
_ALERT_SCHEMA = """
    coin_id string, snapshot_ts timestamp, alert_no int, price decimal(20,8), anchor_ts timestamp,
    anchor_price decimal(20,8), direction string"""
_ANCHOR_SCHEMA = (
    "coin_id string, snapshot_ts timestamp, price decimal(20,8), alert_no int"
)


def start_market_stream(
    responses_df: DataFrame, tables: MarketTables, config: Progress
) -> StreamingQuery:
    """Stage all incoming records, quarantine the invalid ones and upsert the valid ones.

    All three steps are upserts, so replaying a partially applied batch safely completes the load.
    """
    tables.create_if_missing()
    return for_each_batch(
        responses_df,
        lambda batch_df, _: load_market(batch_df, tables, datetime.now(UTC)),
        config,
    )


def start_rates_stream(
    responses_df: DataFrame, fact_table: Table, config: Progress
) -> StreamingQuery:
    """Upsert valid records from incoming responses directly into the rate fact table, dropping invalid ones."""

    def upsert_batch(batch_df: DataFrame, _: Batch) -> None:
        upsert_rates(
            fact_rows(parse_feed_records(batch_df), datetime.now(UTC)), fact_table
        )

    fact_table.create_if_missing()
    return for_each_batch(responses_df, upsert_batch, config)


def get_window_table(spark: SparkSession, warehouse: str) -> Table:
    """Return the sliding statistics table, which stores ``price_sum`` and ``last_ts`` for incremental updates."""
    daily_partitioning = Partitioning("window_date", utc_date(col("window_start")))
    return Table(
        spark, f"{warehouse}/sliding_stats", _WINDOW_SCHEMA, daily_partitioning
    )


def start_sliding_stats_stream(
    rates_df: DataFrame, window_table: Table, config: Progress
) -> StreamingQuery:
    """Maintain per-coin statistics over 24-hour windows that slide hourly. Late rows still update their windows."""

    def merge_batch(batch_df: DataFrame, batch: Batch) -> None:
        snapshot_ts = col("snapshot_ts")
        window_start_bounds = explode(
            array(shifted(snapshot_ts, -(WINDOW_HOURS - 1) * HOUR), snapshot_ts)
        )
        affected_partitions = window_table.partitions_of(
            batch_df.select(window_start_bounds.alias("window_start"))
        )
        window_table.merge(
            _explode_hourly_totals_to_windows(batch_df),
            _merge_windows,
            affected_partitions,
            batch,
        )

    window_table.create_if_missing()
    return for_each_batch(
        rates_df.select("coin_id", "snapshot_ts", "price"), merge_batch, config
    )


def _explode_hourly_totals_to_windows(prices_df: DataFrame) -> DataFrame:
    """Aggregate prices by coin and hour, then emit one row for each window that contains the hour."""
    partial_aggs_df = prices_df.select(
        "coin_id",
        floor_instant(col("snapshot_ts"), HOUR).alias("window_start"),
        lit(1).alias("snapshots"),
        col("snapshot_ts").alias("last_ts"),
        *(
            col("price").alias(name)
            for name in ("min_price", "max_price", "last_price", "price_sum")
        ),
    )
    hour_index = period_index(col("window_start"), HOUR)
    # Repartition by coin and week so most exploded rows are combined map-side before the next shuffle.
    return (
        _aggregate_windows(partial_aggs_df)
        .repartition("coin_id", period_index(col("window_start"), 7 * DAY))
        .withColumn(
            "first_hour", explode(sequence(hour_index - (WINDOW_HOURS - 1), hour_index))
        )
        .withColumn("window_start", period_start(col("first_hour"), HOUR))
        .drop("first_hour")
    )


def _merge_windows(stored: DataFrame, added: DataFrame) -> DataFrame:
    return _aggregate_windows(stored.unionByName(added))


def _aggregate_windows(partial_aggs_df: DataFrame) -> DataFrame:
    return partial_aggs_df.groupBy("coin_id", "window_start").agg(
        F.sum("snapshots").alias("snapshots"),
        safe_divide(F.sum("price_sum"), F.sum("snapshots")).alias("avg_price"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
        max_by("last_price", "last_ts").alias("last_price"),
        F.sum("price_sum").alias("price_sum"),
        F.max("last_ts").alias("last_ts"),
    )


class AlertTables(NamedTuple):
    """Tables for the price alert history and each coin's current anchor (reference price)."""

    alerts: Table
    anchors: Table

    @classmethod
    def at(cls, spark: SparkSession, warehouse: str) -> AlertTables:
        """Return handles to the alert tables in ``warehouse`` without creating them."""
        monthly_partitioning = Partitioning(
            "alert_month", month_of(utc_date(col("snapshot_ts")))
        )
        return cls(
            alerts=Table(
                spark, f"{warehouse}/price_alerts", _ALERT_SCHEMA, monthly_partitioning
            ),
            anchors=Table(spark, f"{warehouse}/price_anchors", _ANCHOR_SCHEMA),
        )


def start_price_alerts_stream(
    rates_df: DataFrame,
    tables: AlertTables,
    config: Progress,
    threshold_pct: Decimal = ALERT_THRESHOLD_PCT,
) -> StreamingQuery:
    """Append an alert whenever a coin's price moves by the threshold from its last alert or first price.

    Batches must arrive in snapshot order; rows within a batch may be unordered. A rate older than
    its coin's anchor fails the stream, since emitted alerts cannot be retracted.
    """

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        # Anchors are committed last, so a replayed batch is either already complete or sees the same anchors.
        if tables.anchors.has_taken(batch):
            return
        anchors_df = tables.anchors.read().toDF("series", "time", "value", "move_no")
        moves_df = detect_anchor_moves(
            batch_df.toDF("series", "time", "value"),
            anchors_df,
            Decimal(threshold_pct) / 100,
        ).select(
            col("series").alias("coin_id"),
            col("time").alias("snapshot_ts"),
            col("move_no").alias("alert_no"),
            col("value").alias("price"),
            col("from_time").alias("anchor_ts"),
            col("from_value").alias("anchor_price"),
            when(col("value") > col("from_value"), "up")
            .otherwise("down")
            .alias("direction"),
        )
        with persisted(moves_df):
            tables.alerts.append(moves_df.filter(col("anchor_ts").isNotNull()), batch)
            tables.anchors.merge(
                moves_df,
                partial(upsert, key=["coin_id"], order_by=["alert_no"]),
                batch=batch,
            )
        tables.alerts.compact()

    for table in tables:
        table.create_if_missing()
    prices_df = rates_df.filter(col("price") > 0).select(
        "coin_id", "snapshot_ts", "price"
    )
    return for_each_batch(prices_df, process_batch, config)

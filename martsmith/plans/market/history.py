"""Per-coin time series: hourly resampling, polling gaps, price spikes and name history.

Windows partitioned only by coin run over at most one row per hour, so the time range bounds their
size. Raw snapshots are always aggregated or split into blocks of a day or less.
"""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lead,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    sort_array,
    unix_micros,
    when,
)

from martsmith.functions.times import (
    DAY,
    HOUR,
    floor_div,
    floor_instant,
    to_micros,
    period_index,
    period_start,
    shifted,
    minutes_between,
)
from martsmith.operators.series import day_blocks, build_scd2_history, with_lag_lead


def build_hourly_candles(rates: DataFrame) -> DataFrame:
    """Build an OHLC candle for each coin and hour with at least one snapshot."""
    volume_time = when(col("total_volume").isNotNull(), col("snapshot_ts"))
    return rates.groupBy(
        "coin_id", floor_instant(col("snapshot_ts"), HOUR).alias("hour_start")
    ).agg(
        min_by("price", "snapshot_ts").alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        max_by("price", "snapshot_ts").alias("close_price"),
        count("*").alias("snapshots"),
        max_by("total_volume", volume_time).alias("last_volume"),
    )


def forward_fill_hourly_prices(rates: DataFrame, max_age: timedelta = DAY) -> DataFrame:
    """Forward-fill each coin's last known price to every full hour, unless it is older than ``max_age``."""
    first_hour = -floor_div(-unix_micros("snapshot_ts"), to_micros(HOUR))
    observations = rates.groupBy("coin_id", first_hour.alias("first_hour")).agg(
        max_by("price", "snapshot_ts").alias("price"),
        F.max("snapshot_ts").alias("observed_ts"),
    )
    last_hour = least(
        lead("first_hour").over(Window.partitionBy("coin_id").orderBy("first_hour"))
        - 1,
        period_index(shifted(col("observed_ts"), max_age), HOUR),
        col("table_end"),
    )
    hours = when(
        col("first_hour") <= col("last_hour"), sequence("first_hour", "last_hour")
    )
    return (
        observations.withColumn(
            "table_end", rates.agg(period_index(F.max("snapshot_ts"), HOUR)).scalar()
        )
        .withColumn("last_hour", last_hour)
        .withColumn("hour", explode(hours))
        .select(
            "coin_id",
            period_start(col("hour"), HOUR).alias("hour_ts"),
            "price",
            "observed_ts",
        )
        .withColumn("is_carried", col("observed_ts") < col("hour_ts"))
    )


def find_polling_gaps(rates: DataFrame, max_gap: timedelta) -> DataFrame:
    """Find polling gaps longer than ``max_gap``. A gap still open at the end of the data has a null ``gap_end``."""
    # A longer gap cannot fit inside a bucket of width max_gap, so only each bucket's first and last snapshots matter.
    buckets = rates.groupBy(
        "coin_id", period_index(col("snapshot_ts"), max_gap).alias("slot")
    ).agg(
        F.min("snapshot_ts").alias("first_ts"),
        min_by("price", "snapshot_ts").alias("first_price"),
        F.max("snapshot_ts").alias("gap_start"),
        max_by("price", "snapshot_ts").alias("price_before"),
    )
    coin_window = Window.partitionBy("coin_id").orderBy("slot")
    gap_start = col("gap_start")
    effective_end = col("silent_until")
    return (
        buckets.withColumns(
            {
                "gap_end": lead("first_ts").over(coin_window),
                "price_after": lead("first_price").over(coin_window),
            }
        )
        .withColumn(
            "silent_until",
            coalesce("gap_end", rates.agg(F.max("snapshot_ts")).scalar()),
        )
        .filter(effective_end > shifted(gap_start, max_gap))
        .withColumn("gap_minutes", minutes_between(gap_start, effective_end))
        .select(
            "coin_id",
            "gap_start",
            "gap_end",
            "gap_minutes",
            "price_before",
            "price_after",
        )
    )


def detect_price_spikes(rates: DataFrame, threshold_pct: Decimal) -> DataFrame:
    """Find prices that deviate from the centred five-point rolling median by more than ``threshold_pct``."""
    offsets = {"two_before": -2, "one_before": -1, "one_after": 1, "two_after": 2}
    prices = rates.select("coin_id", "snapshot_ts", "price")
    price = col("price")
    median = col("local_median")
    block = day_blocks(prices, ["coin_id"], "snapshot_ts")
    return (
        with_lag_lead(prices, ["coin_id"], "snapshot_ts", block, "price", offsets)
        .filter(col("two_before").isNotNull() & col("two_after").isNotNull())
        .select(
            *prices.columns,
            sort_array(array("price", *offsets))[2].alias("local_median"),
        )
        .filter(
            (median > 0) & (F.abs(price - median) * 100 > median * lit(threshold_pct))
        )
        .withColumn("direction", when(price > median, "up").otherwise("down"))
    )


def build_name_history(rates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 coin dimension with one row per period of unchanged symbol and name."""
    block = day_blocks(rates, ["coin_id"], "snapshot_ts")
    history = build_scd2_history(
        rates, ["coin_id"], "snapshot_ts", block, ["symbol", "name"]
    )
    return history.withColumnRenamed("row_count", "snapshots")

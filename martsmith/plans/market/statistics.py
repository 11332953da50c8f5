"""Current, full-history and rolling price statistics for each coin."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_timestamp, max_by

from martsmith.functions.decimals import deviation_from_mean, safe_divide
from martsmith.functions.times import DAY, to_micros, shifted, minutes_between
from martsmith.operators.joins import join_dimension
from martsmith.operators.series import with_trailing_stats
from martsmith.operators.smoothing import with_ewma
from martsmith.plans.market.tables import filter_since
from martsmith.session import materialize
from martsmith.sources.tables import Table, publish_table_view
from martsmith.sources.views import publish_view

STATS_VIEW = "coin_stats_24h"

# SQL equivalent of ``compute_stats_24h`` over the fact table, since catalog views are stored as SQL text.
_STATS_SQL = """
    SELECT coin_id, symbol, name, current_ts, current_price, double(total) / snapshots AS avg_price_24h,
           min_price_24h, max_price_24h,
           CAST(100 * try_divide(CAST(current_price * CAST(snapshots AS decimal(16, 0)) - total AS decimal(38, 8)),
                                 CAST(total AS decimal(38, 8))) AS decimal(28, 4)) AS deviation_pct_from_avg_24h
    FROM (
        SELECT coin_id, max_by(symbol, snapshot_ts) AS symbol, max_by(name, snapshot_ts) AS name,
               max(snapshot_ts) AS current_ts, max_by(price, snapshot_ts) AS current_price, count(*) AS snapshots,
               CAST(sum(price) AS decimal(36, 8)) AS total, min(price) AS min_price_24h, max(price) AS max_price_24h
        FROM {fact}
        WHERE snapshot_ts >= timestamp_micros({start})
          AND snapshot_date >= date_from_unix_date(floor(({start}) / {day}))
        GROUP BY coin_id
    )
    ORDER BY coin_id"""


def latest_value_aggs(*columns: str, time: str = "snapshot_ts") -> list[Column]:
    """Build aggregates that select ``columns`` from each group's latest row. Timestamps are unique per coin."""
    return [max_by(name, time).alias(name) for name in columns]


def compute_stats_24h(rates: DataFrame, now: Column) -> DataFrame:
    """Compare each coin's latest price with its average, minimum and maximum since 24 hours before ``now``."""
    # Group by symbol and name too: without string aggregates, the large aggregation can hash instead of sort.
    partial_stats = (
        filter_since(rates, shifted(now, -DAY))
        .groupBy("coin_id", "symbol", "name")
        .agg(
            F.max("snapshot_ts").alias("current_ts"),
            max_by("price", "snapshot_ts").alias("current_price"),
            F.sum("price").alias("total"),
            count("*").alias("snapshots"),
            F.min("price").alias("low"),
            F.max("price").alias("high"),
        )
    )
    price_sum = F.sum("total")
    snapshot_count = F.sum("snapshots")
    current_price = max_by("current_price", "current_ts")
    return partial_stats.groupBy("coin_id").agg(
        *latest_value_aggs(
            "symbol", "name", "current_ts", "current_price", time="current_ts"
        ),
        safe_divide(price_sum, snapshot_count).alias("avg_price_24h"),
        F.min("low").alias("min_price_24h"),
        F.max("high").alias("max_price_24h"),
        deviation_from_mean(current_price, price_sum, snapshot_count).alias(
            "deviation_pct_from_avg_24h"
        ),
    )


def publish_stats_24h(
    rates: DataFrame, now: Column | None = None, view: str = STATS_VIEW
) -> DataFrame:
    """Create or replace a view over ``compute_stats_24h``. ``now`` defaults to the time of each query."""
    return publish_view(
        compute_stats_24h(rates, current_timestamp() if now is None else now), view
    )


def publish_rate_views(
    fact: Table, database: str, now: datetime | None = None
) -> tuple[str, str]:
    """Publish catalog views of the fact table and its 24-hour statistics (sorted by coin), and return their names.

    Both views reflect subsequent loads. ``now`` defaults to the time of each query.
    """
    fact_view = publish_table_view(fact.spark, fact.path, database)
    stats_view = f"{database}.{STATS_VIEW}"
    now_sql = (
        f"timestamp '{now.astimezone(UTC).isoformat()}'"
        if now
        else "current_timestamp()"
    )
    start_sql = f"unix_micros({now_sql}) - {to_micros(DAY)}"
    statement = _STATS_SQL.format(fact=fact_view, start=start_sql, day=to_micros(DAY))
    fact.spark.sql(f"CREATE OR REPLACE VIEW {stats_view} AS {statement}")
    return fact_view, stats_view


def get_latest_rates(rates: DataFrame) -> DataFrame:
    """Return each coin's latest row and its lag in minutes behind the latest snapshot of any coin."""
    numeric_columns = ("price", "market_cap", "total_volume")
    max_snapshot_ts = rates.agg(F.max("snapshot_ts")).scalar()
    return (
        rates.groupBy("coin_id", "symbol", "name")
        .agg(*latest_value_aggs("snapshot_ts", *numeric_columns))
        .groupBy("coin_id")
        .agg(*latest_value_aggs("snapshot_ts", "symbol", "name", *numeric_columns))
        .withColumn(
            "minutes_stale", minutes_between(col("snapshot_ts"), max_snapshot_ts)
        )
    )


def with_history_stats(rates: DataFrame) -> DataFrame:
    """Return each price with its coin's full-history average, minimum, maximum and current price.

    The statistics are aggregated and joined back, because a window would put a coin's entire history
    in a single task.
    """
    prices = rates.select("coin_id", "snapshot_ts", "price")
    coin_stats = prices.groupBy("coin_id").agg(
        safe_divide(F.sum("price"), count("*")).alias("avg_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.max("snapshot_ts").alias("current_ts"),
        max_by("price", "snapshot_ts").alias("current_price"),
    )
    return join_dimension(
        prices, materialize(coin_stats, "coin-stats"), "coin_id", "inner"
    )


def compute_rolling_stats_24h(rates: DataFrame) -> DataFrame:
    """Compute rolling 24-hour statistics for each coin and snapshot."""
    price_sum = col("trailing_sum")
    snapshot_count = col("trailing_count")
    return with_trailing_stats(rates, ["coin_id"], "snapshot_ts", "price", DAY).select(
        "coin_id",
        "snapshot_ts",
        "price",
        snapshot_count.alias("snapshots_24h"),
        safe_divide(price_sum, snapshot_count).alias("avg_price_24h"),
        col("trailing_min").alias("min_price_24h"),
        col("trailing_max").alias("max_price_24h"),
        deviation_from_mean(col("price"), price_sum, snapshot_count).alias(
            "deviation_pct_from_avg_24h"
        ),
    )


def compute_smoothed_prices(rates: DataFrame, half_life: timedelta) -> DataFrame:
    """Compute the price's exponential moving average, time-weighted to avoid bias from irregular polling."""
    smoothed = with_ewma(rates, ["coin_id"], "snapshot_ts", "price", half_life)
    return smoothed.withColumnRenamed("smoothed", "smoothed_price")

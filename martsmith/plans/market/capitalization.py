"""Coins ranked by market capitalization."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, desc_nulls_last, lit, max_by

from martsmith.functions.decimals import safe_divide
from martsmith.functions.times import utc_date
from martsmith.operators.joins import join_dimension
from martsmith.operators.ranking import with_range_buckets, top_n_per_group
from martsmith.operators.series import with_running_aggregates


def get_top_coins(rates: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` coins by market cap for each snapshot. Null market caps rank last."""
    detail_cols = ("coin_id", "symbol", "name", "price", "market_cap")
    order_by = [desc_nulls_last("market_cap"), "coin_id"]
    ranked = top_n_per_group(rates, ["snapshot_ts"], order_by, n, "cap_rank")
    return ranked.select("snapshot_ts", "cap_rank", *detail_cols)


def compute_market_cap_shares(rates: DataFrame) -> DataFrame:
    """Compute each coin's rank, share and cumulative share of the daily closing market capitalization.

    Each day contains every coin, so the ranking is split into range buckets to avoid running in a single task.
    """
    closing_caps = (
        rates.filter(col("market_cap") > 0)
        .groupBy(utc_date(col("snapshot_ts")).alias("snapshot_date"), "coin_id")
        .agg(max_by("market_cap", "snapshot_ts").alias("market_cap"))
    )
    order_by = [desc("market_cap"), "coin_id"]
    bucketed = with_range_buckets(closing_caps, ["snapshot_date", *order_by], "range")
    day_totals = bucketed.groupBy("snapshot_date").agg(
        F.sum("market_cap").alias("day_total")
    )
    running_aggs = {
        "cap_rank": (F.sum, lit(1)),
        "cumulative": (F.sum, col("market_cap")),
    }
    ranked = with_running_aggregates(
        bucketed, ["snapshot_date"], order_by, col("range"), running_aggs
    )
    return join_dimension(ranked, day_totals, "snapshot_date", "inner").select(
        "snapshot_date",
        "coin_id",
        "market_cap",
        col("cap_rank").cast("int"),
        safe_divide(col("market_cap"), col("day_total")).alias("share"),
        safe_divide(col("cumulative"), col("day_total")).alias("cumulative_share"),
    )

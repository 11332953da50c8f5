"""Cross rates: the price history denominated in a quote coin."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, lit, max_by, struct, when

from martsmith.functions.decimals import safe_divide
from martsmith.operators.joins import join_dimension
from martsmith.operators.series import day_blocks, with_running_aggregates
from martsmith.session import materialize


def get_largest_coin(rates: DataFrame) -> str | None:
    """Return the coin id with the highest latest market cap (lowest id on ties), or None for empty input."""
    latest_caps = rates.groupBy("coin_id").agg(
        max_by("market_cap", "snapshot_ts").alias("market_cap")
    )
    top_coin = latest_caps.orderBy(desc_nulls_last("market_cap"), "coin_id").first()
    return top_coin.coin_id if top_coin else None


def compute_cross_rates(rates: DataFrame, quote_coin: str | None) -> DataFrame:
    """Divide each price by the quote coin's latest positive price at or before its snapshot.

    The quote is forward-filled over the distinct snapshots, which are far fewer than the rate rows, and
    then joined back on ``snapshot_ts``.
    """
    quote_id = lit(quote_coin).cast("string")
    is_quote = (col("coin_id") == quote_id) & (col("price") > 0)
    snapshots = rates.groupBy("snapshot_ts").agg(
        F.max(when(is_quote, col("price"))).alias("quote_price")
    )
    quote = when(
        col("quote_price").isNotNull(),
        struct(col("snapshot_ts").alias("quote_ts"), "quote_price"),
    )
    snapshots = materialize(snapshots, "snapshots")
    filled_quotes = with_running_aggregates(
        snapshots,
        [],
        ["snapshot_ts"],
        day_blocks(snapshots, [], "snapshot_ts"),
        {"quote": (F.max, quote)},
    )
    quotes = materialize(filled_quotes.select("snapshot_ts", "quote.*"), "quotes")
    return join_dimension(
        rates.select("coin_id", "snapshot_ts", "price"), quotes, "snapshot_ts"
    ).select(
        "coin_id",
        "snapshot_ts",
        "price",
        quote_id.alias("quote_coin_id"),
        "quote_ts",
        "quote_price",
        safe_divide(col("price"), col("quote_price")).alias("cross_rate"),
    )

"""Returns, volatility, drawdowns and correlations. Prices that were rounded to 0 are excluded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    covar_pop,
    date_diff,
    desc,
    floor,
    lag,
    log,
    max_by,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    unix_micros,
    when,
)

from martsmith.functions.decimals import percent_of
from martsmith.functions.times import HOUR, period_index, utc_date
from martsmith.operators.joins import join_dimension
from martsmith.operators.ranking import with_descending_rank
from martsmith.operators.series import (
    day_blocks,
    with_running_aggregates,
    with_lag_lead,
)
from martsmith.operators.skew import split_hot_groups
from martsmith.session import materialize

_PRICE_SCALE_FACTOR = 10**8


def _filter_positive_prices(rates: DataFrame) -> DataFrame:
    return rates.filter(col("price") > 0).select("coin_id", "snapshot_ts", "price")


def _log_return(price: Column, previous_price: Column) -> Column:
    # Prices scaled to integers are exact as doubles, so equal ratios give bit-identical returns.
    return log(
        (price * _PRICE_SCALE_FACTOR).cast("double")
        / (previous_price * _PRICE_SCALE_FACTOR).cast("double")
    )


def compute_daily_performance(rates: DataFrame) -> DataFrame:
    """Compute the close, return, realized volatility and rank by return for each coin and UTC day."""
    group_keys = ["coin_id", "snapshot_date"]
    prices = _filter_positive_prices(rates).withColumn(
        "snapshot_date", utc_date(col("snapshot_ts"))
    )
    skew_bucket = split_hot_groups(prices, group_keys, unix_micros("snapshot_ts"))
    daily_window = Window.partitionBy("coin_id").orderBy("snapshot_date")
    is_consecutive_day = (
        date_diff("snapshot_date", lag("snapshot_date").over(daily_window)) == 1
    )
    previous_close = col("previous_close")
    daily_stats = (
        with_lag_lead(
            prices,
            group_keys,
            "snapshot_ts",
            skew_bucket,
            "price",
            {"previous_price": -1},
        )
        .withColumn("step", _log_return(col("price"), col("previous_price")))
        .groupBy(*group_keys)
        .agg(
            max_by("price", "snapshot_ts").alias("close_price"),
            sqrt(F.sum(F.pow("step", 2))).alias("volatility"),
        )
        .withColumn(
            "previous_close",
            when(is_consecutive_day, lag("close_price").over(daily_window)),
        )
        .withColumn(
            "return_pct",
            percent_of(col("close_price") - previous_close, previous_close),
        )
        .select("coin_id", "snapshot_date", "close_price", "return_pct", "volatility")
    )
    # Each one-percent bucket holds at most 10,000 distinct returns, regardless of the number of coins.
    return_bucket = floor("return_pct")
    return with_descending_rank(
        materialize(daily_stats, "coin-days"),
        ["snapshot_date"],
        "return_pct",
        return_bucket,
        "gain_rank",
    )


def compute_max_drawdowns(rates: DataFrame) -> DataFrame:
    """Compute each coin's maximum drawdown and the time its price recovered to the prior peak."""
    prices = _filter_positive_prices(rates)
    price = col("price")
    peak = col("peak_price")
    snapshot_ts = col("snapshot_ts")
    block = day_blocks(prices, ["coin_id"], "snapshot_ts")
    with_peaks = with_running_aggregates(
        prices, ["coin_id"], ["snapshot_ts"], block, {"peak_price": (F.max, price)}
    )
    drawdown = struct(
        percent_of(peak - price, peak).cast("decimal(10,4)").alias("drawdown_pct"),
        (-unix_micros(snapshot_ts)).alias("earliness"),
        peak,
        snapshot_ts.alias("trough_ts"),
        price.alias("trough_price"),
    )
    max_drawdowns = (
        with_peaks.groupBy("coin_id")
        .agg(F.max(drawdown).alias("fall"))
        .select("coin_id", "fall.*")
    )
    return (
        join_dimension(
            prices, materialize(max_drawdowns, "deepest-falls"), "coin_id", "inner"
        )
        .filter(price >= peak)
        .groupBy("coin_id", "drawdown_pct", "peak_price", "trough_ts", "trough_price")
        .agg(
            F.min(snapshot_ts).alias("peak_ts"),
            F.min(when(snapshot_ts > col("trough_ts"), snapshot_ts)).alias(
                "recovered_ts"
            ),
        )
        .select(
            "coin_id",
            "drawdown_pct",
            "peak_ts",
            "peak_price",
            "trough_ts",
            "trough_price",
            "recovered_ts",
        )
    )


def compute_hourly_returns(rates: DataFrame) -> DataFrame:
    """Compute the log return per coin and hour index, skipping hours with no close in the previous hour."""
    hourly_window = Window.partitionBy("coin_id").orderBy("hour")
    is_consecutive_hour = lag("hour").over(hourly_window) == col("hour") - 1
    log_return = when(
        is_consecutive_hour, _log_return(col("close"), lag("close").over(hourly_window))
    )
    return (
        _filter_positive_prices(rates)
        .groupBy("coin_id", period_index(col("snapshot_ts"), HOUR).alias("hour"))
        .agg(max_by("price", "snapshot_ts").alias("close"))
        .select("coin_id", "hour", log_return.alias("change"))
        .filter(col("change").isNotNull())
    )


def compute_return_correlations(
    rates: DataFrame, num_leaders: int, min_hours: int
) -> DataFrame:
    """Correlate each coin's hourly returns with those of the top coins by peak market cap."""
    top_coins = (
        rates.filter(col("market_cap").isNotNull())
        .groupBy("coin_id")
        .agg(F.max("market_cap").alias("peak_cap"))
        .orderBy(desc("peak_cap"), "coin_id")
        .limit(num_leaders)
    )
    leader_rates = rates.filter(
        col("coin_id").isin([row.coin_id for row in top_coins.collect()])
    )
    leader_returns = materialize(
        compute_hourly_returns(leader_rates).toDF("leader_id", "hour", "leader_change"),
        "leader-returns",
    )

    both_have_variance = (F.min("change") < F.max("change")) & (
        F.min("leader_change") < F.max("leader_change")
    )
    stddev_product = stddev_pop("change") * stddev_pop("leader_change")
    correlation = try_divide(covar_pop("change", "leader_change"), stddev_product)
    return (
        join_dimension(compute_hourly_returns(rates), leader_returns, "hour", "inner")
        .filter(col("coin_id") != col("leader_id"))
        .groupBy("coin_id", "leader_id")
        .agg(
            count("*").alias("hours"),
            when(both_have_variance, correlation).alias("correlation"),
        )
        .filter(col("hours") >= min_hours)
    )

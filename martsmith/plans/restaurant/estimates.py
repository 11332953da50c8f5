"""Approximate dashboard metrics from mergeable sketches, which stay small regardless of input size."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from martsmith.functions.times import wall_clock_date, month_of
from martsmith.operators.subtotals import with_grand_total
from martsmith.plans.restaurant.sales import total_sales, with_prices

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# 2^14 registers give a standard error of 0.8%, so a 5% error is six standard deviations.
_REGISTER_BITS = 14
# The relative rank error of a quantile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2000
# A sketch that tracks n values overcounts by at most (this factor / n) of the total row count.
_FREQUENCY_ERROR_FACTOR = 3.5
_SKETCH_MERGE_PARTITIONS = 256


def build_daily_sketches(lines: DataFrame) -> DataFrame:
    """Compute each day's line count and HyperLogLog sketches of its orders and customers."""
    # Hash the order ID because the sketch would skip empty strings.
    return lines.groupBy(wall_clock_date(col("created_at")).alias("day")).agg(
        count("*").alias("line_count"),
        hll_sketch_agg(xxhash64("order_id"), _REGISTER_BITS).alias("orders"),
        hll_sketch_agg("cust_id", _REGISTER_BITS).alias("customers"),
    )


def estimate_counts_by_period(sketches: DataFrame) -> DataFrame:
    """Count lines and estimate distinct orders and customers per day, per month and overall."""

    def aggregate_at_grain(grain: str, *period_columns) -> DataFrame:
        return sketches.groupBy(
            *(column.alias("period_start") for column in period_columns)
        ).agg(
            lit(grain).alias("grain"),
            zeroifnull(F.sum("line_count")).alias("line_count"),
            hll_sketch_estimate(hll_union_agg("orders")).alias("approx_orders"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("approx_customers"),
        )

    period_counts = aggregate_at_grain("day", col("day")).union(
        aggregate_at_grain("month", month_of(col("day")))
    )
    return period_counts.unionByName(
        aggregate_at_grain("all"), allowMissingColumns=True
    ).select("grain", "period_start", "line_count", "approx_orders", "approx_customers")


def estimate_order_value_quantiles(lines: DataFrame, menu: DataFrame) -> DataFrame:
    """Estimate order value quantiles by the month of each order's first line. The overall row has a null month."""
    orders = (
        with_prices(lines, menu)
        .groupBy("order_id")
        .agg(month_of(F.min("created_at")).alias("order_month"), total_sales())
        .filter(col("total_sales").isNotNull())
    )
    quantiles = percentile_approx(
        "total_sales", list(QUANTILES.values()), _RANK_ACCURACY
    )
    monthly_quantiles = orders.rollup("order_month").agg(
        count("*").alias("order_count"),
        *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
    )
    return with_grand_total(monthly_quantiles, ["order_month"], {"order_count": 0})


def find_frequent_addresses(lines: DataFrame, min_share: float) -> DataFrame:
    """Find all addresses that appear on at least ``min_share`` of the lines with a non-null address.

    No address below half that share is returned, and the count error is at most ``min_share / 2`` of
    the lines. Tasks shuffle fixed-size frequent-items sketches instead of per-address counts, and the
    sketches are merged in two stages.
    """
    max_items_tracked = math.ceil(_FREQUENCY_ERROR_FACTOR / (min_share / 2))
    top_k = math.ceil(1 / (min_share / 2))
    # Group by a constant: on empty input a global aggregation would merge zero sketches, which fails in Spark.
    constant_key = lit(True).alias("all")
    return (
        lines.filter(col("add_id").isNotNull())
        .withColumn("merger", spark_partition_id() % _SKETCH_MERGE_PARTITIONS)
        .groupBy("merger")
        .agg(
            expr(f"approx_top_k_accumulate(add_id, {max_items_tracked})").alias(
                "sketch"
            ),
            count("*").alias("lines"),
        )
        .groupBy(constant_key)
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
            F.sum("lines").alias("total_lines"),
        )
        .select(inline(expr(f"approx_top_k_estimate(sketch, {top_k})")), "total_lines")
        .toDF("add_id", "approx_lines", "total_lines")
        .filter(col("approx_lines") >= col("total_lines") * min_share * (1 - 1e-9))
    )

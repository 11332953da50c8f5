"""Customer analytics queries over a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_sub

from martsmith.plans.customers import (
    cohorts,
    households,
    places,
    returning,
    segments,
    tastes,
)
from martsmith.plans.restaurant.inputs import read_sales
from martsmith.plans.restaurant.sales import get_last_trading_day
from martsmith.sources.inputs import read_input, read_inputs


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and spend by week for each weekly cohort of new customers.

    A cohort is all customers whose first order line falls in the same week. Weeks in which a cohort has
    no orders are omitted.
    """
    return cohorts.compute_cohort_retention(*read_sales(spark, data_dir))


def customer_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into households linked directly or transitively by shared delivery addresses.

    Returns one row per customer. Each household is identified by its lowest customer id. Pick-ups and
    unknown addresses do not create links.
    """
    return households.resolve_households(
        *read_inputs(spark, data_dir, "order_lines", "addresses")
    )


def address_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each address row to a place, with that place's canonical address and order count.

    Case, accents, spacing, abbreviations and typos in the street or city are ignored, but postal
    code, house number and flat must match. ``place_orders`` is repeated on all rows of a place.
    """
    return places.build_place_report(
        *read_inputs(spark, data_dir, "addresses", "order_lines")
    )


def customer_segments(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Cluster customers by recency, frequency and monetary value (RFM).

    Returns one row per customer. Segment 1 has the highest spenders.
    """
    return segments.segment_customers(*read_sales(spark, data_dir), count)


def customer_return_model(
    spark: SparkSession, data_dir: str, days: int = 28
) -> DataFrame:
    """Return each customer's predicted probability of ordering in the last ``days``, with the actual outcome.

    Returns one row per customer who ordered before this holdout period. The period is excluded from
    training, so comparing the two columns estimates out-of-sample performance.
    """
    return returning.backtest_returns(read_input(spark, data_dir, "order_lines"), days)


def menu_recommendations(
    spark: SparkSession, data_dir: str, n: int = 5, held_out_days: int = 28
) -> DataFrame:
    """Recommend unpurchased items to each customer, holding out the last ``held_out_days`` for evaluation.

    Each customer with an earlier purchase gets ``n`` items, best first, or all unpurchased items if fewer remain.
    """
    lines, menu = read_sales(spark, data_dir)
    holdout_start = date_sub(get_last_trading_day(lines), held_out_days - 1).cast(
        "timestamp_ntz"
    )
    return tastes.recommend(lines.filter(col("created_at") < holdout_start), menu, n)

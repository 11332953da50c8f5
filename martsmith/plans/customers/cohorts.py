"""Weekly customer cohort retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_diff

from martsmith.functions.times import week_of
from martsmith.plans.restaurant.sales import MONEY_TYPE, total_sales, with_prices


def compute_cohort_retention(order_lines: DataFrame, menu: DataFrame) -> DataFrame:
    """Compute active customers, retention and sales by first-order week and weeks since that week.

    Both windows have at most one row per week in each partition, even for the placeholder walk-in customer.
    """
    weeks_since = (
        (date_diff("week", "cohort_week") / 7).cast("int").alias("weeks_since")
    )
    return (
        with_prices(order_lines.filter(col("cust_id").isNotNull()), menu)
        .groupBy("cust_id", week_of(col("created_at")).alias("week"))
        .agg(total_sales())
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("cust_id")))
        .groupBy("cohort_week", weeks_since)
        .agg(
            count("*").alias("active_customers"),
            F.sum("total_sales").cast(MONEY_TYPE).alias("total_sales"),
        )
        .withColumn(
            "cohort_size",
            F.max("active_customers").over(Window.partitionBy("cohort_week")),
        )
        .withColumn("retention", col("active_customers") / col("cohort_size"))
        .select(
            "cohort_week",
            "weeks_since",
            "cohort_size",
            "active_customers",
            "retention",
            "total_sales",
        )
    )

"""Data quality checks for the order source tables and the order fact table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from martsmith.functions.decimals import discount_amount
from martsmith.functions.times import wall_clock_date
from martsmith.operators.quality import (
    WARN,
    RowCheck,
    accepted_values,
    check_report,
    not_null,
    references,
    unique,
)
from martsmith.plans.orders.staging import stage_line_items, stage_orders

# Accepted order statuses (in progress, open, fulfilled) and the earliest valid order date.
ORDER_STATUSES = ("P", "O", "F")
EARLIEST_ORDER_DATE = date(1990, 1, 1)

CHECKED_FACT_COLUMNS = (
    "order_key",
    "status_code",
    "order_date",
    "item_discount_amount",
)


def _date_is_out_of_range(run_date: date) -> Column:
    return ~wall_clock_date(col("order_date")).between(EARLIEST_ORDER_DATE, run_date)


def _discount_is_positive() -> Column:
    return col("item_discount_amount") > 0


def build_order_check_report(
    orders: DataFrame, lineitem: DataFrame, fact: DataFrame, run_date: date
) -> DataFrame:
    """Return one row per check on the source and fact tables. ``fact`` should be a materialized table."""
    return build_source_check_report(orders, lineitem).unionByName(
        build_fact_check_report(orders, fact, run_date)
    )


def build_source_check_report(orders: DataFrame, lineitem: DataFrame) -> DataFrame:
    """Return one row per check on the two source tables. These checks can run before the marts are built."""
    order_checks = [
        unique("o_orderkey", name="source_order_key_unique"),
        not_null("o_orderkey", name="source_order_key_not_null"),
    ]
    line_checks = [
        references("l_orderkey", orders, "o_orderkey", name="source_line_has_order")
    ]
    return check_report(
        [("orders", orders, order_checks), ("lineitem", lineitem, line_checks)]
    )


def build_fact_check_report(
    orders: DataFrame, fact: DataFrame, run_date: date
) -> DataFrame:
    """Return one row per check on the fact table. ``fact`` is scanned several times."""
    fact_checks = [
        unique("order_key", name="fact_order_key_unique"),
        not_null("order_key", name="fact_order_key_not_null"),
        references(
            "order_key",
            stage_orders(orders),
            "order_key",
            name="fact_order_in_staging",
            severity=WARN,
        ),
        accepted_values("status_code", ORDER_STATUSES, name="fact_status_accepted"),
        RowCheck("fact_date_valid", "order_date", _date_is_out_of_range(run_date)),
        RowCheck(
            "fact_discount_not_positive",
            "item_discount_amount",
            _discount_is_positive(),
        ),
    ]
    return check_report([("order_fact", fact, fact_checks)])


def find_failing_orders(
    orders: DataFrame, lineitem: DataFrame, run_date: date
) -> DataFrame:
    """Return one row per order key and failed row-level check, scanning each source once."""
    discount = discount_amount(col("extended_price"), col("discount_percentage"))
    line_count = col("lines")
    order_stats = (
        stage_line_items(lineitem)
        .groupBy("order_key", "line_number")
        .agg(F.count("*").alias("lines"), F.sum(discount).alias("discount"))
        .groupBy("order_key")
        .agg(
            F.sum(line_count).alias("lines"),
            F.sum(when(line_count > 1, line_count)).alias("lines_sharing_a_number"),
            F.sum("discount").alias("item_discount_amount"),
        )
        .join(
            stage_orders(orders).withColumn("is_known", lit(True)), "order_key", "left"
        )
    )

    def flag_order_failure(is_invalid: Column) -> Column:
        return when(col("is_known") & is_invalid, lit(1).cast("long"))

    failure_counts = {
        "source_line_has_order": when(col("is_known").isNull(), line_count),
        "line_key_unique": col("lines_sharing_a_number"),
        "fact_status_accepted": flag_order_failure(
            ~col("status_code").isin(*ORDER_STATUSES)
        ),
        "fact_date_valid": flag_order_failure(_date_is_out_of_range(run_date)),
        "fact_discount_not_positive": flag_order_failure(_discount_is_positive()),
    }
    return (
        order_stats.select(
            "order_key", *(count.alias(name) for name, count in failure_counts.items())
        )
        .unpivot("order_key", list(failure_counts), "test_name", "failing_rows")
        .filter(col("failing_rows").isNotNull())
        .select("test_name", "order_key", "failing_rows")
    )

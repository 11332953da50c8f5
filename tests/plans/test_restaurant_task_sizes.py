"""Tests that sales reports over all orders scale task count, rather than task size, with the input."""

import re

from pyspark.sql.functions import spark_partition_id

from martsmith.operators.skew import (
    repartition_by_source_size,
    get_shuffle_partitions,
    estimate_task_count,
)
from martsmith.plans.restaurant.cube import dashboard_cube
from martsmith.plans.restaurant.sales import by_address
from tests.rows import create_df, get_physical_plan, values

ORDER_LINE_EXPRS = (
    "string(id div 3) AS order_id",
    "timestamp_ntz '2025-01-01' AS created_at",
    "string(id % 7) AS item_id",
    "1 AS quantity",
    "id % 2 = 0 AS delivery",
    "id div 30 AS add_id",
)


def get_shuffle_task_counts(spark, report_fn, line_count):
    """Return the task counts of the report's shuffles by order or address, and whether AQE may coalesce any."""
    lines_df = spark.range(line_count).selectExpr(*ORDER_LINE_EXPRS)
    plan = get_physical_plan(
        report_fn(
            lines_df,
            create_df(spark, "menu_items", [("1",)]),
            create_df(spark, "addresses", [(1,)]),
        )
    )
    shuffles = re.findall(
        r"Exchange hashpartitioning\(.*(?:order_id|add_id).*, (\d+)\), (\w+)", plan
    )
    return [int(task_count) for task_count, _ in shuffles], any(
        origin != "REPARTITION_BY_NUM" for _, origin in shuffles
    )


def test_skewed_order_is_spread_across_partitions(spark, without_broadcast):
    lines_df = spark.range(3000).selectExpr(
        "if(id < 2900, 0, id) AS order_id", "id AS row_id"
    )
    partition_sizes = values(
        repartition_by_source_size(lines_df, ["order_id"], lines_df)
        .groupBy(spark_partition_id())
        .count(),
        "count",
    )
    assert sum(size for (size,) in partition_sizes) == 3000 and max(partition_sizes) < (
        1500,
    )


def test_task_count_defaults_to_shuffle_partitions_when_size_is_unknown(spark):
    df = spark.createDataFrame(spark.sparkContext.emptyRDD(), "order_id string")
    assert estimate_task_count(df) == get_shuffle_partitions(df)


def test_cube_task_count_scales_linearly_with_input(spark, without_broadcast):
    assert get_shuffle_task_counts(spark, dashboard_cube, 2**22) == ([8, 8, 8], False)
    assert get_shuffle_task_counts(spark, dashboard_cube, 2**24) == (
        [32, 32, 32],
        False,
    )


def test_address_report_task_count_scales_linearly_with_input(spark, without_broadcast):
    assert get_shuffle_task_counts(spark, by_address, 2**22) == ([8, 8, 8], False)
    assert get_shuffle_task_counts(spark, by_address, 2**24) == ([32, 32, 32], False)

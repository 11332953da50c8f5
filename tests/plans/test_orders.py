"""Test incremental updates to the order fact table, including failed and repeated batches."""

import os
import re
from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from martsmith.plans.orders import incremental, queries
from tests.faults import fail_before_commit
from tests.rows import (
    create_df,
    get_physical_plan,
    values,
    parse_naive_datetime,
    write_tables,
)

ORDERS = [
    (1, 10, "O", 95.48, parse_naive_datetime("1997-03-01")),
    (2, 11, "F", 30.0, parse_naive_datetime("1995-01-31")),
    (3, 12, "P", 1.0, None),
]
LINES = [
    (1, 1, 1, 1.0, 100.5, 0.05),
    (2, 1, 1, 1.0, 10.0, 0.0),
    (2, 1, 2, 1.0, 20.0, None),
]
EXPECTED_AMOUNTS = [
    (1, Decimal("100.50"), Decimal("-5.03")),
    (2, Decimal("30.00"), Decimal("0.00")),
]


def read_amounts(fact):
    return values(
        fact.read(), "order_key", "gross_item_sales_amount", "item_discount_amount"
    )


@pytest.fixture
def data(tmp_path):
    return write_tables(tmp_path / "data", orders=ORDERS, lineitem=LINES)


def test_line_batch_is_applied_exactly_once_and_rewrites_only_affected_partitions(
    spark, warehouse
):
    fact = incremental.get_incremental_fact_table(spark, warehouse)
    orders = create_df(spark, "orders", ORDERS)
    first_batch = create_df(spark, "lineitem", LINES[:2])
    second_batch = create_df(spark, "lineitem", LINES[2:])
    incremental.apply_line_batch(fact, orders, first_batch, 1)
    unaffected_files = [
        path for path in fact.read().inputFiles() if "1997-03-01" in path
    ]
    with fail_before_commit("running_order_fact"):
        incremental.apply_line_batch(fact, orders, second_batch, 2)
    for lines, batch_id in ((first_batch, 1), (second_batch, 2), (second_batch, 2)):
        incremental.apply_line_batch(fact, orders, lines, batch_id)
    assert read_amounts(fact) == EXPECTED_AMOUNTS
    assert values(fact.read(), "order_key", "last_batch") == [(1, 1), (2, 2)]
    assert unaffected_files and set(unaffected_files) < set(fact.read().inputFiles())


def test_small_batch_does_not_shuffle_unchanged_orders_and_requires_only_new_orders(
    spark, warehouse, monkeypatch
):
    fact = incremental.get_incremental_fact_table(spark, warehouse)
    orders = [(key, *ORDERS[0][1:]) for key in range(101)]
    lines = [(key, *LINES[1][1:]) for key in range(101)]
    incremental.apply_line_batch(
        fact,
        create_df(spark, "orders", orders),
        create_df(spark, "lineitem", lines[:100]),
        1,
    )
    plans_by_row_count = {}
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args):
        plans_by_row_count[writer._df.count()] = get_physical_plan(writer._df)
        original_parquet(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    incremental.apply_line_batch(
        fact,
        create_df(spark, "orders", orders[100:]),
        create_df(spark, "lineitem", lines[99:]),
        2,
    )
    assert set(plans_by_row_count) == {2, 99} and not re.search(
        r"\bExchange", plans_by_row_count[99]
    )
    assert values(
        fact.read().groupBy("last_batch", "gross_item_sales_amount").count()
    ) == [
        (1, 10, 99),
        (2, 10, 1),
        (2, 20, 1),
    ]

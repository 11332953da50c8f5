"""Tests for the physical plan properties that determine query cost at scale."""

import re

import pytest

from martsmith.catalog import QUERIES
from martsmith.plans.feeds.monitoring import count_fields
from martsmith.plans.market.records import (
    parse_feed_records,
    parse_staged_records,
    get_valid_rates,
)
from martsmith.session import materialize
from martsmith.sources.inputs import read_input
from tests.rows import get_physical_plan


@pytest.fixture
def plan(spark, odd_folder):
    return lambda name: get_physical_plan(QUERIES[name](spark, odd_folder))


def find_table_scans(plan: str, table: str) -> list[str]:
    return [line for line in plan.splitlines() if f"/{table}.parquet" in line]


@pytest.mark.parametrize(
    ("name", "table", "columns"),
    [
        ("restaurant_kpi_totals", "order_lines", {"order_id", "item_id", "quantity"}),
        ("ingredient_totals", "order_lines", {"item_id", "quantity"}),
        (
            "restaurant_daily_profit",
            "order_lines",
            {"created_at", "item_id", "quantity"},
        ),
        ("market_rolling_24h", "coin_rates", {"coin_id", "snapshot_ts", "price"}),
    ],
)
def test_large_table_is_scanned_once_with_column_pruning(plan, name, table, columns):
    [scan] = find_table_scans(plan(name), table)
    assert set(re.findall(r"(\w+):", scan.partition("ReadSchema: ")[2])) == columns


def test_24h_window_start_filter_is_pushed_down(plan):
    [scan] = find_table_scans(plan("market_stats_24h"), "coin_rates")
    assert "GreaterThanOrEqual(snapshot_ts" in scan


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("restaurant_order_report", 0),
        ("market_hourly_candles", 1),
        ("staff_cost_report", 1),
    ],
)
def test_no_unnecessary_shuffles(plan, name, shuffles):
    assert len(re.findall(r"\bExchange", plan(name))) == shuffles


@pytest.mark.parametrize(
    "name", ["restaurant_order_report", "staff_cost_report", "market_window_stats"]
)
def test_no_broadcast_above_threshold(plan, without_broadcast, name):
    assert "Broadcast" not in plan(name)


def test_json_is_parsed_once_regardless_of_filters(spark, odd_folder, plan):
    responses_df = read_input(spark, odd_folder, "market_responses")
    records_df = parse_feed_records(responses_df)
    staged_df = materialize(records_df, "staged")
    plans = [
        get_physical_plan(get_valid_rates(records_df)),
        get_physical_plan(get_valid_rates(parse_staged_records(staged_df))),
    ]
    plans += [
        get_physical_plan(count_fields(responses_df)),
        plan("countries_population_rollup"),
    ]
    assert [plan_text.count("parseJson") for plan_text in plans] == [1, 1, 1, 1]

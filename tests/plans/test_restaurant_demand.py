"""Tests for the demand forecast on a holdout period and the resulting purchase plan."""

from datetime import timedelta
from decimal import Decimal
from math import dist

import pytest

from martsmith.plans.restaurant.demand import backtest_forecast, forecast_ahead
from martsmith.plans.restaurant.queries import (
    ingredient_purchase_plan,
    item_demand_forecast,
)
from tests.rows import Line, create_df, values, parse_naive_datetime, write_tables

MONDAY = parse_naive_datetime("2025-01-06")
WEEKDAY_DEMAND = [1, 1, 2, 2, 5, 8, 3]
MENU = [("a", "A"), ("b", "B"), ("never ordered", "N")]


def make_weekly_order_lines(weeks: int, last_two_times: int = 1) -> list[Line]:
    """Build order lines with weekly seasonality, scaling the last two weeks by ``last_two_times``.

    Item b sells twice as often as item a. Refunds, unknown items and null quantities must not count as demand.
    """
    lines = []
    for day in range(7 * weeks):
        units = WEEKDAY_DEMAND[day % 7] * (
            last_two_times if day >= 7 * (weeks - 2) else 1
        )
        sales = [
            ("a", units),
            ("b", units),
            ("b", units),
            ("a", -1),
            ("a", None),
            ("A", 9),
            (None, 9),
        ]
        lines += [
            Line(0, "o", MONDAY + timedelta(days=day), item, quantity)
            for item, quantity in sales
        ]
    return lines


def collect_forecasts(spark, lines):
    return values(
        backtest_forecast(
            create_df(spark, "order_lines", lines),
            create_df(spark, "menu_items", MENU),
            14,
        )
    )


def test_learns_weekly_seasonality_without_holdout_leakage(spark):
    expected = [
        (
            item,
            (MONDAY + timedelta(days=day)).date(),
            3 * units,
            units,
            pytest.approx(units),
        )
        for item, multiplier in (("a", 1), ("b", 2), ("never ordered", 0))
        for day in range(28, 42)
        for units in [multiplier * WEEKDAY_DEMAND[day % 7]]
    ]
    assert (
        collect_forecasts(spark, make_weekly_order_lines(6, last_two_times=3))
        == expected
    )


@pytest.mark.parametrize("weeks", [44, 5000])
def test_sales_gap_does_not_decay_history(spark, weeks):
    days = [*range(28), 28 + 7 * weeks]
    lines_df = create_df(
        spark,
        "order_lines",
        [Line(0, "o", MONDAY + timedelta(days=day), "a", 10) for day in days],
    )
    for forecast_fn in (backtest_forecast, forecast_ahead):
        units = values(
            forecast_fn(lines_df, create_df(spark, "menu_items", MENU[:1]), 14),
            "forecast_units",
        )
        assert units == [(pytest.approx(10),)] * 14


def test_forecast_is_zero_without_history(spark):
    assert {
        row[-1] for row in collect_forecasts(spark, make_weekly_order_lines(1))
    } == {0}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_beats_seasonal_naive_baseline(spark, samples, scale):
    _, _, actual, baseline, forecast = zip(
        *values(item_demand_forecast(spark, str(samples / scale)))
    )
    assert dist(forecast, actual) < dist(baseline, actual)


def test_purchase_plan_rounds_stock_shortfall_up_to_whole_packs(spark, tmp_path):
    pack_sizes = {"flour": 100, "oil": 100, "salt": 999}
    data_dir = write_tables(
        tmp_path,
        order_lines=[
            Line(0, "o", MONDAY + timedelta(days=day), "a", 1) for day in range(7)
        ],
        menu_items=MENU,
        recipes=[
            (1, "A", "flour", 10),
            (2, "A", "oil", 10),
            (3, "A", "salt", 10),
            (4, "A", "water", 10),
        ],
        ingredients=[
            (name, name, size, "g", Decimal(2)) for name, size in pack_sizes.items()
        ],
        inventory=[(1, "flour", 2), (2, "salt", 1)],
    )
    plan = values(ingredient_purchase_plan(spark, data_dir).drop("ing_name"))
    assert plan == [
        ("flour", 140, 130, 1, 2),
        ("oil", 140, 0, 2, 4),
        ("salt", 140, 929, 0, 0),
    ]

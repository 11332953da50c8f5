"""Daily demand forecasts per menu item and the resulting ingredient purchase plan.

Per-item sales are too sparse to estimate weekday seasonality. Each forecast is therefore the
restaurant-wide average for that weekday multiplied by the item's share of units sold, both
exponentially weighted towards recent weeks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    collect_list,
    date_add,
    date_diff,
    date_sub,
    desc,
    explode,
    floor,
    greatest,
    lit,
    row_number,
    sequence,
    sort_array,
    weekday,
    zeroifnull,
)

from martsmith.functions.decimals import safe_divide
from martsmith.functions.times import wall_clock_date
from martsmith.operators.joins import join_dimension
from martsmith.plans.restaurant.ingredients import KitchenTables
from martsmith.plans.restaurant.sales import MONEY_TYPE
from martsmith.session import materialize

HALF_LIFE_WEEKS = 3


def backtest_forecast(lines: DataFrame, menu: DataFrame, days: int) -> DataFrame:
    """Forecast the last ``days`` days from prior history, alongside actuals and a weekly seasonal naive baseline."""
    demand, last_date = _aggregate_daily_demand(lines, menu)
    start_date = date_sub(last_date, days - 1)
    baseline_date = date_add(start_date, date_diff("forecast_date", start_date) % 7 - 7)
    return (
        _build_forecast(demand, menu, start_date, days)
        .withColumn("baseline_date", baseline_date)
        .join(
            demand.toDF("item_id", "forecast_date", "actual_units"),
            ["item_id", "forecast_date"],
            "left",
        )
        .join(
            demand.toDF("item_id", "baseline_date", "baseline_units"),
            ["item_id", "baseline_date"],
            "left",
        )
        .select(
            "item_id",
            "forecast_date",
            "actual_units",
            "baseline_units",
            "forecast_units",
        )
        .fillna(0)
    )


def forecast_ahead(lines: DataFrame, menu: DataFrame, days: int) -> DataFrame:
    """Return daily ``forecast_units`` per menu item for the ``days`` days after the latest order line."""
    demand, last_date = _aggregate_daily_demand(lines, menu)
    return _build_forecast(demand, menu, date_add(last_date, 1), days)


def build_purchase_plan(
    forecast: DataFrame, stock_levels: DataFrame, kitchen: KitchenTables
) -> DataFrame:
    """Compute the number and cost of whole packs needed to cover each ingredient's forecast stock shortfall."""
    needed_weight = (
        F.round(F.sum(col("forecast_units") * col("portion")))
        .cast("long")
        .alias("needed_weight")
    )
    requirements = (
        forecast.join(kitchen.portions(), "item_id")
        .groupBy("ing_id")
        .agg(needed_weight)
    )
    on_hand = greatest("remaining_weight", lit(0))
    packs_to_buy = ceil(
        safe_divide(greatest(col("needed_weight") - on_hand, lit(0)), col("ing_weight"))
    )
    return (
        kitchen.ingredients.join(stock_levels, "ing_id")
        .join(requirements, "ing_id", "left")
        .fillna({"needed_weight": 0})
        .select(
            "ing_id",
            "ing_name",
            "needed_weight",
            on_hand.alias("weight_on_hand"),
            packs_to_buy.alias("packs_to_buy"),
            (packs_to_buy * col("ing_price")).cast(MONEY_TYPE).alias("purchase_cost"),
        )
    )


def _aggregate_daily_demand(
    lines: DataFrame, menu: DataFrame
) -> tuple[DataFrame, Column]:
    """Return the ``units`` ordered per menu item and ``day``, ignoring refunds, and the latest order line date."""
    units = F.sum(greatest("quantity", lit(0))).alias("units")
    demand = materialize(
        lines.groupBy("item_id", wall_clock_date(col("created_at")).alias("day")).agg(
            units
        ),
        "daily-demand",
    )
    last_date = lit(demand.agg(F.max("day")).first()[0]).cast("date")
    return demand.join(menu, "item_id", "left_semi"), last_date


def _build_forecast(
    demand: DataFrame, menu: DataFrame, start_date: Column, days: int
) -> DataFrame:
    history = demand.filter(col("day") < start_date)
    # This unpartitioned window holds only one row per day. Age is measured in trading days, so closures and
    # misdated lines do not decay the history.
    weeks_back = floor((row_number().over(Window.orderBy(desc("day"))) - 1) / 7)
    trading_days = (
        history.groupBy("day")
        .agg(F.sum("units").alias("units"))
        .withColumn("weeks_back", weeks_back)
    )
    trading_days = materialize(trading_days, "trading-days")

    weekday_levels = trading_days.groupBy(weekday("day").alias("weekday"))
    weekday_levels = weekday_levels.agg(
        safe_divide(_decayed_sum(col("units")), _decayed_sum(lit(1))).alias("level")
    )
    weighted_item_units = (
        join_dimension(history, trading_days.drop("units"), "day", "inner")
        .groupBy("item_id", "weeks_back")
        .agg(F.sum("units").alias("units"))
        .groupBy("item_id")
        .agg(_decayed_sum(col("units")).alias("weighted"))
    )
    forecast_units = col("level") * safe_divide(
        col("weighted"), trading_days.agg(_decayed_sum(col("units"))).scalar()
    )
    return (
        menu.select("item_id", explode(sequence(lit(0), lit(days - 1))).alias("ahead"))
        .withColumn("forecast_date", date_add(start_date, col("ahead")))
        .filter(col("forecast_date").isNotNull())
        .withColumn("weekday", weekday("forecast_date"))
        .join(weighted_item_units, "item_id", "left")
        .join(weekday_levels, "weekday", "left")
        .select(
            "item_id",
            "forecast_date",
            zeroifnull(forecast_units).alias("forecast_units"),
        )
    )


def _decayed_sum(value: Column) -> Column:
    """Sum ``value`` with exponential decay by age. The few terms are sorted to make the result deterministic."""
    terms = sort_array(
        collect_list(value * F.pow(0.5, col("weeks_back") / HALF_LIFE_WEEKS))
    )
    return aggregate(terms, lit(0.0), lambda acc, term: acc + term)

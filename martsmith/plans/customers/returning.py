"""Predict which customers will order again, using logistic regression on their order history."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    date_diff,
    exp,
    lit,
    log1p,
    struct,
    when,
)

from martsmith.functions.times import wall_clock_date
from martsmith.plans.restaurant.sales import get_last_trading_day
from martsmith.session import materialize

# Added to the days between a customer's first and last order, so the order rate is defined for a single order.
_SETTLING_DAYS = 14
_REGULARIZATION = 0.001
# Nondeterministic task order adds floating-point noise to the coefficients. Rounding makes them reproducible.
_COEFFICIENT_DECIMALS = 4


def backtest_returns(lines: DataFrame, horizon_days: int) -> DataFrame:
    """Return each prior customer's probability of ordering in the last ``horizon_days``, with the actual outcome.

    The model is trained on the preceding period, using features as of that period's start, so no data
    leaks from the holdout period.
    """
    customers = materialize(
        _aggregate_order_history(
            lines, {"judged": horizon_days, "learned": 2 * horizon_days}, horizon_days
        ),
        "habits",
    )
    train, holdout = (
        customers.select("cust_id", f"{name}.*").filter("orders > 0")
        for name in ("learned", "judged")
    )
    probability = _fit_return_model(
        train.groupBy("orders", "recency", "tenure", "returned").count()
    )
    return holdout.select(
        "cust_id",
        col("orders").alias("prior_orders"),
        "returned",
        probability.alias("return_probability"),
    )


def _aggregate_order_history(
    lines: DataFrame, cutoffs: dict[str, int], horizon_days: int
) -> DataFrame:
    """Build a struct of point-in-time features and the label per customer and cutoff (days before the last day)."""
    age = date_diff(get_last_trading_day(lines), wall_clock_date(col("created_at")))
    order_aggs = [F.max(age).alias("first_age")]
    for name, cutoff in cutoffs.items():
        order_aggs.append(
            F.min(when(age >= cutoff, age - cutoff)).alias(f"{name}_recency")
        )
        order_aggs.append(
            bool_or(age.between(cutoff - horizon_days, cutoff - 1)).alias(
                f"{name}_returned"
            )
        )
    orders = (
        lines.filter(col("cust_id").isNotNull())
        .groupBy("cust_id", "order_id")
        .agg(*order_aggs)
    )

    def aggregate_as_of(name: str, cutoff: int) -> Column:
        return struct(
            count_if(col("first_age") >= cutoff).alias("orders"),
            F.min(f"{name}_recency").alias("recency"),
            (F.max("first_age") - cutoff).alias("tenure"),
            bool_or(f"{name}_returned").alias("returned"),
        ).alias(name)

    return orders.groupBy("cust_id").agg(
        *(aggregate_as_of(name, cutoff) for name, cutoff in cutoffs.items())
    )


def _build_features() -> list[Column]:
    orders = col("orders")
    recency = col("recency")
    tenure = col("tenure")
    orders_missed = recency * orders / (tenure - recency + _SETTLING_DAYS)
    return [log1p(value) for value in (orders, recency, tenure, orders_missed)]


def _fit_return_model(examples: DataFrame) -> Column:
    """Fit the model and return its probability expression. Each example is weighted by its customer ``count``."""
    examples = materialize(examples, "examples")
    label_counts = dict(examples.groupBy("returned").sum("count").collect())
    if len(label_counts) < 2:
        # A classifier needs both classes, so fall back to the Laplace-smoothed base rate.
        return lit((label_counts.get(True, 0) + 1) / (sum(label_counts.values()) + 2))
    features = array_to_vector(array(*_build_features())).alias("features")
    training = examples.select(
        features, col("returned").cast("double").alias("label"), "count"
    )
    model = LogisticRegression(weightCol="count", regParam=_REGULARIZATION).fit(
        training
    )
    intercept = round(model.intercept, _COEFFICIENT_DECIMALS)
    coefficients = [
        round(float(coef), _COEFFICIENT_DECIMALS) for coef in model.coefficients
    ]
    return 1 / (
        1
        + exp(
            -intercept
            - sum(
                coef * feature for coef, feature in zip(coefficients, _build_features())
            )
        )
    )

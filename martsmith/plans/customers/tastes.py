"""Recommend unpurchased menu items using a latent class model of customer preferences.

Each class (``taste``) is a distribution over menu items, and the multinomial mixture is fitted by expectation
maximization (EM). The model is a table with one row per item, and each iteration joins it to the purchases and
re-aggregates. Purchases are partitioned by customer once, so as long as the model can be broadcast, an iteration
shuffles only per-item sums. Only per-class totals are collected. Each customer gets the top-ranked items of their
most likely class, so cost scales with the number of purchases plus menu items rather than their product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_max,
    array_position,
    array_repeat,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    lit,
    ln,
    posexplode,
    sequence,
    zip_with,
)

from martsmith.operators.joins import join_dimension
from martsmith.operators.ranking import with_range_buckets, top_n_per_group
from martsmith.operators.series import with_running_aggregates
from martsmith.operators.skew import estimate_task_count
from martsmith.plans.restaurant.baskets import get_purchase_lines
from martsmith.session import materialize, persisted

NUM_LATENT_CLASSES = 16
EM_ITERATIONS = 8

# Pseudo-count added to each class, distributed by overall item popularity, to stabilize small classes.
_PRIOR_PURCHASES = 200


def recommend(lines: DataFrame, menu: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` most likely unpurchased items, ranked best first, for each customer with a purchase."""
    purchases = get_purchase_lines(
        lines.filter(col("cust_id").isNotNull()), menu
    ).select("cust_id", "item_id")
    purchases = materialize(purchases.distinct(), "items-bought")

    # Take one extra candidate per purchased item, so n remain after purchased items are excluded.
    candidate_ranks = sequence(lit(1).cast("long"), F.size("items") + n)
    best_class = (array_position("chances", array_max("chances")) - 1).cast("int")
    # There are no hot keys here, since no customer has more rows than the menu.
    with persisted(
        purchases.repartition(
            estimate_task_count(lines), "cust_id"
        ).sortWithinPartitions("cust_id")
    ) as by_customer:
        # Spark's planner uses a cache's partitioning and ordering only after it is materialized.
        by_customer.count()
        items, customers = _fit_mixture_model(by_customer)
        lookup_keys = materialize(
            customers.select(
                "cust_id", best_class.alias("taste"), candidate_ranks.alias("places")
            ),
            "tastes",
        )

    lookup_keys = lookup_keys.select(
        "cust_id", "taste", explode("places").alias("place")
    )
    candidates = join_dimension(
        lookup_keys, _rank_items_per_class(items, menu), ["taste", "place"], "inner"
    )
    unpurchased = candidates.join(purchases, ["cust_id", "item_id"], "left_anti")
    return top_n_per_group(unpurchased, ["cust_id"], ["place"], n, "rec_rank").select(
        "cust_id", "rec_rank", "item_id"
    )


def _fit_mixture_model(purchases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Run EM and return the item log probabilities and the customer class posteriors."""
    initial_posteriors = expr(
        _class_array_sql(
            f"double(pmod(xxhash64(cust_id), {NUM_LATENT_CLASSES}) = {{taste}})"
        )
    )
    customers = purchases.groupBy("cust_id").agg(collect_list("item_id").alias("items"))
    customers = customers.withColumn("chances", initial_posteriors)
    for _ in range(EM_ITERATIONS):
        items, class_sizes = _estimate_parameters(customers)
        customers = _with_class_posteriors(purchases, items, class_sizes)
    return items, customers


def _class_array_sql(template: str) -> str:
    """Build a SQL array expression with one element per latent class."""
    return f"array({', '.join(template.format(taste=class_id) for class_id in range(NUM_LATENT_CLASSES))})"


def _estimate_parameters(customers: DataFrame) -> tuple[DataFrame, list[float]]:
    """Estimate the item log probabilities and the expected customer count of each class (M-step)."""
    posterior_sums = expr(_class_array_sql("sum(chances[{taste}])")).alias("chances")
    # Append a null sentinel item, whose row accumulates the customer count per class.
    exploded = customers.select(
        explode(array_append("items", None)).alias("item_id"), "chances"
    )
    expected_counts = materialize(
        exploded.groupBy("item_id").agg(posterior_sums), "taste-tallies"
    )
    totals = dict(
        expected_counts.groupBy(col("item_id").isNull()).agg(posterior_sums).collect()
    )
    class_purchases, class_sizes = (
        totals.get(is_sentinel, [1.0] * NUM_LATENT_CLASSES)
        for is_sentinel in (False, True)
    )

    prior = aggregate("chances", lit(0.0), lambda acc, x: acc + x) * (
        _PRIOR_PURCHASES / sum(class_purchases)
    )
    log_probs = zip_with(
        "chances",
        lit(class_purchases),
        lambda count, total: ln((count + prior) / (total + _PRIOR_PURCHASES)),
    )
    return (
        expected_counts.filter(col("item_id").isNotNull()).select(
            "item_id", log_probs.alias("logs")
        ),
        class_sizes,
    )


def _with_class_posteriors(
    purchases: DataFrame, items: DataFrame, class_sizes: list[float]
) -> DataFrame:
    """Return each customer's purchased items and the posterior probability of each class (E-step)."""
    log_joint = zip_with(
        "logs",
        lit(class_sizes),
        lambda log_likelihood, size: log_likelihood + ln(size + 1e-6),
    )
    return (
        join_dimension(purchases, items, "item_id", "inner")
        .groupBy("cust_id")
        .agg(
            collect_list("item_id").alias("items"),
            expr(_class_array_sql("sum(logs[{taste}])")).alias("logs"),
        )
        .withColumn("logs", log_joint)
        .withColumn("odds", expr("transform(logs, log -> exp(log - array_max(logs)))"))
        .withColumn("total", expr("aggregate(odds, 0D, (total, odd) -> total + odd)"))
        .select(
            "cust_id",
            "items",
            expr(_class_array_sql("odds[{taste}] / total")).alias("chances"),
        )
    )


def _rank_items_per_class(items: DataFrame, menu: DataFrame) -> DataFrame:
    """Return the rank (``place``) of every menu item within each class. Items with no purchases rank last."""
    log_probs = coalesce("logs", array_repeat(lit(float("-inf")), NUM_LATENT_CLASSES))
    scores = (
        menu.select("item_id")
        .join(items, "item_id", "left")
        .select("item_id", posexplode(log_probs))
    )
    order_by = [desc("log"), "item_id"]
    bucketed = with_range_buckets(
        scores.toDF("item_id", "taste", "log"), ["taste", *order_by], "range"
    )
    ranked = with_running_aggregates(
        bucketed, ["taste"], order_by, col("range"), {"place": (F.sum, lit(1))}
    )
    return materialize(ranked.select("taste", "place", "item_id"), "rankings")

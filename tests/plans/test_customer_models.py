"""Test segmentation, return probabilities and recommendations: exactly where possible, otherwise by holdout accuracy."""

import re
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter

from martsmith.plans.customers import queries
from martsmith.plans.customers.returning import backtest_returns
from martsmith.plans.customers.tastes import EM_ITERATIONS, recommend
from tests.comparison import run_sql
from tests.rows import (
    Line,
    create_df,
    sort_rows,
    get_physical_plan,
    values,
    parse_naive_datetime,
)

HOLDOUT_PREDICATE = (
    "created_at::date > (SELECT max(created_at)::date - 28 FROM order_lines)"
)
PROFILES_SQL = """
    SELECT cust_id, (SELECT max(created_at)::date FROM order_lines) - max(created_at)::date, count(DISTINCT order_id),
           coalesce(sum(quantity::decimal(20, 0) * item_price), 0)
    FROM order_lines LEFT JOIN menu_items USING (item_id) WHERE cust_id IS NOT NULL GROUP BY cust_id"""
RETURNING_CUSTOMERS_SQL = f"""
    SELECT cust_id, count(DISTINCT order_id) FILTER (NOT held_out) AS prior_orders, bool_or(held_out)
    FROM (SELECT *, {HOLDOUT_PREDICATE} AS held_out FROM order_lines)
    WHERE cust_id IS NOT NULL GROUP BY cust_id HAVING prior_orders > 0"""
PURCHASES_SQL = f"""
    SELECT DISTINCT cust_id, item_id, {HOLDOUT_PREDICATE}
    FROM order_lines JOIN menu_items USING (item_id) WHERE cust_id IS NOT NULL AND quantity > 0"""


def collect_sql_rows(query, data_dir):
    return sort_rows(
        zip(*(column.to_pylist() for column in run_sql(query, data_dir).columns))
    )


@pytest.fixture(params=["sf0.01", "sf0.1"])
def data(request, samples):
    return str(samples / request.param)


def test_segments_are_compact_and_customers_are_assigned_to_nearest_centroid(
    spark, data
):
    rows = values(queries.customer_segments(spark, data))
    assert [row[:4] for row in rows] == collect_sql_rows(PROFILES_SQL, data)
    features = np.log1p(np.array([row[1:4] for row in rows], float).clip(0))
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = np.array([row[4] for row in rows]) - 1
    assert set(segments) == set(range(5))
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    nearest = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == segments).mean() >= 0.98
    assert ((features - centroids[segments]) ** 2).sum() <= 0.3 * (features**2).sum()


def test_small_edge_case_dataset_populates_all_segments(spark, odd_folder):
    rows = values(queries.customer_segments(spark, odd_folder))
    assert [row[:4] for row in rows] == collect_sql_rows(PROFILES_SQL, odd_folder)
    assert {row[4] for row in rows} == {1, 2, 3, 4, 5}


def test_return_model_meets_auc_threshold(spark, data):
    rows = values(queries.customer_return_model(spark, data))
    assert [row[:3] for row in rows] == collect_sql_rows(RETURNING_CUSTOMERS_SQL, data)
    pos_scores, neg_scores = (
        np.sort([row[3] for row in rows if row[2] == label]) for label in (True, False)
    )
    rank_sums = np.searchsorted(neg_scores, pos_scores, "left") + np.searchsorted(
        neg_scores, pos_scores, "right"
    )
    assert rank_sums.mean() / 2 / len(neg_scores) >= 0.78


def test_holdout_orders_do_not_leak_into_return_probabilities(spark):
    def predict_probabilities(holdout_customers):
        start = parse_naive_datetime("2025-01-06")
        order_days = [
            (customer, day)
            for customer in range(1, 60)
            for day in range(0, 100, customer)
        ]
        order_days += [(customer, 127) for customer in holdout_customers]
        lines = [
            Line(0, f"o{day}", start + timedelta(days=day), None, None, customer)
            for customer, day in order_days
        ]
        return values(
            backtest_returns(create_df(spark, "order_lines", lines), 28),
            "cust_id",
            "return_probability",
        )

    predictions = predict_probabilities([None])
    assert predictions == predict_probabilities(range(30, 90))
    assert len({prob for _, prob in predictions}) > 1 and all(
        0 <= prob <= 1 for _, prob in predictions
    )


def test_recommendation_hit_rate_exceeds_popularity_baseline(spark, data):
    train_items = defaultdict(set)
    holdout_items = defaultdict(set)
    recommendations = defaultdict(list)
    for customer, item, is_held_out in collect_sql_rows(PURCHASES_SQL, data):
        (holdout_items if is_held_out else train_items)[customer].add(item)
    for customer, _, item in values(queries.menu_recommendations(spark, data)):
        recommendations[customer].append(item)
    buyer_counts = Counter(item for items in train_items.values() for item in items)
    popular_items = sorted(buyer_counts, key=lambda item: (-buyer_counts[item], item))

    assert recommendations.keys() == train_items.keys()
    [(menu_size,)] = collect_sql_rows("SELECT count(*) FROM menu_items", data)
    hits = baseline_hits = 0
    for customer, purchased in train_items.items():
        assert (
            len(set(recommendations[customer]) - purchased)
            == len(recommendations[customer])
            == min(5, menu_size - len(purchased))
        )
        hits += bool(holdout_items[customer] & set(recommendations[customer]))
        baseline_hits += bool(
            holdout_items[customer]
            & set([item for item in popular_items if item not in purchased][:5])
        )
    assert hits >= 1.05 * baseline_hits


def test_recommendation_count_is_capped_by_unpurchased_items(spark):
    purchases = [
        (1, "a", 1),
        (1, "a", 1),
        (1, "b", 2),
        (2, "a", 1),
        (2, "b", 0),
        (2, "c", -1),
    ]
    purchases += [(3, "unknown", 1), (None, "c", 1), *((4, item, 1) for item in "abc")]
    lines = create_df(
        spark,
        "order_lines",
        [
            Line(0, "o", None, item, quantity, customer)
            for customer, item, quantity in purchases
        ],
    )
    menu = create_df(spark, "menu_items", zip("abc"))
    assert values(recommend(lines, menu, 5)) == [(1, 1, "c"), (2, 1, "b"), (2, 2, "c")]


def test_recommend_handles_large_menu(spark):
    menu = spark.range(100_001).selectExpr("format_string('%06d', id) AS item_id")
    lines = [
        Line(0, "o", None, item, 1, customer)
        for customer, item in [(1, "100000"), (2, "100000"), (2, "099999")]
    ]
    recommendations = values(recommend(create_df(spark, "order_lines", lines), menu, 2))
    assert recommendations == [
        (1, 1, "099999"),
        (1, 2, "000000"),
        (2, 1, "000000"),
        (2, 2, "000001"),
    ]


def test_em_iterations_do_not_shuffle_per_customer_aggregates(spark, monkeypatch):
    iteration_plans = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path, *args):
        if "taste-tallies" in path:
            iteration_plans.append(get_physical_plan(writer._df))
        original_parquet(writer, path, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    lines = create_df(
        spark,
        "order_lines",
        [
            Line(0, "o", None, item, 1, customer)
            for customer, item in [(1, "a"), (2, "b")]
        ],
    )
    assert values(recommend(lines, create_df(spark, "menu_items", zip("ab")), 1)) == [
        (1, 1, "b"),
        (2, 1, "a"),
    ]
    assert len(iteration_plans) == EM_ITERATIONS
    assert not re.search(
        r"Exchange hashpartitioning\(cust_id.*ENSURE_REQUIREMENTS",
        "\n".join(iteration_plans),
    )

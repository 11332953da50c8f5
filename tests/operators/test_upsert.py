"""Test keyed upserts and running totals."""

from functools import reduce
from itertools import permutations

from martsmith.operators.upsert import add_up, get_latest_per_key, upsert
from tests.rows import create_df, values

SCHEMA = "key string, value string, version int, origin string"


def test_upsert_overwrites_with_nulls_and_preserves_insert_only_columns(spark):
    target = create_df(
        spark, SCHEMA, [("kept", "old", 1, "first"), ("hit", "old", 1, "first")]
    )
    updates = create_df(
        spark,
        SCHEMA,
        [
            ("hit", None, 1, "second"),
            ("new", "a", 1, "second"),
            ("new", "b", 2, "third"),
        ],
    )
    merged = upsert(target, updates, ["key"], ["version"], insert_only=["origin"])
    assert values(merged) == [
        ("hit", None, 1, "first"),
        ("kept", "old", 1, "first"),
        ("new", "b", 2, "second"),
    ]


def test_upsert_is_idempotent_and_independent_of_batch_order(spark):
    batches = [
        create_df(spark, SCHEMA, [("key", f"value {n}", n, f"origin {n}")])
        for n in (1, 2, 3)
    ]
    for order in permutations(batches):
        merged = reduce(
            lambda acc, batch: upsert(
                acc, batch, ["key"], ["version"], least=["origin"]
            ),
            [*order, order[0]],
        )
        assert values(merged) == [("key", "value 3", 3, "origin 1")]


def test_get_latest_per_key_returns_entire_row(spark):
    df = create_df(
        spark,
        SCHEMA,
        [("a", "old", 1, "x"), ("a", None, 2, "y"), (None, "only", None, None)],
    )
    assert values(get_latest_per_key(df, ["key"], ["version"])) == [
        (None, "only", None, None),
        ("a", None, 2, "y"),
    ]


def test_total_stays_null_until_first_non_null_value(spark):
    totals = create_df(
        spark, "key string, total bigint", [(None, 1), ("a", None), ("b", None)]
    )
    increments = create_df(
        spark, "key string, total bigint", [(None, 2), ("a", 5), ("b", None), ("c", 1)]
    )
    assert values(add_up(totals, increments, ["key"])) == [
        (None, 3),
        ("a", 5),
        ("b", None),
        ("c", 1),
    ]

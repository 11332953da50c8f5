"""Test ranking operators against pure Python reference implementations."""

import random

from pyspark.sql.functions import col, desc, floor

from martsmith.operators import ranking
from tests.rows import create_df, sort_rows, get_physical_plan, values

_RNG = random.Random(0)
ROWS = [
    (n, _RNG.choice("ab"), _RNG.choice([None, 0, 0, _RNG.randrange(-50, 50)]))
    for n in range(400)
]
SCHEMA = "id int, team string, score int"


def test_ties_share_rank_and_nulls_are_unranked(spark):
    def compute_expected_rank(team: str, score: int) -> int:
        return 1 + sum(
            row_score > score
            for _, row_team, row_score in ROWS
            if row_team == team and row_score is not None
        )

    bucket = floor(col("score") / 10)
    ranked = ranking.with_descending_rank(
        create_df(spark, SCHEMA, ROWS), ["team"], "score", bucket, "rank"
    )
    assert values(ranked) == [
        (n, team, score, None if score is None else compute_expected_rank(team, score))
        for n, team, score in ROWS
    ]


def test_top_n_applies_partial_limit_before_shuffle(spark):
    top = ranking.top_n_per_group(
        create_df(spark, SCHEMA, ROWS), ["team"], [desc("id")], 2, "rank"
    )
    expected = [
        row for team in "ab" for row in [row for row in ROWS if row[1] == team][-2:]
    ]
    assert values(top.drop("rank")) == sort_rows(expected)
    assert "Partial" in get_physical_plan(top).partition("Exchange")[2]


def test_range_buckets_follow_sort_order(spark):
    buckets = [
        row[-1]
        for row in values(
            ranking.with_range_buckets(create_df(spark, SCHEMA, ROWS), ["id"], "range")
        )
    ]
    assert buckets == sorted(buckets)

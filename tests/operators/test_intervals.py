"""Test interval operators, checking overlaps against a brute-force pairwise comparison."""

import random
from itertools import combinations

from martsmith.operators import intervals
from tests.rows import create_df, sort_rows, values

SCHEMA = "id bigint, key string, start bigint, end bigint"


def test_splits_intervals_at_period_boundaries(spark):
    df = create_df(spark, SCHEMA, [(1, "a", -5, 20), (2, "a", 7, 7), (3, "a", None, 9)])
    segments = values(intervals.split_into_periods(df, 10), "id", "period", "covered")
    assert segments == [(1, -1, 5), (1, 0, 10), (1, 1, 10)]


def test_finds_each_overlapping_pair_once_in_skewed_data(spark, monkeypatch):
    monkeypatch.setattr(intervals, "_ROWS_PER_TILE", 4)
    rng = random.Random(0)
    starts = [
        rng.choice([10, rng.randrange(-60, 60), rng.randrange(-60, 60)])
        for _ in range(150)
    ]
    rows = [
        (n, rng.choice("ab"), start, start + rng.choice([0, 1, 5, 35]))
        for n, start in enumerate(starts)
    ]
    candidates = [
        (a[0], b[0], a[1], max(a[2], b[2]), min(a[3], b[3]))
        for a, b in combinations(rows, 2)
        if a[1] == b[1]
    ]
    pairs = intervals.find_overlapping_pairs(
        create_df(spark, SCHEMA, rows), ["key"], typical_length=10
    )
    assert values(pairs) == sort_rows(pair for pair in candidates if pair[3] < pair[4])

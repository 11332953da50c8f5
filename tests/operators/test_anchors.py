"""Test anchor move detection against a sequential reference implementation."""

import random
from datetime import timedelta
from decimal import Decimal

import pytest

from martsmith.operators import anchors as anchors_module
from martsmith.operators.anchors import detect_anchor_moves
from tests.rows import create_df, sort_rows, utc, values

THRESHOLD = Decimal("0.05")
TICK_SCHEMA = "series string, time timestamp, value decimal(20,8)"
START = utc("2025-07-01")


def generate_random_walk(
    name: str,
    length: int,
    steps: list[int],
    interval: timedelta = timedelta(minutes=11),
) -> list[tuple]:
    rng, value, ticks = random.Random(name), 100, []
    for i in range(1, length + 1):
        value = max(1, value + rng.choice(steps))
        ticks.append((name, START + interval * i, Decimal(value)))
    return ticks


def compute_expected_moves(ticks: list[tuple], anchor: tuple | None) -> list[tuple]:
    moves = [(*(anchor or (*ticks[0], 0)), None, None)]
    for name, time, value in ticks:
        _, anchor_time, anchor_value, move_no, *_ = moves[-1]
        if abs(value - anchor_value) >= anchor_value * THRESHOLD:
            moves.append((name, time, value, move_no + 1, anchor_time, anchor_value))
    return moves


@pytest.mark.parametrize(
    ("block_rows", "is_large"), [(3, False), (40, False), (40, True), (10_000, False)]
)
def test_moves_are_independent_of_block_size(request, spark, block_rows, is_large):
    if is_large:
        request.getfixturevalue("without_broadcast")
    series = {
        "burst": generate_random_walk(
            "burst", 300, [-2, 0, 2], timedelta(microseconds=1)
        ),
        "lively": generate_random_walk("lively", 500, [-5, -2, 0, 2, 5]),
        "calm": generate_random_walk("calm", 500, [-1, 0, 0, 0, 1]),
        "rising": generate_random_walk("rising", 200, [1]),
        "flat": generate_random_walk("flat", 100, [0]),
        "short": generate_random_walk("short", 2, [5]),
    }
    anchors = {
        name: (name, START, Decimal(100), 7) for name in ("calm", "flat", "short")
    }
    moves = detect_anchor_moves(
        create_df(
            spark,
            TICK_SCHEMA,
            [tick for ticks in series.values() for tick in reversed(ticks)],
        ),
        create_df(spark, f"{TICK_SCHEMA}, move_no int", anchors.values()),
        THRESHOLD,
        block_rows,
    )
    expected = [
        move
        for name, ticks in series.items()
        for move in compute_expected_moves(ticks, anchors.get(name))
    ]
    assert values(
        moves, "series", "time", "value", "move_no", "from_time", "from_value"
    ) == sort_rows(expected)


def test_rejects_tick_earlier_than_anchor(spark):
    anchors = create_df(
        spark, f"{TICK_SCHEMA}, move_no int", [("a", START, Decimal(100), 3)]
    )
    with pytest.raises(ValueError, match="not later than their anchor"):
        detect_anchor_moves(
            create_df(
                spark, TICK_SCHEMA, [("a", START - timedelta(days=1), Decimal(1))]
            ),
            anchors,
            THRESHOLD,
        )


def test_long_monotonic_trend_is_processed_in_bounded_segments(spark, monkeypatch):
    # The price rises for the first 40% of the ticks, stays flat for the next 40%, then falls.
    prices = [min(1000 + i, 13_000, 37_000 - i) for i in range(30_000)]
    ticks = [
        ("hill", START + timedelta(minutes=i), Decimal(price))
        for i, price in enumerate(prices)
    ]
    segment_sizes = []
    original_walk = anchors_module._walk

    def walk_spy(df, group_cols, *args):
        segment_sizes.extend(
            values(df.groupBy(*group_cols).count().agg({"count": "max"}))[0]
        )
        return original_walk(df, group_cols, *args)

    monkeypatch.setattr(anchors_module, "_walk", walk_spy)
    empty_anchors = create_df(spark, f"{TICK_SCHEMA}, move_no int", [])
    moves = detect_anchor_moves(
        create_df(spark, TICK_SCHEMA, ticks),
        empty_anchors,
        THRESHOLD,
        block_rows=1200,
        leg_rows=4000,
    )
    assert values(
        moves, "series", "time", "value", "move_no", "from_time", "from_value"
    ) == compute_expected_moves(ticks, None)
    assert max(segment_sizes) < 5300


def test_anchor_state_persists_across_arrow_batches(spark, settings):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    series = [generate_random_walk(name, 60, [-5, -2, 0, 2, 5]) for name in "abcde"]
    ticks = create_df(
        spark, TICK_SCHEMA, [tick for series_ticks in series for tick in series_ticks]
    )
    moves = detect_anchor_moves(
        ticks, create_df(spark, f"{TICK_SCHEMA}, move_no int", []), THRESHOLD
    )
    expected = [
        move
        for series_ticks in series
        for move in compute_expected_moves(series_ticks, None)
    ]
    assert (
        values(moves, "series", "time", "value", "move_no", "from_time", "from_value")
        == expected
    )

"""Test block-wise window operators against sequential reference implementations."""

import random
from datetime import timedelta
from decimal import Decimal
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif, timestamp_micros, when

from martsmith.functions.times import DAY, HOUR
from martsmith.operators import series
from martsmith.operators.smoothing import with_ewma
from tests.rows import create_df, sort_rows, utc, values


def generate_random_series(length: int) -> list[tuple]:
    """Generate (time, value) pairs with gaps from a microsecond to years, to cover dense, sparse and missing blocks."""
    rng = random.Random(length)
    steps = [
        timedelta(microseconds=1),
        timedelta(minutes=7),
        HOUR,
        6 * HOUR,
        DAY,
        3 * DAY,
        900 * DAY,
    ]
    timestamps = accumulate(
        rng.choices(steps, [2, 9, 9, 9, 5, 2, 0.3], k=length - 1),
        initial=utc("1969-12-01"),
    )
    return [
        (timestamp, Decimal(rng.choice([0, 1, 1, 1, 1, 5, 10**9])))
        for timestamp in timestamps
    ]


SERIES = {
    f"of {length}": generate_random_series(length) for length in (1, 2, 5, 40, 400)
}
SERIES["in bursts"] = [
    (utc("2025-07-05") + timedelta(days=i // 100, microseconds=i % 100), value)
    for i, (_, value) in enumerate(generate_random_series(300))
]


@pytest.fixture(params=["small", "too large for one task"])
def ticks(request, spark):
    if request.param != "small":
        request.getfixturevalue("without_broadcast")
    rows = [
        (key, *tick) for key, series_ticks in SERIES.items() for tick in series_ticks
    ]
    random.Random(0).shuffle(rows)
    return create_df(spark, "key string, time timestamp, value decimal(20,8)", rows)


@pytest.fixture
def block(ticks):
    return series.day_blocks(ticks, ["key"], "time")


def test_only_skewed_days_are_split_into_balanced_blocks(spark, without_broadcast):
    key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 500)
    df = spark.range(30_000).select(
        key.alias("key"), timestamp_micros(col("id") * col("id")).alias("time")
    )
    block_sizes = values(
        df.groupBy("key", series.day_blocks(df, ["key"], "time")).count(),
        "key",
        "count",
    )
    assert max(size for _, size in block_sizes) < 30_000 / 64
    assert [key for key, _ in block_sizes if key >= 0] == list(range(500))


def test_running_aggregates_accumulate_across_blocks(ticks, block):
    aggregates = {"value": (F.sum, col("value")), "high": (F.max, col("value"))}
    expected = [
        (
            key,
            time,
            sum(value for _, value in series_ticks[:count]),
            max(value for _, value in series_ticks[:count]),
        )
        for key, series_ticks in SERIES.items()
        for count, (time, _) in enumerate(series_ticks, start=1)
    ]
    assert values(
        series.with_running_aggregates(ticks, ["key"], ["time"], block, aggregates)
    ) == sort_rows(expected)


def test_lag_and_lead_cross_block_boundaries(ticks, block):
    offsets = {"two_before": -2, "one_before": -1, "two_after": 2}
    expected = [
        (
            key,
            *tick,
            *(
                (
                    series_ticks[i + offset][1]
                    if 0 <= i + offset < len(series_ticks)
                    else None
                )
                for offset in offsets.values()
            ),
        )
        for key, series_ticks in SERIES.items()
        for i, tick in enumerate(series_ticks)
    ]
    assert values(
        series.with_lag_lead(ticks, ["key"], "time", block, "value", offsets)
    ) == sort_rows(expected)


def test_scd2_versions_span_blocks_and_use_null_safe_equality(ticks, block):
    expected = []
    for key, series_ticks in SERIES.items():
        runs = [
            (value, list(run))
            for value, run in groupby(
                series_ticks, lambda tick: None if tick[1] == 1 else tick[1]
            )
        ]
        starts = [run[0][0] for _, run in runs] + [None]
        expected += [
            (key, n + 1, value, starts[n], starts[n + 1], len(run))
            for n, (value, run) in enumerate(runs)
        ]
    with_nulls = ticks.withColumn("value", nullif("value", lit(1)))
    assert values(
        series.build_scd2_history(with_nulls, ["key"], "time", block, ["value"])
    ) == sort_rows(expected)


def test_trailing_stats_window_bounds_are_inclusive(ticks):
    expected = []
    for key, series_ticks in SERIES.items():
        for time, value in series_ticks:
            window = [
                tick_value
                for tick_time, tick_value in series_ticks
                if time - DAY <= tick_time <= time
            ]
            expected.append(
                (key, time, value, len(window), sum(window), min(window), max(window))
            )
    assert values(
        series.with_trailing_stats(ticks, ["key"], "time", "value", DAY)
    ) == sort_rows(expected)


@pytest.mark.parametrize("half_life", [timedelta(seconds=10), 6 * HOUR, 200 * DAY])
def test_ewma_matches_recursive_formula(ticks, half_life):
    expected = []
    for key in sorted(SERIES):
        previous_time, average = SERIES[key][0]
        for time, value in SERIES[key]:
            weight = Decimal("0.5") ** Decimal((time - previous_time) / half_life)
            previous_time = time
            average = weight * average + (1 - weight) * value
            expected.append(float(average))
    smoothed = values(with_ewma(ticks, ["key"], "time", "value", half_life))
    assert [row[-1] for row in smoothed] == pytest.approx(expected, rel=1e-9, abs=1e-12)

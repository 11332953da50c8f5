"""Tests for time arithmetic with a non-UTC session time zone."""

from datetime import date
from functools import partial

from martsmith.functions import times
from tests.odd_rows import DST_GAP_TIME
from tests.rows import evaluate_expression, utc, parse_naive_datetime


def test_timestamps_are_truncated_in_utc_including_before_epoch(spark):
    timestamps = [(utc("2025-07-05 00:10:59.999999"),), (utc("1969-12-31 23:59:59.5"),)]
    hours = evaluate_expression(
        spark,
        partial(times.floor_instant, period=times.HOUR),
        "at timestamp",
        timestamps,
    )
    assert hours == [utc("2025-07-05"), utc("1969-12-31 23:00")]
    assert evaluate_expression(spark, times.utc_date, "at timestamp", timestamps) == [
        date(2025, 7, 5),
        date(1969, 12, 31),
    ]


def test_one_day_offset_is_24_hours_across_dst_transition(spark):
    actual = evaluate_expression(
        spark,
        partial(times.shifted, span=times.DAY),
        "at timestamp",
        [(utc("2025-03-08 12:00"),)],
    )
    assert actual == [utc("2025-03-09 12:00")]


def test_timestamp_ntz_truncation_ignores_dst_gap(spark):
    dst_gap_rows = [(DST_GAP_TIME,)]
    assert evaluate_expression(
        spark, times.hour_of, "at timestamp_ntz", dst_gap_rows
    ) == [parse_naive_datetime("2025-03-09 02:00")]
    assert evaluate_expression(
        spark, times.week_of, "at timestamp_ntz", dst_gap_rows
    ) == [date(2025, 3, 3)]
    assert evaluate_expression(
        spark, times.month_of, "at timestamp_ntz", dst_gap_rows
    ) == [date(2025, 3, 1)]


def test_seconds_of_day_requires_strict_time_format(spark):
    invalid = [
        "24:00",
        "9:00",
        "09:60",
        "09:00:60",
        "09:00 ",
        "09:00\n",
        "09:00:00.5",
        "",
        None,
    ]
    seconds = evaluate_expression(
        spark, times.seconds_of_day, "text string", zip(["00:00", "23:59:59", *invalid])
    )
    assert seconds == [0, 86399, *[None] * len(invalid)]


def test_shift_past_midnight_is_negative_only_when_overnight_is_disabled(spark):
    shifts = [
        ("10:00", "14:30"),
        ("22:00", "06:00"),
        ("09:00", "09:00"),
        ("09:00", "x"),
    ]
    schema = "a string, b string"
    assert evaluate_expression(spark, times.shift_seconds, schema, shifts) == [
        16200,
        8 * 3600,
        0,
        None,
    ]
    assert (
        evaluate_expression(
            spark, partial(times.shift_seconds, overnight=False), schema, shifts
        )[1]
        == -16 * 3600
    )

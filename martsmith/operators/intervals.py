"""Operators on half-open intervals ``[start, end)`` measured in whole seconds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from martsmith.functions.times import floor_div
from martsmith.operators.joins import join_dimension
from martsmith.operators.skew import get_shuffle_partitions
from martsmith.session import materialize

_ROWS_PER_TILE = 500


def split_into_periods(intervals: DataFrame, length: int) -> DataFrame:
    """Explode each interval into one row per ``period`` index it overlaps, with the seconds ``covered``."""
    start = col("start")
    end = col("end")
    period = col("period")
    return (
        intervals.filter(start < end)
        .withColumn(
            "period",
            explode(sequence(floor_div(start, length), floor_div(end - 1, length))),
        )
        .withColumn(
            "covered",
            least(end, (period + 1) * length) - greatest(start, period * length),
        )
    )


def find_overlapping_pairs(
    intervals: DataFrame, key: Sequence[str], typical_length: int
) -> DataFrame:
    """Return overlapping interval pairs per key: ``id_a`` < ``id_b`` and the overlap's ``start`` and ``end``.

    Two intervals overlap if one contains the start of the other. Each interval looks up the distinct
    start times it contains and uses them as join keys, so non-overlapping pairs are never generated.
    A start time shared by many intervals is salted into tiles to spread it across tasks.
    """
    start = col("start")
    end = col("end")
    instant = col("instant")
    num_tiles = col("tiles")
    start_counts = (
        intervals.filter(start < end)
        .groupBy(*key, start.alias("instant"))
        .agg(count("*").alias("starting"))
        .withColumn("period", floor_div(instant, typical_length))
    )
    covered_starts = materialize(
        join_dimension(
            split_into_periods(intervals, typical_length),
            start_counts,
            [*key, "period"],
            "inner",
        )
        .filter((start <= instant) & (instant < end))
        .select(
            *key, "id", "end", "instant", "starting", (start == instant).alias("is_own")
        ),
        "covered-starts",
    ).withColumn("tiles", ceil(col("starting") / _ROWS_PER_TILE))
    earlier = covered_starts.filter(~col("is_own") | (col("starting") > 1)).select(
        *key,
        "instant",
        "id",
        "end",
        "is_own",
        explode(sequence(lit(0), num_tiles - 1)).alias("tile"),
    )
    tile = pmod(xxhash64("id"), num_tiles).alias("tile")
    later = covered_starts.filter("is_own").select(
        *key, "instant", col("id").alias("later_id"), end.alias("later_end"), tile
    )
    join_keys = [*key, "instant", "tile"]
    # Pairs can far outnumber intervals, so pin the partition count to stop AQE coalescing by input size.
    num_partitions = get_shuffle_partitions(intervals)
    return (
        earlier.repartition(num_partitions, *join_keys)
        .join(later.repartition(num_partitions, *join_keys), join_keys)
        .filter(~col("is_own") | (col("id") < col("later_id")))
        .select(
            least("id", "later_id").alias("id_a"),
            greatest("id", "later_id").alias("id_b"),
            *key,
            instant.alias("start"),
            least("end", "later_end").alias("end"),
        )
    )

"""Time-based exponentially weighted moving average (EWMA) over series too large for one task.

The average is ``w * previous + (1 - w) * value``, where ``w`` halves with every half-life since the
previous row. The recurrence unrolls into a sum of independently decaying terms, so it can be computed with
running sums: each term is scaled to the start of its time block, and block totals are carried forward.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    expm1,
    greatest,
    lag,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
    unix_micros,
    when,
)

from martsmith.functions.times import to_micros, period_index
from martsmith.operators.series import with_running_aggregates, with_lag_lead
from martsmith.operators.skew import split_hot_groups

# 0.5 to this power underflows a double, so older values have a weight of exactly zero.
_HALF_LIVES_TO_ZERO = 1100
_HALF_LIVES_PER_BLOCK = 4


def with_ewma(
    df: DataFrame,
    key: Sequence[str],
    time_col: str,
    value_col: str,
    half_life: timedelta,
) -> DataFrame:
    """Return each row's key, time and value with the EWMA up to that row as ``smoothed``."""
    blocked_df = df.select(
        *key,
        time_col,
        value_col,
        unix_micros(time_col).alias("_micros"),
        col(value_col).cast("double").alias("_number"),
        period_index(col(time_col), half_life * _HALF_LIVES_PER_BLOCK).alias("_period"),
    )
    partial_aggs = _accumulate_within_blocks(blocked_df, key, half_life)
    ewma = (col("_carried") + col("_terms")) * F.pow(
        0.5, _half_lives_since_block_start(col("_micros"), half_life)
    )
    # Clamp to the running min and max so floating-point error cannot push the average outside that range.
    clamped = least(
        greatest(ewma, least("_low", "_earlier_low")),
        greatest("_high", "_earlier_high"),
    )
    joined = partial_aggs.join(
        _accumulate_across_blocks(partial_aggs, key, half_life), [*key, "_period"]
    )
    return joined.select(*key, time_col, value_col, clamped.alias("smoothed"))


def _half_lives_since_block_start(micros: Column, half_life: timedelta) -> Column:
    """Return the number of half-lives between the start of the block and a timestamp in microseconds."""
    return pmod(micros, lit(to_micros(half_life) * _HALF_LIVES_PER_BLOCK)) / to_micros(
        half_life
    )


def _weighted_term(
    value: Column, micros: Column, prev_micros: Column, half_life: timedelta
) -> Column:
    """Return a row's EWMA contribution, scaled to its block's start. The weight is 1 if ``prev_micros`` is null."""
    weight = -expm1((prev_micros - micros) / to_micros(half_life) * math.log(2))
    return (
        value
        * coalesce(weight, lit(1.0))
        * F.pow(2.0, _half_lives_since_block_start(micros, half_life))
    )


def _accumulate_within_blocks(
    blocked_df: DataFrame, key: Sequence[str], half_life: timedelta
) -> DataFrame:
    """Add each block's running min and max, and a running sum ``_terms`` that excludes the block's first term."""
    group = [*key, "_period"]
    value = col("_number")
    micros = col("_micros")
    prev_micros = col("_previous")
    split_id = split_hot_groups(blocked_df, group, micros)
    term = when(prev_micros.isNull(), 0.0).otherwise(
        _weighted_term(value, micros, prev_micros, half_life)
    )
    lagged = with_lag_lead(
        blocked_df, group, "_micros", split_id, "_micros", {"_previous": -1}
    )
    aggregates = {
        "_terms": (F.sum, term),
        "_low": (F.min, value),
        "_high": (F.max, value),
    }
    return with_running_aggregates(lagged, group, ["_micros"], split_id, aggregates)


def _accumulate_across_blocks(
    partial_aggs: DataFrame, key: Sequence[str], half_life: timedelta
) -> DataFrame:
    """Return the min and max before each block, and its first term plus all decayed earlier terms as ``_carried``."""
    series_window = Window.partitionBy(*key).orderBy("_period")
    preceding_window = series_window.rowsBetween(Window.unboundedPreceding, -1)
    lookback_window = series_window.rangeBetween(
        -_HALF_LIVES_TO_ZERO // _HALF_LIVES_PER_BLOCK, -1
    )
    block_totals = collect_list(
        struct("_period", (col("_opening") + col("_total")).alias("total"))
    )

    def add_decayed_total(acc: Column, block: Column) -> Column:
        return acc + block["total"] * F.pow(
            0.5, (col("_period") - block["_period"]) * _HALF_LIVES_PER_BLOCK
        )

    return (
        partial_aggs.groupBy(*key, "_period")
        .agg(
            min_by("_number", "_micros").alias("_first"),
            F.min("_micros").alias("_start"),
            F.max("_micros").alias("_end"),
            max_by("_terms", "_micros").alias("_total"),
            F.min("_number").alias("_low"),
            F.max("_number").alias("_high"),
        )
        .withColumn(
            "_opening",
            _weighted_term(
                col("_first"), col("_start"), lag("_end").over(series_window), half_life
            ),
        )
        .select(
            *key,
            "_period",
            aggregate(
                block_totals.over(lookback_window), col("_opening"), add_decayed_total
            ).alias("_carried"),
            F.min("_low").over(preceding_window).alias("_earlier_low"),
            F.max("_high").over(preceding_window).alias("_earlier_high"),
        )
    )

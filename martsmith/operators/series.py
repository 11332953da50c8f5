"""Window calculations over series too large for one task.

A window partitioned only by key sends all rows of a hot key to one task. These operators split each
series into blocks, such as days, process the blocks in parallel, and exchange only a few rows per
block across the series. ``block`` is a column that is non-decreasing in series order,
or None if every series fits in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
    unix_micros,
    when,
)

from martsmith.functions.times import DAY, to_micros, period_index
from martsmith.operators.skew import split_hot_groups
from martsmith.session import materialize


def _through_current_row(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _before_current_row(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def day_blocks(df: DataFrame, key: Sequence[str], time_col: str) -> Column:
    """Return a block column that splits a time series by UTC day, subdividing days with too many rows."""
    day = period_index(col(time_col), DAY)
    split_id = split_hot_groups(df, [*key, day], unix_micros(time_col))
    return day if split_id is None else struct(day.alias("day"), split_id.alias("part"))


def with_running_aggregates(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
    block: Column | None,
    aggregates: Mapping[str, tuple[Callable[..., Column], Column]],
) -> DataFrame:
    """Set each column named in ``aggregates`` to a running ``F.sum``, ``F.min`` or ``F.max`` over the series."""
    if block is None:
        running_window = _through_current_row(
            Window.partitionBy(*key).orderBy(*order_by)
        )
        return df.withColumns(
            {
                name: agg_fn(value).over(running_window)
                for name, (agg_fn, value) in aggregates.items()
            }
        )

    agg_exprs = {name: agg_fn(name) for name, (agg_fn, _) in aggregates.items()}
    value_exprs = {name: value for name, (_, value) in aggregates.items()}
    blocked_df = df.withColumns({"_block": block, "_is_seed": lit(False)} | value_exprs)
    block_aggs = blocked_df.groupBy(*key, "_block").agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    # Prepend a seed row to each block that holds the aggregates of all preceding blocks.
    preceding_window = _before_current_row(Window.partitionBy(*key).orderBy("_block"))
    seeds = block_aggs.withColumns(
        {name: expr.over(preceding_window) for name, expr in agg_exprs.items()}
    )
    block_window = _through_current_row(
        Window.partitionBy(*key, "_block").orderBy(desc("_is_seed"), *order_by)
    )
    return (
        blocked_df.unionByName(
            seeds.withColumn("_is_seed", lit(True)), allowMissingColumns=True
        )
        .withColumns(
            {
                name: expr.over(block_window).cast(block_aggs.schema[name].dataType)
                for name, expr in agg_exprs.items()
            }
        )
        .filter(~col("_is_seed"))
        .drop("_block", "_is_seed")
    )


def with_lag_lead(
    df: DataFrame,
    key: Sequence[str],
    time_col: str,
    block: Column | None,
    value_col: str,
    offsets: Mapping[str, int],
) -> DataFrame:
    """Add a lead (positive offset) or lag (negative offset) of ``value_col`` for each name in ``offsets``.

    Only rows near a block boundary depend on other blocks, so only those go through the series-wide window.
    """
    max_offset = max(abs(offset) for offset in offsets.values())
    block_window = Window.partitionBy(*key, "_block").orderBy(time_col)
    series_window = Window.partitionBy(*key).orderBy(time_col)

    def build_offset_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            name: lead(value_col, offset).over(window)
            for name, offset in offsets.items()
        }

    def is_near_boundary(distance: int) -> Column:
        return (
            lag(time_col, distance).over(block_window).isNull()
            | lead(time_col, distance).over(block_window).isNull()
        )

    if block is None:
        return df.withColumns(build_offset_columns(series_window))
    flagged = df.withColumn("_block", block).withColumns(
        {
            "_is_open": is_near_boundary(max_offset),
            "_is_needed": is_near_boundary(2 * max_offset),
        }
        | build_offset_columns(block_window)
    )
    boundary_rows = (
        flagged.filter("_is_needed")
        .withColumns(build_offset_columns(series_window))
        .filter("_is_open")
    )
    return (
        flagged.filter(~col("_is_open"))
        .unionByName(boundary_rows)
        .drop("_block", "_is_open", "_is_needed")
    )


def build_scd2_history(
    df: DataFrame,
    key: Sequence[str],
    time_col: str,
    block: Column,
    attributes: Sequence[str],
) -> DataFrame:
    """Collapse consecutive rows with equal ``attributes`` (null-safe) into SCD Type 2 versions.

    Returns the key, ``version_no`` starting at 1, the attributes, ``valid_from``, ``valid_to`` (the start of
    the next version, or null) and ``row_count``.
    """
    states = df.select(
        *key, time_col, block.alias("_block"), struct(*attributes).alias("_state")
    )
    runs = materialize(_find_runs_within_blocks(states, key, time_col), "runs")
    return (
        runs.join(_link_adjacent_blocks(runs, key, time_col), [*key, "_block"])
        .groupBy(
            *key,
            (col("_first_version") + col("_run")).cast("int").alias("version_no"),
            "_state",
        )
        .agg(
            F.min(time_col).alias("valid_from"),
            max_by(coalesce("_next_run", "_next_block"), time_col).alias("valid_to"),
            F.sum("row_count").alias("row_count"),
        )
        .select(*key, "version_no", "_state.*", "valid_from", "valid_to", "row_count")
    )


def _find_runs_within_blocks(
    states: DataFrame, key: Sequence[str], time_col: str
) -> DataFrame:
    """Return each block's runs of equal ``_state``, numbered from 0, with their start and the ``_next_run`` start."""
    block_window = Window.partitionBy(*key, "_block").orderBy(time_col)
    return (
        states.withColumn("_changes", col("_state") != lag("_state").over(block_window))
        .withColumn(
            "_run", count_if("_changes").over(_through_current_row(block_window))
        )
        .groupBy(*key, "_block", "_run", "_state")
        .agg(F.min(time_col).alias(time_col), count("*").alias("row_count"))
        .withColumn("_next_run", lead(time_col).over(block_window))
    )


def _link_adjacent_blocks(
    runs: DataFrame, key: Sequence[str], time_col: str
) -> DataFrame:
    """Return the version number of each block's first run and the start time of the ``_next_block``."""
    series_window = Window.partitionBy(*key).orderBy("_block")
    continues_previous_run = col("_first").eqNullSafe(lag("_last").over(series_window))
    return (
        runs.groupBy(*key, "_block")
        .agg(
            min_by("_state", "_run").alias("_first"),
            max_by("_state", "_run").alias("_last"),
            F.max("_run").alias("_changes"),
            F.min(time_col).alias("_start"),
        )
        .withColumn(
            "_started", col("_changes") + when(continues_previous_run, 0).otherwise(1)
        )
        .select(
            *key,
            "_block",
            (
                F.sum("_started").over(_through_current_row(series_window))
                - col("_changes")
            ).alias("_first_version"),
            lead("_start").over(series_window).alias("_next_block"),
        )
    )


def with_trailing_stats(
    df: DataFrame, key: Sequence[str], time_col: str, value_col: str, span: timedelta
) -> DataFrame:
    """Return each row's key, time and value with the count, sum, min and max over the trailing ``span``.

    Both bounds are inclusive, and each series must have one row per timestamp. Spark would recompute a
    sliding frame for every row. With blocks of length ``span``, each frame is instead a prefix (head) of
    the row's block plus a suffix (tail) of the previous block, and both are running aggregates.
    """
    replicated = df.select(
        *key, time_col, value_col, explode(array(lit(0), lit(1))).alias("_ahead")
    )
    blocked_df = replicated.withColumns(
        {
            "_span": period_index(col(time_col), span) + col("_ahead"),
            "_offset": pmod(unix_micros(time_col), lit(to_micros(span))),
        }
    )

    def build_aggregates(
        side: str, shift: int
    ) -> dict[str, tuple[Callable[..., Column], Column]]:
        masked_value = when(col("_ahead") == shift, col(value_col))
        return {
            f"{side}_count": (F.sum, masked_value.isNotNull().cast("int")),
            f"{side}_sum": (F.sum, masked_value),
            f"{side}_min": (F.min, masked_value),
            f"{side}_max": (F.max, masked_value),
        }

    group = [*key, "_span"]
    split_id = split_hot_groups(blocked_df, group, col("_offset"))
    head_stats = with_running_aggregates(
        blocked_df, group, ["_offset"], split_id, build_aggregates("head", shift=0)
    )
    reverse_order = [desc("_offset"), desc("_ahead")]
    stats = with_running_aggregates(
        head_stats,
        group,
        reverse_order,
        None if split_id is None else -split_id,
        build_aggregates("tail", shift=1),
    )
    return stats.filter(col("_ahead") == 0).select(
        *key,
        time_col,
        value_col,
        (col("head_count") + col("tail_count")).alias("trailing_count"),
        coalesce(col("head_sum") + col("tail_sum"), "head_sum", "tail_sum").alias(
            "trailing_sum"
        ),
        least("head_min", "tail_min").alias("trailing_min"),
        greatest("head_max", "tail_max").alias("trailing_max"),
    )

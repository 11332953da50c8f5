"""Detect moves: rows where a series has changed by a given fraction since the previous move, its anchor.

Each anchor depends on the previous one, which window functions cannot express. Instead, each task finds
the next move for all of its sorted rows at once and follows these links by pointer jumping, with no per-row
Python loop. A series too long for one task is split into blocks. Each block precomputes a transition from
every candidate first move to the resulting last move, and a scan over these transitions gives each block
its initial anchor. There are usually few transitions. When there are many, as in a steadily rising series,
the scan runs in bounded-size chunks and skips blocks whose values all lie within the anchor's threshold band.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    first,
    greatest,
    lag,
    last,
    lit,
    max_by,
    row_number,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from martsmith.functions.times import HOUR, floor_div, period_index
from martsmith.operators.joins import join_dimension
from martsmith.operators.skew import split_hot_groups
from martsmith.operators.upsert import get_latest_per_key
from martsmith.session import materialize, materialize_result, register_module_by_value

ROWS_PER_TASK = 100_000

register_module_by_value(__name__)


def detect_anchor_moves(
    ticks: DataFrame,
    anchors: DataFrame,
    share: Decimal,
    block_rows: int = ROWS_PER_TASK,
    leg_rows: int = ROWS_PER_TASK,
) -> DataFrame:
    """Detect moves in each ``series``, starting from its existing anchor or, if it has none, its first tick.

    Ticks have a ``series``, a ``time`` and a positive decimal ``value``; anchors also have a ``move_no``.
    The result contains every anchor, numbered from the existing ``move_no`` or from 0, with the
    previous anchor in ``from_time`` and ``from_value`` (null for the first anchor of a series).
    Raises ``ValueError`` if a tick is at or before its anchor's time, since it would rewrite history.
    """
    rows = ticks.unionByName(anchors, allowMissingColumns=True)
    is_tick = col("move_no").isNull()
    time = col("time")
    series_flags = rows.groupBy("series").agg(
        (count("*") > block_rows).alias("is_long"),
        (F.min(when(is_tick, time)) <= F.max(when(~is_tick, time))).alias("is_late"),
    )
    num_long, num_late = series_flags.agg(
        count_if("is_long"), count_if("is_late")
    ).first()
    if num_late:
        raise ValueError(
            f"{num_late} series have ticks that are not later than their anchor"
        )
    if num_long:
        long_series = materialize(
            series_flags.filter("is_long").select("series"), "long-series"
        )
        rows = _split_into_seeded_blocks(rows, long_series, share, block_rows, leg_rows)
    else:
        rows = rows.withColumn("block", lit(0).cast("long"))

    block_window = Window.partitionBy("series", "block").orderBy("time")
    moves = _walk(rows, ["series", "block"], "time", "value", share).withColumns(
        {
            "move_no": zeroifnull(first("move_no").over(block_window))
            + row_number().over(block_window)
            - 1,
            "from_time": lag("time").over(block_window),
            "from_value": lag("value").over(block_window),
        }
    )
    return moves.filter((col("block") == 0) | col("from_time").isNotNull()).drop(
        "block"
    )


def _split_into_seeded_blocks(
    rows: DataFrame,
    long_series: DataFrame,
    share: Decimal,
    block_rows: int,
    leg_rows: int,
) -> DataFrame:
    """Assign each row a ``block``, and add the preceding anchor as a seed row to every block after the first.

    Blocks consist of whole time buckets, each an hour or a subdivision of a skewed hour.
    """
    bucket_keys = ["series", "hour", "part"]
    rows = rows.withColumn("hour", period_index(col("time"), HOUR))
    part = split_hot_groups(rows, ["series", "hour"], unix_micros("time"))
    rows = rows.withColumn("part", lit(0) if part is None else part)
    row_offset = F.sum("count").over(
        Window.partitionBy("series").orderBy("hour", "part")
    ) - col("count")
    buckets = (
        join_dimension(rows, long_series, "series", "left_semi")
        .groupBy(*bucket_keys)
        .count()
    )
    buckets = materialize(
        buckets.select(*bucket_keys, floor_div(row_offset, block_rows).alias("block")),
        "blocks",
    )
    blocked_df = join_dimension(rows, buckets, bucket_keys).drop("hour", "part")
    blocks = buckets.select("series", "block").distinct()
    seeds = _compute_block_seeds(
        blocked_df.filter(col("block").isNotNull()), blocks, share, leg_rows
    )
    return blocked_df.fillna({"block": 0}).unionByName(seeds)


def _compute_block_seeds(
    blocked_df: DataFrame, blocks: DataFrame, share: Decimal, leg_rows: int
) -> DataFrame:
    """Compute the initial anchor of every block except the first in each series."""
    value_type = blocked_df.schema["value"].dataType.simpleString()
    transitions = blocked_df.groupBy("series", "block").applyInArrow(
        lambda block: _compute_block_transitions(block, share),
        f"{blocked_df.schema.toNullable().toDDL()}, last_time timestamp, last_value {value_type}, moves int",
    )
    series_window = Window.partitionBy("series").orderBy("block")
    last_move_no = (
        zeroifnull(first("move_no").over(series_window))
        + F.sum("moves").over(series_window)
        - 1
    )
    last_move = struct(
        col("last_time").alias("time"),
        col("last_value").alias("value"),
        last_move_no.cast("int").alias("move_no"),
    )
    resolved_df = materialize_result(
        blocked_df.sparkSession,
        lambda: _resolve_block_transitions(transitions, share, leg_rows),
        "taken-shortcuts",
    )
    return (
        blocks.join(
            resolved_df.select("series", "block", last_move.alias("anchor")),
            ["series", "block"],
            "left",
        )
        .withColumn(
            "anchor",
            last("anchor", True).over(
                series_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .filter(col("block") > 0)
        .select("series", "block", "anchor.*")
    )


def _resolve_block_transitions(
    transitions: DataFrame, share: Decimal, leg_rows: int
) -> DataFrame:
    """Return the transitions that each series actually follows, at most one per block."""
    transitions = materialize(transitions, "shortcuts")
    bounds = F.min("value").cast("double").alias("low"), F.max("value").cast(
        "double"
    ).alias("high")
    pending_df = materialize(
        transitions.groupBy("series", "block").agg(count("*").alias("rows"), *bounds),
        "blocks-ahead",
    )
    series_window = Window.partitionBy("series").orderBy("block")
    anchor = col("last_value").cast("double")
    # This floating-point check is conservative: it may keep a block with no move, but never prunes one with a move.
    may_move = greatest(col("high") - anchor, anchor - col("low")) >= anchor * (
        float(share) - 1e-9
    )

    resolved_df = transitions.limit(0)
    while not pending_df.isEmpty():
        pending_df = pending_df.withColumn(
            "is_due", F.sum("rows").over(series_window) - col("rows") < leg_rows
        )
        chunk_df = join_dimension(
            transitions,
            pending_df.filter("is_due").select("series", "block"),
            ["series", "block"],
            "left_semi",
        )
        seeded_df = chunk_df.unionByName(
            get_latest_per_key(resolved_df, ["series"], ["block"])
        )
        selected_df = _walk(seeded_df, ["series"], "block", "last_value", share)
        resolved_df = materialize(
            resolved_df.unionByName(selected_df).distinct(), "taken-shortcuts"
        )
        anchors = resolved_df.groupBy("series").agg(
            max_by("last_value", "block").alias("last_value")
        )
        remaining_df = pending_df.filter(~col("is_due")).join(anchors, "series")
        reachable_df = remaining_df.withColumn(
            "in_reach", bool_or(may_move).over(series_window)
        ).filter("in_reach")
        pending_df = materialize(
            reachable_df.select("series", "block", "rows", "low", "high"),
            "blocks-ahead",
        )
    return resolved_df


def _walk(
    rows: DataFrame, group: list[str], step: str, anchor: str, share: Decimal
) -> DataFrame:
    """Scan each group in time order, keeping its first row and each later row whose value exits the current band.

    Each retained row recentres the band on its ``anchor`` column; other rows with the same ``step`` are skipped.
    """
    sorted_df = rows.repartition(*group).sortWithinPartitions(*group, "time")
    return sorted_df.mapInArrow(
        partial(_filter_moves, group=group, step=step, anchor=anchor, share=share),
        rows.schema,
    )


def _filter_moves(
    batches: Iterator[pa.RecordBatch],
    group: list[str],
    step: str,
    anchor: str,
    share: Decimal,
) -> Iterator[pa.RecordBatch]:
    latest_move = []
    for batch in batches:
        rows = pa.concat_batches([*latest_move, batch])
        group_ends = _find_run_ends(rows, group)
        exits = _find_band_exits(
            rows["value"],
            rows[anchor],
            _find_run_ends(rows, [*group, step]),
            group_ends,
            share,
        )
        # If a group has no further move, the pointer leads to the first row of the next group.
        pointers = np.append(exits, len(rows))
        is_move = np.arange(len(rows) + 1) == 0
        for _ in range(len(rows).bit_length()):
            is_move[pointers[is_move]] = True
            pointers = pointers[pointers]
        moves = rows.filter(is_move[:-1])
        yield moves[len(latest_move) :]
        latest_move = [moves[-1:]]


def _find_run_ends(rows: pa.RecordBatch, names: list[str]) -> np.ndarray:
    """For each row, return the exclusive end index of its run of equal values in the given columns."""
    change_masks = [
        pc.not_equal(rows[name][1:], rows[name][:-1]).to_numpy(zero_copy_only=False)
        for name in names
    ]
    ends = np.append(np.flatnonzero(np.any(change_masks, axis=0)) + 1, len(rows))
    return np.repeat(ends, np.diff(ends, prepend=0))


def _find_band_exits(
    values: pa.Array,
    anchors: pa.Array,
    starts: np.ndarray,
    ends: np.ndarray,
    share: Decimal,
) -> np.ndarray:
    """For each anchor, return the first index in ``[start, end)`` whose value exits its band, or ``end`` if none does."""
    wide_anchors = anchors.cast(
        pa.decimal256(anchors.type.precision, anchors.type.scale)
    )
    margins = pc.multiply(wide_anchors, pa.scalar(share))
    lower_bounds = pc.subtract(wide_anchors, margins)
    upper_bounds = pc.add(wide_anchors, margins)
    # Dense ranks preserve the exact ordering of the decimals.
    ranks = pc.rank(
        pa.concat_arrays([values.cast(lower_bounds.type), lower_bounds, upper_bounds]),
        tiebreaker="dense",
    )
    values, lower_bounds, upper_bounds = (
        ranks.to_numpy().astype(np.int32).reshape(3, -1)
    )

    sparse_table = [(1, values, values)]
    while 2 * sparse_table[-1][0] <= len(values):
        width, minima, maxima = sparse_table[-1]
        minima = np.minimum(minima[:-width], minima[width:])
        maxima = np.maximum(maxima[:-width], maxima[width:])
        sparse_table.append((2 * width, minima, maxima))
    indices = starts
    for width, minima, maxima in reversed(sparse_table):
        is_in_band = (minima.take(indices, mode="clip") > lower_bounds) & (
            maxima.take(indices, mode="clip") < upper_bounds
        )
        indices = indices + width * (is_in_band & (indices + width <= ends))
    return indices


def _compute_block_transitions(block: pa.Table, share: Decimal) -> pa.Table:
    """Return a block's candidate first moves, each with the resulting last move and move count (``moves``).

    Only a row that sets a new running maximum or minimum can be the first to exit a band.
    """
    # Spark passes timestamps in the session time zone but requires UTC in the result.
    utc_times = block["time"].cast(pa.timestamp("us", "UTC"))
    block = block.set_column(
        block.column_names.index("time"), "time", utc_times
    ).sort_by("time")
    values = block["value"].combine_chunks()
    indices = np.arange(len(block))
    exits = _find_band_exits(
        values, values, indices + 1, np.full(len(block), len(block)), share
    )
    last_indices = np.where(exits < len(block), exits, indices)
    remaining_moves = (last_indices != indices).astype(np.int32)
    for _ in range(len(block).bit_length()):
        remaining_moves = remaining_moves + remaining_moves[last_indices]
        last_indices = last_indices[last_indices]

    ranks = pc.rank(values, tiebreaker="dense").to_numpy().astype(np.int32)
    running_range = np.maximum.accumulate(ranks) - np.minimum.accumulate(ranks)
    candidate_indices = np.flatnonzero(np.diff(running_range, prepend=-1))
    return (
        block.take(candidate_indices)
        .append_column("last_time", block["time"].take(last_indices[candidate_indices]))
        .append_column("last_value", values.take(last_indices[candidate_indices]))
        .append_column("moves", pa.array(remaining_moves[candidate_indices] + 1))
    )

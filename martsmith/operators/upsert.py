"""Keyed upserts and deduplication to the latest row per key.

Both use aggregations rather than joins or windows, so map-side partial aggregation reduces
even a key with a million duplicates to one shuffled row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, min_by, struct


def get_latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the full row with the greatest ``order_by`` for each key."""
    value_cols = [name for name in df.columns if name not in key]
    latest = max_by(struct(*value_cols), struct(*order_by)).alias("_latest")
    return df.groupBy(*key).agg(latest).select(*key, "_latest.*").select(*df.columns)


def upsert(
    stored: DataFrame,
    updates: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str] = (),
    insert_only: Sequence[str] = (),
    least: Sequence[str] = (),
) -> DataFrame:
    """Return ``stored`` merged with ``updates``, inserting new keys and updating existing ones.

    For each key, the row with the greatest ``order_by`` supplies all values, including nulls. A late-arriving
    update therefore cannot overwrite a newer one, and batch order does not matter. On a tie, or without
    ``order_by``, the update takes precedence over the stored row.

    ``insert_only`` columns keep their originally inserted value, and ``least`` columns keep
    the minimum value ever seen.
    """
    columns = stored.columns
    combined = stored.withColumn("_is_update", lit(False)).unionByName(
        updates.select(*columns, lit(True).alias("_is_update"))
    )
    update_cols = [name for name in columns if name not in (*key, *insert_only, *least)]
    merged = combined.groupBy(*key).agg(
        max_by(struct(*update_cols), struct(*order_by, "_is_update")).alias("_winner"),
        *(
            min_by(name, struct("_is_update", *order_by)).alias(name)
            for name in insert_only
        ),
        *(F.min(name).alias(name) for name in least),
    )
    return merged.select(
        *(col(f"_winner.{name}") if name in update_cols else name for name in columns)
    )


def add_up(stored: DataFrame, added: DataFrame, key: Sequence[str]) -> DataFrame:
    """Sum the ``stored`` and ``added`` totals per key. A total stays null until it receives a non-null value."""
    sum_exprs = [F.sum(name).alias(name) for name in stored.columns if name not in key]
    return stored.unionByName(added).groupBy(*key).agg(*sum_exprs)

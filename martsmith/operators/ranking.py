"""Rankings, from the top few of a group to every row of a group too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, row_number, spark_partition_id

from martsmith.operators.joins import join_dimension
from martsmith.operators.series import with_running_aggregates
from martsmith.session import materialize


def top_n(
    df: DataFrame, order_by: Sequence[Column | str], n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows, ranked from 1. Each task emits only its local top ``n``."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn(rank_col, row_number().over(Window.orderBy(*order_by)))
    )


def top_n_per_group(
    df: DataFrame,
    group: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows of each group, ranked from 1.

    Spark also applies the row number limit before the shuffle, so a large group shuffles only ``n`` rows
    per task (for ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``).
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*group).orderBy(*order_by))
    )
    return ranked.filter(col(rank_col) <= n)


def with_range_buckets(
    df: DataFrame, order_by: Sequence[Column | str], bucket_col: str
) -> DataFrame:
    """Range-partition the rows into roughly equal buckets, numbered in ascending order in ``bucket_col``.

    The buckets serve as blocks for ``with_running_aggregates``. The result is materialized because Spark
    would sample different range bounds on each evaluation.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn(bucket_col, spark_partition_id()),
        "ranges",
    )


def with_descending_rank(
    df: DataFrame, group: Sequence[str], value_col: str, bucket: Column, rank_col: str
) -> DataFrame:
    """Add a rank: 1 plus the number of rows in the group with a greater ``value_col``, or null for a null value.

    Only distinct values are sorted, so ties collapse to one row. ``bucket`` splits those values into blocks
    and must be non-decreasing in the value. ``df`` is scanned several times and should be cheap to read.
    """
    value_counts = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*group, value_col)
        .agg(count("*").alias("_ties"))
    )
    running_counts = with_running_aggregates(
        value_counts,
        group,
        [desc(value_col)],
        -bucket,
        {"_so_far": (F.sum, col("_ties"))},
    )
    ranks = running_counts.select(
        *group,
        value_col,
        (col("_so_far") - col("_ties") + 1).cast("int").alias(rank_col),
    )
    return join_dimension(df, ranks, [*group, value_col]).select(*df.columns, rank_col)

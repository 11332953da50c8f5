"""Detect hot keys, which have more rows than an average partition, and redistribute their rows.

Detection relies on size estimates and sampling. It affects only partitioning, so the operators
that use it return exact results regardless of estimation error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    lit,
    pmod,
    spark_partition_id,
    try_element_at,
    when,
    xxhash64,
)

# With few shuffle partitions, a lower hot key threshold and finer splits balance the tasks better.
_MIN_SKEW_PARTITIONS = 16
_MIN_HOT_KEY_SPLITS = 64
# Sampling this many bytes per partition yields on the order of a thousand rows for a borderline hot key.
_SAMPLE_BYTES_PER_PARTITION = 16 * 1024
_MIN_SAMPLE_FRACTION = 0.001
# This much Parquet decodes to on the order of 100,000 rows, which easily fit in one task's memory.
_SOURCE_BYTES_PER_TASK = 4 * 1024 * 1024


def _estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``, based on file sizes, without running a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _get_sql_conf(df: DataFrame):
    return df.sparkSession._jsparkSession.sessionState().conf()


def is_broadcastable(df: DataFrame) -> bool:
    """Whether the rows fit ``spark.sql.autoBroadcastJoinThreshold``, and so any one task."""
    return _estimate_size_bytes(df) <= _get_sql_conf(df).autoBroadcastJoinThreshold()


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return _get_sql_conf(df).numShufflePartitions()


def get_hot_key_split_count(df: DataFrame) -> int:
    """Return the number of splits for hot keys, chosen so that no split exceeds an average partition."""
    return max(_MIN_HOT_KEY_SPLITS, get_shuffle_partitions(df))


def estimate_task_count(df: DataFrame) -> int:
    """Estimate the tasks needed for each partition of ``df`` to fit in memory, based on its largest source table."""
    sources = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    max_source_bytes = max(
        int(sources.apply(i).stats().sizeInBytes()) for i in range(sources.size())
    )
    if max_source_bytes >= _get_sql_conf(df).defaultSizeInBytes():
        return get_shuffle_partitions(df)
    return max(
        df.sparkSession.sparkContext.defaultParallelism,
        max_source_bytes // _SOURCE_BYTES_PER_TASK,
    )


def repartition_by_source_size(
    df: DataFrame, key: Sequence[str], base: DataFrame
) -> DataFrame:
    """Repartition by ``key`` so that partition size stays bounded as the ``base`` source table grows.

    Spark sizes tasks by compressed bytes, but grouping by a nearly unique key needs twenty times that in
    memory. Downstream aggregations and windows that include the key need no further shuffle, unless
    a key is hot: its rows are then salted across all tasks, each of which partially aggregates them first.
    """
    is_hot_key = build_hot_key_condition(base, key)
    # The salt is deterministic across task retries. Hashing the partition ID also spreads exact duplicates.
    salt = (
        []
        if is_hot_key is None
        else [when(is_hot_key, xxhash64(spark_partition_id(), *df.columns))]
    )
    return df.repartition(estimate_task_count(base), *key, *salt)


def build_hot_key_condition(
    df: DataFrame, key: Sequence[Column | str]
) -> Column | None:
    """Return a predicate matching keys with more rows than an average partition, or None if there are none.

    There are always fewer hot keys than partitions, so their hashes are safe to collect to the driver.
    """
    if is_broadcastable(df):
        return None
    num_partitions = max(_MIN_SKEW_PARTITIONS, get_shuffle_partitions(df))
    key_counts = (
        sample_for_partitions(df.select(xxhash64(*key).alias("hash")), num_partitions)
        .groupBy("hash")
        .count()
    )
    hot_keys = key_counts.filter(
        col("count") * num_partitions > key_counts.agg(F.sum("count")).scalar()
    ).collect()
    return xxhash64(*key).isin([row.hash for row in hot_keys]) if hot_keys else None


def split_hot_groups(
    df: DataFrame, group: Sequence[Column | str], sort_key: Column
) -> Column | None:
    """Return a split ID that divides each hot group into ranges of about one average partition or less.

    The ID is non-decreasing in the numeric ``sort_key`` and 0 for other groups. Returns None if no group is hot.
    """
    is_hot_key = build_hot_key_condition(df, group)
    if is_hot_key is None:
        return None
    num_splits = get_hot_key_split_count(df)
    sample = sample_for_partitions(
        df.filter(is_hot_key).select(sort_key.alias("position")), num_splits
    )
    bounds = sample.approxQuantile(
        "position", [i / num_splits for i in range(1, num_splits)], 0.25 / num_splits
    )
    return (
        when(is_hot_key, _search_sorted(sorted(set(bounds)), sort_key)).otherwise(0)
        if bounds
        else None
    )


def compute_range_bounds(proxy_df: DataFrame, sort_key: Column) -> list[float]:
    """Return the quantiles of an integer ``sort_key`` that split ``proxy_df`` into one range per task.

    Spark's built-in range partitioning evaluates its input twice, once for sampling. ``proxy_df`` is sampled
    instead, so it should be cheap to read and distributed roughly like the data to be repartitioned.
    """
    tasks_by_size = (
        _estimate_size_bytes(proxy_df) // _get_sql_conf(proxy_df).filesOpenCostInBytes()
    )
    num_ranges = min(
        get_shuffle_partitions(proxy_df),
        max(proxy_df.sparkSession.sparkContext.defaultParallelism, tasks_by_size),
    )
    quantiles = [i / num_ranges for i in range(1, num_ranges)]
    return proxy_df.select(sort_key.alias("position")).approxQuantile(
        "position", quantiles, 0.1 / num_ranges
    )


def repartition_by_bounds(
    df: DataFrame, bounds: list[float], sort_key: Column, *tie_breakers: str
) -> DataFrame:
    """Range-partition ``df`` by ``sort_key`` using the given ascending upper ``bounds``.

    A hot value spans several partitions, and its rows are spread among them by hashing ``tie_breakers``.
    """
    if not bounds:
        return df.repartitionByRange(sort_key, spark_partition_id())
    # The binary search runs on every row, so unroll it into one column per step to allow codegen.
    search_df = df.withColumns(
        {"_position": sort_key, "_first": lit(0), "_last": lit(0)}
    )
    bounds_array = lit(bounds)
    for step in _search_steps(bounds):
        first_range = _binary_search_step(
            bounds_array, col("_position") - 1, col("_first"), step
        )
        last_range = _binary_search_step(
            bounds_array, col("_position"), col("_last"), step
        )
        search_df = search_df.withColumns({"_first": first_range, "_last": last_range})
    # The salt is deterministic across task retries. Hashing the partition ID also spreads exact duplicates.
    salt = F.hash(spark_partition_id(), *tie_breakers)
    range_id = col("_first") + pmod(salt, col("_last") - col("_first") + 1)
    return (
        search_df.select(*df.columns, range_id.alias("_range"))
        .repartitionById(len(bounds) + 1, "_range")
        .drop("_range")
    )


def sample_for_partitions(df: DataFrame, num_partitions: int) -> DataFrame:
    """Sample enough rows to estimate their distribution across ``num_partitions`` partitions."""
    fraction = (
        num_partitions * _SAMPLE_BYTES_PER_PARTITION / max(1, _estimate_size_bytes(df))
    )
    return df.sample(min(1.0, max(_MIN_SAMPLE_FRACTION, fraction)), seed=0)


def _search_sorted(bounds: list[float], value: Column) -> Column:
    """Count the ascending ``bounds`` that are less than or equal to ``value``, using binary search."""
    return aggregate(
        lit(_search_steps(bounds)),
        lit(0),
        lambda index, step: _binary_search_step(lit(bounds), value, index, step),
    )


def _search_steps(bounds: list[float]) -> list[int]:
    return [2**power for power in reversed(range(len(bounds).bit_length()))]


def _binary_search_step(
    bounds: Column, value: Column, index: Column, step: Column | int
) -> Column:
    return when(try_element_at(bounds, index + step) <= value, index + step).otherwise(
        index
    )


def ensure_parallelism(df: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Repartition an input that has fewer splits than cores, ahead of expensive per-row work.

    An input with enough files or bytes to use every core, or smaller than ``min_bytes``, is returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    is_small_input = (
        min_bytes
        <= _estimate_size_bytes(df)
        < num_cores * _get_sql_conf(df).filesMaxPartitionBytes()
    )
    return (
        df.repartition(num_cores)
        if is_small_input and len(df.inputFiles()) < num_cores
        else df
    )

"""Fact-to-dimension joins that handle dimensions of any size and skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from martsmith.operators.skew import (
    build_hot_key_condition,
    is_broadcastable,
    get_hot_key_split_count,
)


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    key: str | Sequence[str],
    how: str = "left",
    base: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Join ``facts`` to a dimension that has one or a few rows per key.

    The dimension is broadcast only if it fits ``spark.sql.autoBroadcastJoinThreshold``. Otherwise both
    sides are shuffled and hot keys, including null, are salted: their fact rows are spread across tasks
    and their dimension rows are replicated for each salt. If ``facts`` is expensive to compute, pass its
    source table as ``base`` to detect hot keys there instead. ``tasks`` sets the minimum number of
    shuffle partitions; by default Spark may coalesce them.
    """
    key = [key] if isinstance(key, str) else list(key)
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"A lookup cannot be a {how} join")
    if any(
        facts.schema[name].dataType != dimension.schema[name].dataType for name in key
    ):
        raise TypeError(
            f"The key {key} has other types in the facts than in the dimension"
        )

    if is_broadcastable(dimension):
        return facts.join(broadcast(dimension), key, how)
    is_hot_key = (
        None
        if facts.isStreaming
        else build_hot_key_condition(facts if base is None else base, key)
    )
    if is_hot_key is None:
        return _shuffle_join(facts, dimension, key, how, tasks)
    return _shuffle_join(
        *_salt_hot_keys(facts, dimension, is_hot_key), [*key, "_salt"], how, tasks
    ).drop("_salt")


def _shuffle_join(
    facts: DataFrame, dimension: DataFrame, key: list[str], how: str, tasks: int | None
) -> DataFrame:
    if tasks:
        facts = facts.repartition(tasks, *key)
        dimension = dimension.repartition(tasks, *key)
    return facts.join(dimension, key, how)


def _salt_hot_keys(
    facts: DataFrame, dimension: DataFrame, is_hot_key: Column
) -> tuple[DataFrame, DataFrame]:
    num_salts = get_hot_key_split_count(facts)
    # The salt is deterministic across task retries. Hashing the partition ID also spreads exact duplicates.
    salt = pmod(xxhash64(spark_partition_id(), *facts.columns), lit(num_salts)).cast(
        "int"
    )
    salted_facts = facts.withColumn("_salt", when(is_hot_key, salt).otherwise(0))
    salt_values = sequence(lit(0), when(is_hot_key, num_salts - 1).otherwise(0))
    return salted_facts, dimension.withColumn("_salt", explode(salt_values))

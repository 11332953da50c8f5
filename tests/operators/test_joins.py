"""Test that dimension joins match a plain join and keep partitions balanced under key skew."""

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from martsmith.operators.joins import join_dimension
from tests.rows import create_df, get_physical_plan, values


@pytest.fixture
def facts(spark):
    """Return skewed facts: a third have key 7, a sixth have a null key, and some have no dimension match."""
    row_id = col("id")
    key = when(row_id % 3 == 0, 7).when(row_id % 6 != 1, row_id % 997)
    return spark.range(30_000).select(key.alias("key"), row_id.alias("fact"))


@pytest.fixture
def dimension(spark):
    return create_df(
        spark,
        "key bigint, label string",
        [(None, "null"), (7, "again"), *((n, str(n)) for n in range(900))],
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(facts, dimension, without_broadcast, how):
    joined = join_dimension(facts, dimension, "key", how)
    assert "_salt" in get_physical_plan(joined)
    assert values(joined) == values(facts.join(dimension, "key", how))


def test_hot_key_is_spread_across_partitions(
    facts, dimension, without_broadcast, settings
):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    partition_sizes = (
        join_dimension(facts, dimension, "key").groupBy(spark_partition_id()).count()
    )
    assert max(values(partition_sizes, "count"))[0] < 30_000 / 4


def test_dimension_is_broadcast_only_below_threshold(facts, dimension, settings):
    assert "Broadcast" in get_physical_plan(join_dimension(facts, dimension, "key"))
    settings("spark.sql.autoBroadcastJoinThreshold", "1000")
    assert "Broadcast" not in get_physical_plan(join_dimension(facts, dimension, "key"))


def test_rejects_joins_incompatible_with_salting(facts, dimension):
    with pytest.raises(ValueError, match="full"):
        join_dimension(facts, dimension, "key", "full")
    with pytest.raises(TypeError, match="other types"):
        join_dimension(
            facts, dimension.withColumn("key", col("key").cast("int")), "key"
        )

"""Tests for session helpers: scratch storage is shared, and clusters never fall back to local disk."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from martsmith.session import (
    FEED_SETTINGS,
    materialize,
    materialize_result,
    configure_session,
    create_scratch_dir,
    run_concurrently,
)
from martsmith.sources.feeds import with_elements
from tests.rows import create_df


def test_materialized_df_is_read_from_checkpoint_dir(spark):
    df = materialize(spark.range(5), "numbers")
    assert df.count() == 5
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path for path in df.inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_dir(SimpleNamespace(sparkContext=spark_context, conf={}), "rows")


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(
        spark, [spark.range(100_000).count, spark.range(1).count]
    ) == [100_000, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(1).count, lambda: 1 / 0])


def test_materialize_result_cleans_up_only_its_own_intermediates(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_df = materialize(spark.range(3), "earlier")

    def compute():
        return run_concurrently(
            spark, [lambda: materialize(existing_df, "on-the-way")]
        )[0]

    result_df = materialize_result(spark, compute, "result")
    assert (existing_df.count(), result_df.count()) == (3, 3) and not list(
        checkpoint_dir.glob("on-the-way-*")
    )


def test_parsing_does_not_modify_session_config(spark, settings):
    [config_key] = FEED_SETTINGS
    settings(config_key, "false")
    with_elements(create_df(spark, "market_responses", []))
    assert (
        spark.conf.get(config_key) == "false"
        and configure_session(spark).conf.get(config_key) == "true"
    )

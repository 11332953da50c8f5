"""Spark session configuration and scratch space shared by all executors."""

from __future__ import annotations

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from pathlib import Path
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from martsmith.sources import files

Result = TypeVar("Result")

# Keep the last value of a duplicate JSON key. Without this setting, Spark treats the body as malformed.
FEED_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}

SETTINGS = {
    **FEED_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Every batch of a load runs the same plans, and they exceed the default codegen cache size.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Unlike the default INT96, this type has the min/max statistics needed for data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_scratch_scope: ContextVar[ExitStack | None] = ContextVar("scratch scope", default=None)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. All but ``FEED_SETTINGS`` affect only performance."""
    builder = SparkSession.builder.appName("martsmith").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the settings required by the JSON feeds to an existing session."""
    for key, value in FEED_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Make a new folder under ``spark.checkpoint.dir`` that lasts until its scope, or else the application, ends."""
    scratch_dir = f"{_get_scratch_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"
    cleanup = files.create_temp_dir(spark, scratch_dir)
    if scope := _scratch_scope.get():
        scope.callback(cleanup)
    return scratch_dir


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch directories created inside the block when it exits."""
    with ExitStack() as scope:
        scope.callback(_scratch_scope.reset, _scratch_scope.set(scope))
        yield


def _get_scratch_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root and not context.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return root or _get_local_scratch_root()


@cache
def _get_local_scratch_root() -> str:
    return Path(tempfile.mkdtemp(prefix="martsmith-")).as_uri()


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to shared scratch space and read them back, so they are computed only once.

    This truncates the lineage in a way that survives executor loss. Unlike a checkpoint, it also
    gives downstream joins accurate size statistics and allows column pruning in downstream scans.
    """
    return _write_and_read_back(create_scratch_dir(rows.sparkSession, label), rows)


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate scratch directories."""
    output_dir = create_scratch_dir(spark, label)
    with scratch_scope():
        return _write_and_read_back(output_dir, compute())


def _write_and_read_back(path: str, rows: DataFrame) -> DataFrame:
    rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(path, "append")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the actions inside the block. Lost partitions are recomputed."""
    if rows.is_cached:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate unions and joins with it."""
    return spark.createDataFrame([], schema).filter(lit(False))


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark jobs concurrently so that large jobs do not block small ones."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
        return [future.result() for future in futures]


def register_module_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so that executors do not need to import it."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])

"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from martsmith.session import build_session
from tests.odd_rows import ODD_TABLES
from tests.random_rows import generate_random_tables, generate_skewed_tables
from tests.rows import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session that retries failed tasks once and uses a time zone with DST and a half-hour offset."""
    test_config = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.default.parallelism": "3",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        # Skip checksum files to halve the number of files created by the many small writes.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.log.level": "OFF",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    return build_session("local[*,2]", test_config)


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a data directory with a few rows, nearly all of them edge cases."""
    return write_tables(tmp_path_factory.mktemp("odd"), **ODD_TABLES)


@pytest.fixture(scope="session")
def random_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a data directory of random rows with many ties and duplicates."""
    return write_tables(
        tmp_path_factory.mktemp("random"), **generate_random_tables(seed=0)
    )


@pytest.fixture(scope="session")
def skewed_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a data directory of random rows, a third of which share one hot key."""
    return write_tables(
        tmp_path_factory.mktemp("skewed"), **generate_skewed_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a data directory in which every table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(tmp_path: Path) -> str:
    """Return a warehouse path that does not exist yet."""
    return str(tmp_path / "warehouse")


@pytest.fixture
def settings(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that overrides a Spark config value for the duration of the test."""
    original_values = {}

    def set_config(key: str, value: str) -> None:
        original_values.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_config
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def without_broadcast(settings: Callable[[str, str], None]) -> None:
    """Disable automatic broadcast joins."""
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")

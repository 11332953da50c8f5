"""Fault injection helpers for simulating job and task failures."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from unittest.mock import patch

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from martsmith.sources import tables
from martsmith.sources.commits import publish_commit


def fail_before_commit(table_name: str) -> AbstractContextManager:
    """Inject and expect a failure after the table's new files are written but before they are committed."""
    return _inject_commit_failure(table_name, after_commit=False)


def fail_after_commit(table_name: str) -> AbstractContextManager:
    """Inject and expect a failure after the table's commit succeeds but before it is acknowledged to the job."""
    return _inject_commit_failure(table_name, after_commit=True)


@contextmanager
def _inject_commit_failure(table_name: str, after_commit: bool) -> Iterator[None]:
    def publish_with_failure(spark, path, commit):
        should_fail = path.endswith(f"/{table_name}") and commit.folders
        if after_commit or not should_fail:
            publish_commit(spark, path, commit)
        if should_fail:
            raise OSError("stopped on purpose")

    with patch.object(tables, "publish_commit", publish_with_failure), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield


def with_failing_tasks(df: DataFrame) -> DataFrame:
    """Pass rows through unchanged, failing each task's first attempt after it emits all its rows."""

    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost on purpose")

    return df.mapInArrow(fail_once, df.schema)

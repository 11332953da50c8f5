"""Commit log files that record which data directories make up a stored table."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

from pyspark.sql import SparkSession

from martsmith.sources import files


class Batch(NamedTuple):
    """A writer ID and its increasing batch number. A table commits each batch only once."""

    writer: str
    number: int


class WriterConflictError(Exception):
    """Raised when a table holds another writer's batches, so already processed rows cannot be identified."""


@dataclass(frozen=True)
class Commit:
    """Metadata for one table version. ``schema`` is None before the table is created and after it is dropped."""

    version: int = 0
    schema: dict | None = None
    folders: list[str] = field(default_factory=list)
    last_batch: Batch | None = None

    @property
    def exists(self) -> bool:
        """Whether the table exists at this version."""
        return self.schema is not None

    def includes(self, batch: Batch | None) -> bool:
        """Return whether ``batch`` is already committed as of this version."""
        if batch is None or self.last_batch is None:
            return False
        writer, last_batch_number = self.last_batch
        if batch.writer != writer:
            raise WriterConflictError(
                f"The table holds batches of {writer}; empty it before {batch.writer} starts over"
            )
        return batch.number <= last_batch_number


def get_latest_commit(spark: SparkSession, table_path: str) -> Commit:
    """Return the latest commit of the table at ``table_path``, or an empty commit if there is none."""
    name = files.get_last_matching_name(spark, f"{table_path}/commits/*.json")
    return (
        Commit(**json.loads(files.read_text(spark, f"{table_path}/commits/{name}")))
        if name
        else Commit()
    )


def publish_commit(spark: SparkSession, table_path: str, commit: Commit) -> None:
    """Publish ``commit`` as the current version; raise ``FileExistsError`` if another job already wrote that version."""
    files.publish_text(
        spark,
        f"{table_path}/commits/{commit.version:012d}.json",
        json.dumps(asdict(commit)),
    )

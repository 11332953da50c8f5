"""Helpers for writing micro-batches to tables with ``foreachBatch``."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import NamedTuple, TypeVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from martsmith.session import scratch_scope
from martsmith.sources import files
from martsmith.sources.commits import Batch
from martsmith.sources.tables import Table

Result = TypeVar("Result")


class Progress(NamedTuple):
    """A stream's checkpoint directory, on shared storage, and its trigger interval.

    Without an ``interval`` (e.g. "1 minute"), the stream processes all available data and then stops.
    """

    folder: str
    interval: str | None = None

    @classmethod
    def beside(cls, table: Table, interval: str | None = None) -> Progress:
        """Return a config that checkpoints in the target table's directory, keeping checkpoint and data together."""
        return cls(f"{table.path}/progress", interval)

    @classmethod
    def through(
        cls, landing_path: str, table: Table, interval: str | None = None
    ) -> Progress:
        """Return a config with a separate checkpoint per landing path, under the target table's directory."""
        landing_id = uuid.uuid5(
            uuid.NAMESPACE_URL, files.qualify_path(table.spark, landing_path)
        ).hex
        return cls(f"{table.path}/landings/{landing_id}", interval)


def for_each_batch(
    stream_df: DataFrame,
    batch_fn: Callable[[DataFrame, Batch], None],
    config: Progress,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a stream that calls ``batch_fn`` with each micro-batch and its ``Batch`` identifier.

    After a restart, Spark replays the last batch with the same ID. Tables that accumulate batches commit
    the ID with the data and skip the replay, giving exactly-once semantics. A stream that loses its
    checkpoint gets a new query ID, which those tables reject to avoid double counting.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_scope():
            batch_fn(batch_df, Batch(f"stream {query_id or config.folder}", batch_id))

    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", config.folder)
        .trigger(**trigger)
        .start()
    )


def load_new_files(
    stream_df: DataFrame, load_fn: Callable[[DataFrame], Result], config: Progress
) -> list[Result]:
    """Run an idempotent ``load_fn`` on any files that arrived since the last run and return the per-batch results."""
    results = []
    for_each_batch(
        stream_df, lambda batch_df, _: results.append(load_fn(batch_df)), config
    ).awaitTermination()
    return results

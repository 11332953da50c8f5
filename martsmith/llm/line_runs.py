"""Stores previously seen line hashes as sorted runs with LSM-style levelled compaction.

A run is a Parquet table bucketed and sorted by hash, so a batch can be sort-merge joined to it without
shuffling the run. Each batch adds a run to level 0. When that level is full, it is compacted into the single
run of level 1, and a level that grows to ``fanout`` times the previous level's capacity is compacted into the next.
The number of runs joined per batch is therefore logarithmic in the number of batches.

A versioned manifest lists the active runs and is published last, so each batch commits atomically.
Unreferenced runs are not cleaned up; the directory's owner must delete them. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from martsmith.sources import files
from martsmith.sources.views import to_sql_literal

_RUN_SCHEMA = "hash binary, doc_id long, batch int"


class Run(NamedTuple):
    """Metadata for a sorted run: its name, compaction level and number of batches."""

    name: str
    level: int
    batches: int


class LineRunStore:
    """Manages the sorted runs in a directory. The number of ``buckets`` is fixed by the first batch."""

    def __init__(self, spark: SparkSession, folder: str, buckets: int, fanout: int = 3):
        if fanout < 2:
            raise ValueError("The fanout must be at least 2")
        self.spark = spark
        self.folder = files.qualify_path(spark, folder)
        self.fanout = fanout
        self.buckets, self.runs = buckets, []
        if latest_manifest := files.get_last_matching_name(
            spark, f"{self.folder}/manifests/*.json"
        ):
            manifest = json.loads(
                files.read_text(spark, f"{self.folder}/manifests/{latest_manifest}")
            )
            self.buckets = manifest["buckets"]
            self.runs = [Run(*run) for run in manifest["runs"]]

    @property
    def batches(self) -> int:
        """The number of committed batches, which is also the next batch id."""
        return sum(run.batches for run in self.runs)

    def add(self, batch_id: int, lines: DataFrame) -> DataFrame:
        """Store and return each previously unseen line ``hash`` in a batch, with its minimum ``doc_id``.

        Batch ids start at 0. The call is idempotent: replaying a batch writes nothing and returns the same rows.
        """
        if not 0 <= batch_id <= self.batches:
            raise ValueError(f"The next batch is number {self.batches}, not {batch_id}")
        if batch_id < self.batches:
            return self._read(self.runs).filter(col("batch") == batch_id).drop("batch")

        new_hashes = (
            lines.groupBy("hash")
            .agg(F.min("doc_id").alias("doc_id"))
            .repartition(self.buckets, "hash")
        )
        with ExitStack() as stack:
            for run in self.runs:
                new_hashes = _merge_anti_join(
                    new_hashes,
                    self.spark.table(stack.enter_context(self._as_table(run))),
                )
            new_run = self._write(
                new_hashes.withColumn("batch", lit(batch_id)), level=0, batches=1
            )

        runs = self._compacted([new_run, *self.runs])
        manifest = json.dumps({"buckets": self.buckets, "runs": runs})
        files.publish_text(
            self.spark, f"{self.folder}/manifests/{batch_id:010d}.json", manifest
        )
        self.runs = runs
        return self._read([new_run]).drop("batch")

    def _compacted(self, runs: list[Run]) -> list[Run]:
        def count_batches_through(level: int) -> int:
            return sum(run.batches for run in runs if run.level <= level)

        level = 0
        while count_batches_through(level) >= self.fanout ** (level + 1):
            level += 1
        if level == 0:
            return runs
        merged = self._read([run for run in runs if run.level <= level]).repartition(
            self.buckets, "hash"
        )
        return [
            self._write(merged, level, count_batches_through(level)),
            *(run for run in runs if run.level > level),
        ]

    def _read(self, runs: list[Run]) -> DataFrame:
        return self.spark.read.schema(_RUN_SCHEMA).parquet(
            *(f"{self.folder}/{run.name}" for run in runs)
        )

    def _write(self, df: DataFrame, level: int, batches: int) -> Run:
        run = Run(f"run_{uuid.uuid4().hex}", level, batches)
        with self._as_table(run) as table_name:
            df.select("hash", "doc_id", "batch").write.insertInto(table_name)
        return run

    @contextmanager
    def _as_table(self, run: Run) -> Iterator[str]:
        """Register a run as an external table, since bucketing needs the catalog. The drop on exit keeps the files."""
        table_name = f"line_{run.name}"
        location = to_sql_literal(f"{self.folder}/{run.name}")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name} ({_RUN_SCHEMA}) USING parquet "
            f"CLUSTERED BY (hash) SORTED BY (hash) INTO {self.buckets} BUCKETS LOCATION {location}"
        )
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")


def _merge_anti_join(hashes: DataFrame, run_df: DataFrame) -> DataFrame:
    # Spark may push a plain anti join below the aggregation, causing skew by sending all copies of a line to one task.
    seen_hashes = run_df.select("hash", lit(True).alias("is_seen")).hint("merge")
    return (
        hashes.join(seen_hashes, "hash", "left")
        .filter(col("is_seen").isNull())
        .drop("is_seen")
    )

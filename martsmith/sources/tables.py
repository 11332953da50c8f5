"""Parquet tables with atomic commits.

Spark's overwrite mode deletes before writing and its append mode exposes files one at a time, so a job
that fails midway leaves an inconsistent table. Here, every change is written to a new directory and then
published by renaming a small commit file into place that lists the table's current directories::

    <table>/data/write_id=<id>/[<partition>=<date>/]part-*.parquet
    <table>/commits/<version>.json
    <table>/views/<database>.<name>.view    (marks a catalog view to refresh on each commit)

Files are never deleted: readers keep a consistent snapshot, and ``unused_folders`` lists what a
retention job can remove. Each table supports only one writer at a time.
"""

from __future__ import annotations

import re
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    spark_partition_id,
)
from pyspark.sql.types import DateType, StructField, StructType

from martsmith.session import create_empty_df, persisted, run_concurrently
from martsmith.sources import files
from martsmith.sources.commits import Batch, Commit, get_latest_commit, publish_commit
from martsmith.sources.views import NULL_PARTITION, update_catalog_view


class Partitioning(NamedTuple):
    """A date partition column and the expression that derives it.

    Updates must not change a row's partition date, so that a merge can find the row in a single partition.
    """

    column: str
    date: Column


class Table:
    """A Parquet table with a declared schema. ``not null`` constraints are enforced on every write.

    Each write is range-partitioned and sorted by ``order_by``. ``derived`` columns are computed from the
    other columns afterwards, so they are never shuffled. ``compression`` overrides the session's
    Parquet codec.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partitioning: Partitioning | None = None,
        order_by: Sequence[str] = (),
        derived: Mapping[str, Column] | None = None,
        compression: str | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partitioning = partitioning
        self._order_by = list(order_by)
        self._derived = dict(derived or {})
        self._write_options = {"compression": compression} if compression else {}
        self._given = [
            column for column in self.schema if column.name not in self._derived
        ]
        self._divided_by = [partitioning.column] if partitioning else []
        self._read_schema = StructType(
            [
                *self.schema,
                *(StructField(name, DateType()) for name in self._divided_by),
            ]
        )

    def exists(self) -> bool:
        """Return whether the table has been created and not since dropped."""
        return self._latest().exists

    def create_if_missing(self) -> Table:
        """Create an empty table or, if it exists, refresh any views that an interrupted job left stale."""
        commit = self._latest()
        if commit.exists:
            _refresh_views(self.spark, self.path, commit)
        else:
            self._publish(commit, [])
        return self

    def truncate(self) -> None:
        """Remove all rows and reset the last committed batch."""
        self._publish(self._blank(), [])

    def drop(self) -> None:
        """Drop the table if it exists."""
        commit = self._latest()
        if commit.exists:
            publish_commit(self.spark, self.path, Commit(commit.version + 1))
            _refresh_views(self.spark, self.path, Commit())

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read all or the given partitions. The partition column comes last and supports partition pruning."""
        selected_dirs, _ = _split_dirs_by_partition(
            _require_commit(self.spark, self.path).folders, partitions
        )
        return self._scan(selected_dirs)

    def read_alongside(self, df: DataFrame) -> DataFrame:
        """Read the existing rows in the partitions that ``df`` maps to."""
        return self.read(self.partitions_of(df) if self.partitions() else None)

    def partitions(self) -> list[str]:
        """Return the table's partition values as ISO dates."""
        return sorted(_get_partition_values(self._latest().folders))

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Collect the distinct partition values of ``df``; there is at most one per calendar day."""
        dates_df = df.select(self.partitioning.date.alias("date")).distinct()
        return {
            row[0] or NULL_PARTITION
            for row in dates_df.select(col("date").cast("string")).collect()
        }

    def has_taken(self, batch: Batch | None) -> bool:
        """Return whether ``batch`` has already been committed."""
        return self._latest().includes(batch)

    def replace(self, df: DataFrame, is_range_partitioned: bool = False) -> Table:
        """Overwrite the table. Set ``is_range_partitioned`` to skip repartitioning ``df`` by ``order_by``."""
        self._publish(self._blank(), self._write(df, is_range_partitioned))
        return self

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        commit = self._latest()
        written_dirs = self._write(df)
        _, unchanged_dirs = _split_dirs_by_partition(
            commit.folders, _get_partition_values(written_dirs)
        )
        self._publish(commit, unchanged_dirs + written_dirs)

    def append(self, df: DataFrame, batch: Batch | None = None) -> DataFrame:
        """Append ``df`` and return the written rows. Passing ``batch`` makes retries idempotent."""
        commit = self._latest()
        if commit.includes(batch):
            return self._scan([])
        written_dirs = self._write(df)
        self._publish(commit, commit.folders + written_dirs, batch)
        return self._scan(written_dirs)

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        partitions: Collection[str] | None = None,
        batch: Batch | None = None,
    ) -> None:
        """Write ``merge_fn(existing_df, updates_df)``, reading and rewriting only the affected partitions.

        If ``partitions`` is not given, the updates are cached and scanned to determine them.
        """

        def apply_updates(existing_df: DataFrame) -> DataFrame:
            return merge_fn(existing_df, updates_df)

        if (
            partitions is None
            and self.partitioning
            and self.partitions()
            and not self.has_taken(batch)
        ):
            with persisted(updates_df):
                self.rewrite(apply_updates, self.partitions_of(updates_df), batch)
        else:
            self.rewrite(apply_updates, partitions, batch)

    def rewrite(
        self,
        transform_fn: Callable[[DataFrame], DataFrame],
        partitions: Collection[str] | None = None,
        batch: Batch | None = None,
    ) -> None:
        """Rewrite the given partitions, or the whole table, by applying ``transform_fn`` to the existing rows."""
        commit = self._latest()
        if commit.includes(batch):
            return
        selected_dirs, unchanged_dirs = _split_dirs_by_partition(
            commit.folders, partitions
        )
        written_dirs = self._write(
            transform_fn(
                self._scan(selected_dirs).select(
                    *(column.name for column in self._given)
                )
            )
        )
        if unread_partitions := _get_partition_values(
            written_dirs
        ) & _get_partition_values(unchanged_dirs):
            raise ValueError(
                f"The change has rows for partitions of {self.path} that it did not read: {unread_partitions}"
            )
        self._publish(commit, unchanged_dirs + written_dirs, batch)

    def revise(
        self,
        transform_fn: Callable[[DataFrame], DataFrame],
        wanted: DataFrame,
        on: list[str] | Column,
        within: Column,
        partitions: Collection[str] | None = None,
        batch: Batch | None = None,
    ) -> DataFrame:
        """Rewrite rows matching ``wanted`` with ``transform_fn``, which may add rows, and return its written output.

        The lookup reads only the join keys and is pruned by ``partitions`` and the ``within`` predicate.
        Directories with no match are untouched, so if nothing matches this is an append. In affected
        directories, unmatched rows are copied without a shuffle. ``wanted`` is evaluated multiple times.
        """
        commit = self._latest()
        if commit.includes(batch):
            return self._scan([])
        affected_dirs = []
        if candidate_dirs := _split_dirs_by_partition(commit.folders, partitions)[0]:
            candidates_df = _scan_with_write_id(
                self.spark, self.path, self._read_schema, candidate_dirs
            ).filter(within)
            affected_dirs_df = (
                candidates_df.join(wanted, on, "left_semi")
                .select(self._folder_name())
                .distinct()
            )
            affected_dirs = [row[0] for row in affected_dirs_df.collect()]

        existing_df = self._scan(affected_dirs)
        matched_df = (
            existing_df.join(wanted, on, "left_semi") if affected_dirs else existing_df
        )
        updated_df = transform_fn(
            matched_df.select(*(column.name for column in self._given))
        )
        copy_unmatched = (
            partial(self._store, existing_df.join(wanted, on, "left_anti"))
            if affected_dirs
            else list
        )
        updated_dirs, copied_dirs = run_concurrently(
            self.spark, [partial(self._write, updated_df), copy_unmatched]
        )
        self._publish(
            commit,
            [folder for folder in commit.folders if folder not in affected_dirs]
            + copied_dirs
            + updated_dirs,
            batch,
        )
        return self._scan(updated_dirs)

    def compact(
        self, max_folders: int = 64, max_latest_folders: int | None = None
    ) -> None:
        """Compact each partition that spans more than ``max_folders`` directories.

        The latest partition is still receiving writes, so ``max_latest_folders`` can give it a higher limit.
        """
        dir_counts = Counter(map(_parse_partition_value, self._latest().folders))
        dir_limits = {max(dir_counts, default=None): max_latest_folders or max_folders}
        if fragmented_partitions := [
            name
            for name, count in dir_counts.items()
            if count > dir_limits.get(name, max_folders)
        ]:
            self.rewrite(lambda df: df, fragmented_partitions)

    def _scan(self, folders: list[str]) -> DataFrame:
        return _scan(self.spark, self.path, self._read_schema, folders)

    def _folder_name(self) -> Column:
        values = {
            name: col(name).cast("string") for name in ("write_id", *self._divided_by)
        }
        segments = [
            concat(lit(f"{name}="), coalesce(value, lit(NULL_PARTITION)))
            for name, value in values.items()
        ]
        return concat_ws("/", *segments)

    def _write(self, df: DataFrame, is_range_partitioned: bool = False) -> list[str]:
        df = df.selectExpr(*map(_conform_column_sql, self._given))
        if self.partitioning:
            df = df.withColumn(*self.partitioning)
        if self._order_by:
            sort_columns = self._divided_by + self._order_by
            # Use the input partition ID as a tiebreaker so that skewed keys are split across multiple ranges.
            df = (
                df
                if is_range_partitioned
                else df.repartitionByRange(*sort_columns, spark_partition_id())
            )
            df = df.sortWithinPartitions(*sort_columns)
        elif self.partitioning:
            df = df.hint("rebalance", *self._divided_by)
        return self._store(df.withColumns(self._derived))

    def _store(self, df: DataFrame) -> list[str]:
        write_dir = f"write_id=w{uuid.uuid4().hex}"
        writer = df.select(*self._read_schema.names).write.options(
            **self._write_options
        )
        writer.partitionBy(*self._divided_by).parquet(f"{self.path}/data/{write_dir}")
        return (
            _list_partition_dirs(self.spark, self.path, write_dir)
            if self.partitioning
            else [write_dir]
        )

    def _latest(self) -> Commit:
        commit = get_latest_commit(self.spark, self.path)
        if commit.folders and (
            undeclared_columns := set(StructType.fromJson(commit.schema).names)
            - set(self._read_schema.names)
        ):
            raise ValueError(
                f"The table at {self.path} has columns that this declaration lacks: {sorted(undeclared_columns)}"
            )
        return commit

    def _blank(self) -> Commit:
        """Return a commit at the current version with no data or batch state, skipping the schema check."""
        return Commit(get_latest_commit(self.spark, self.path).version)

    def _publish(
        self, base: Commit, folders: list[str], batch: Batch | None = None
    ) -> None:
        commit = Commit(
            base.version + 1,
            self._read_schema.jsonValue(),
            folders,
            batch or base.last_batch,
        )
        publish_commit(self.spark, self.path, commit)
        _refresh_views(self.spark, self.path, commit)


def save_table(df: DataFrame, path: str) -> Table:
    """Create or overwrite the table at ``path`` with the rows and schema of ``df``."""
    return Table(df.sparkSession, path, df.schema.toNullable()).replace(df)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version of a table using the schema recorded in its commit."""
    commit = _require_commit(spark, path)
    return _scan(spark, path, StructType.fromJson(commit.schema), commit.folders)


def publish_table_view(spark: SparkSession, path: str, database: str) -> str:
    """Register a catalog view named after the table in ``database``. Every later commit refreshes it."""
    view_name = f"{database}.{path.rstrip('/').rpartition('/')[2]}"
    if not re.fullmatch(r"\w+\.\w+", view_name, re.ASCII):
        raise ValueError(f"{view_name} cannot name a view")
    commit = _require_commit(spark, path)
    if not files.list_matching_names(spark, f"{path}/views/{view_name}.view"):
        files.publish_text(spark, f"{path}/views/{view_name}.view", "")
    _refresh_views(spark, path, commit)
    return view_name


def list_table_names(spark: SparkSession, warehouse: str) -> list[str]:
    """List the tables in a warehouse directory."""
    names = files.list_matching_names(spark, f"{warehouse}/*")
    return [
        name for name in names if get_latest_commit(spark, f"{warehouse}/{name}").exists
    ]


def unused_folders(spark: SparkSession, path: str) -> list[str]:
    """List unreferenced directories from old versions and interrupted jobs. Call only while no job is writing."""
    active_dirs = set(get_latest_commit(spark, path).folders)
    active_write_dirs = {folder.partition("/")[0] for folder in active_dirs}
    unused_dirs = []
    for write_dir in files.list_matching_names(spark, f"{path}/data/write_id=*"):
        unused_dirs += (
            set(_list_partition_dirs(spark, path, write_dir)) - active_dirs
            if write_dir in active_write_dirs
            else [write_dir]
        )
    return [f"{path}/data/{folder}" for folder in sorted(unused_dirs)]


def _refresh_views(spark: SparkSession, path: str, commit: Commit) -> None:
    for file_name in files.list_matching_names(spark, f"{path}/views/*.view"):
        view_name = file_name.removesuffix(".view")
        if commit.exists:
            update_catalog_view(
                spark,
                view_name,
                f"{path}/data",
                StructType.fromJson(commit.schema),
                commit.folders,
            )
        else:
            spark.sql(f"DROP VIEW IF EXISTS {view_name}")


def _require_commit(spark: SparkSession, path: str) -> Commit:
    commit = get_latest_commit(spark, path)
    if not commit.exists:
        raise FileNotFoundError(f"There is no table at {path}")
    return commit


def _scan(
    spark: SparkSession, path: str, schema: StructType, folders: list[str]
) -> DataFrame:
    return (
        _scan_with_write_id(spark, path, schema, folders).drop("write_id")
        if folders
        else create_empty_df(spark, schema)
    )


def _scan_with_write_id(
    spark: SparkSession, path: str, schema: StructType, folders: list[str]
) -> DataFrame:
    reader = spark.read.schema(schema).option("basePath", f"{path}/data")
    return reader.parquet(*(f"{path}/data/{folder}" for folder in folders))


def _conform_column_sql(column: StructField) -> str:
    expr = f"CAST(`{column.name}` AS {column.dataType.simpleString()})"
    if not column.nullable:
        expr = f"coalesce({expr}, raise_error('The table requires a value in column {column.name}'))"
    return f"{expr} AS `{column.name}`"


def _list_partition_dirs(spark: SparkSession, path: str, write: str) -> list[str]:
    return [
        f"{write}/{name}"
        for name in files.list_matching_names(spark, f"{path}/data/{write}/*=*")
    ]


def _parse_partition_value(folder: str) -> str:
    """Extract the partition date from a directory name, or an empty string if the table is unpartitioned."""
    return folder.partition("/")[2].partition("=")[2]


def _get_partition_values(folders: list[str]) -> set[str]:
    return set(map(_parse_partition_value, folders))


def _split_dirs_by_partition(
    folders: list[str], partitions: Collection[str] | None
) -> tuple[list[str], list[str]]:
    """Split directories into those in ``partitions`` and the rest. ``None`` selects all partitions."""
    if partitions is None:
        return folders, []
    selected_dirs = [
        folder for folder in folders if _parse_partition_value(folder) in partitions
    ]
    return selected_dirs, [
        folder for folder in folders if _parse_partition_value(folder) not in partitions
    ]

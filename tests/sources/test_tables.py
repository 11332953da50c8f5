"""Tests that table writes are atomic and rewrite only the affected partitions."""

from datetime import date
from functools import partial
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, greatest, lit

from martsmith.operators.upsert import upsert
from martsmith.sources.commits import Batch, WriterConflictError
from martsmith.sources.tables import (
    NULL_PARTITION,
    Partitioning,
    Table,
    read_table,
    list_table_names,
    unused_folders,
)
from tests.faults import fail_before_commit, with_failing_tasks
from tests.rows import create_df, values

SCHEMA = "id int not null, day date, value string"
MONDAY = date(2025, 1, 6)
TUESDAY = date(2025, 1, 7)
ROWS = [(1, MONDAY, "a"), (2, TUESDAY, "b"), (3, None, "c")]
UPSERT_BY_ID = partial(upsert, key=["id"])


@pytest.fixture
def rows(spark):
    return lambda *records: create_df(spark, "id int, day date, value string", records)


@pytest.fixture
def table(spark, tmp_path, rows):
    return Table(
        spark, f"{tmp_path}/things", SCHEMA, Partitioning("part", col("day"))
    ).replace(rows(*ROWS))


def read_rows(table):
    return values(table.read(), *table.schema.names)


def list_partition_files(table, partition):
    return {path for path in table.read().inputFiles() if f"part={partition}" in path}


def test_table_is_created_once_and_can_be_truncated_and_dropped(spark, tmp_path, table):
    assert read_rows(table.create_if_missing()) == ROWS
    table.truncate()
    assert read_rows(table) == [] and list_table_names(spark, str(tmp_path)) == [
        "things"
    ]
    table.drop()
    assert not table.exists() and list_table_names(spark, str(tmp_path)) == []
    with pytest.raises(FileNotFoundError):
        table.read()
    assert read_rows(table.create_if_missing()) == []


def test_read_table_does_not_require_table_definition(spark, table):
    assert values(read_table(spark, table.path)) == [(*row, row[1]) for row in ROWS]


def test_not_null_violation_fails_entire_write(table, rows):
    with pytest.raises(Exception, match="requires a value in column id"):
        table.append(rows((4, MONDAY, "fine"), (None, TUESDAY, "broken")))
    assert read_rows(table) == ROWS


def test_uncommitted_write_is_invisible_and_leaves_orphan_directory(spark, table, rows):
    with fail_before_commit("things"):
        table.replace(rows((9, MONDAY, "lost")))
    assert read_rows(table) == ROWS
    assert len(unused_folders(spark, table.path)) == 1


def test_task_retries_do_not_write_duplicates(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), SCHEMA)
    table.append(with_failing_tasks(rows(*ROWS)))
    assert read_rows(table) == ROWS


def test_reads_have_snapshot_isolation(table, rows):
    snapshot_df = table.read()
    table.replace(rows((9, MONDAY, "new")))
    assert snapshot_df.count() == len(ROWS)


def test_merge_rewrites_only_affected_partitions(spark, table, rows):
    tuesday_files = list_partition_files(table, TUESDAY)
    table.merge(rows((1, MONDAY, "A"), (3, None, "C"), (4, MONDAY, "D")), UPSERT_BY_ID)
    assert read_rows(table) == [
        (1, MONDAY, "A"),
        (2, TUESDAY, "b"),
        (3, None, "C"),
        (4, MONDAY, "D"),
    ]
    assert list_partition_files(table, TUESDAY) == tuesday_files
    assert [path.rpartition("=")[2] for path in unused_folders(spark, table.path)] == [
        str(MONDAY),
        NULL_PARTITION,
    ]


def test_merge_rejects_updates_outside_specified_partitions(table, rows):
    with pytest.raises(ValueError, match="did not read"):
        table.merge(rows((2, TUESDAY, "B")), UPSERT_BY_ID, partitions=[str(MONDAY)])
    assert read_rows(table) == ROWS


def test_replace_partitions_preserves_other_partitions(table, rows):
    table.replace_partitions(rows((9, MONDAY, "z")))
    assert read_rows(table) == [*ROWS[1:], (9, MONDAY, "z")]


def test_batch_append_is_idempotent_even_after_compaction(table, rows):
    for batch_id in (0, 0, 1, 0):
        table.append(rows((10 + batch_id, MONDAY, "x")), Batch("feed", batch_id))
    table.compact(max_folders=2)
    table.append(rows((11, MONDAY, "x")), Batch("feed", 1))
    assert read_rows(table) == [*ROWS, (10, MONDAY, "x"), (11, MONDAY, "x")]
    assert len(list_partition_files(table, MONDAY)) == 1


def test_different_writer_is_rejected_until_table_is_truncated(table, rows):
    table.append(rows(), Batch("feed", 5))
    with pytest.raises(WriterConflictError):
        table.append(rows(*ROWS), Batch("other feed", 0))
    table.truncate()
    table.append(rows(*ROWS), Batch("other feed", 0))
    assert read_rows(table) == ROWS


def test_later_commit_fails_on_concurrent_writes(table, rows):
    def simulate_concurrent_write(current_df):
        table.append(rows((4, MONDAY, "faster")))
        return current_df

    with pytest.raises(FileExistsError):
        table.rewrite(simulate_concurrent_write)
    assert read_rows(table) == [*ROWS, (4, MONDAY, "faster")]


def test_schema_evolution_allows_adding_but_not_dropping_columns(spark, table):
    evolved_table = Table(spark, table.path, f"{SCHEMA}, extra int", table.partitioning)
    assert read_rows(evolved_table) == [(*row, None) for row in ROWS]
    with pytest.raises(ValueError, match="value"):
        Table(spark, table.path, "id int, day date", table.partitioning).rewrite(
            lambda current_df: current_df
        )


def test_sorted_table_is_range_partitioned_and_splits_hot_keys(
    spark, tmp_path, settings
):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    table = Table(
        spark,
        str(tmp_path),
        "rank bigint, twice bigint",
        None,
        ["rank"],
        {"twice": col("rank") * 2},
    )
    table.replace(
        spark.range(0, 8000, 1, 16).select(
            greatest(col("id") % 100, lit(50)).alias("rank")
        )
    )
    values_per_file = sorted(
        pq.read_table(urlparse(path).path)["twice"].to_pylist()
        for path in table.read().inputFiles()
    )
    assert sum(values_per_file, []) == sorted(
        2 * max(row_id % 100, 50) for row_id in range(8000)
    )
    assert max(map(len, values_per_file)) < 2000

"""Batch and streaming readers for named input tables.

A data directory contains a ``<name>.parquet`` file or directory per table. A warehouse directory is also
accepted, so every report can also run against the tables written by the load jobs.
"""

from __future__ import annotations

from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from martsmith.sources import files
from martsmith.sources.commits import get_latest_commit
from martsmith.sources.feeds import files_to_responses
from martsmith.sources.schemas import TABLE_SPECS
from martsmith.sources.tables import read_table


def read_landing(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read the Parquet files at ``path`` with the table's declared schema, skipping schema inference."""
    return spark.read.schema(TABLE_SPECS[table_name].input_schema).parquet(path)


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input from its committed table if one exists, falling back to its raw Parquet files."""
    path = f"{data_dir}/{table_name}"
    if get_latest_commit(spark, path).exists:
        return read_table(spark, path)
    return read_landing(spark, f"{path}.parquet", table_name)


def read_inputs(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read multiple input tables in the given order."""
    return [read_input(spark, data_dir, table_name) for table_name in table_names]


def stream_landing(
    spark: SparkSession, path: str, table_name: str, max_files: int | None = None
) -> DataFrame:
    """Stream the Parquet files landing in ``path``, oldest first, with the table's declared schema."""
    return (
        _create_stream_reader(spark, max_files)
        .schema(TABLE_SPECS[table_name].input_schema)
        .parquet(_to_glob_pattern(spark, path))
    )


def stream_responses(
    spark: SparkSession,
    path: str,
    table_name: str,
    json_files: bool,
    max_files: int | None = None,
) -> DataFrame:
    """Stream feed responses from Parquet or, if ``json_files`` is set, from files with one response body each."""
    if not json_files:
        return stream_landing(spark, path, table_name, max_files)
    segments = [
        segment for segment in files.qualify_path(spark, path).split("/") if segment
    ]
    literal_segments = list(
        takewhile(lambda segment: not set(segment) & set("*?[{"), segments)
    )
    depth = (
        len(segments)
        if files.is_dir(spark, path)
        else min(len(literal_segments), len(segments) - 1)
    )
    return files_to_responses(
        _create_stream_reader(spark, max_files).text(
            _to_glob_pattern(spark, path), wholetext=True
        ),
        depth,
    )


def stream_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table as a stream."""
    return stream_landing(spark, f"{data_dir}/{table_name}.parquet", table_name)


def _create_stream_reader(
    spark: SparkSession, max_files: int | None
) -> DataStreamReader:
    # By default, Spark skips new files that are more than a week older than the latest one.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return reader.option("maxFilesPerTrigger", max_files) if max_files else reader


def _to_glob_pattern(spark: SparkSession, path: str) -> str:
    """Wrap a file name in braces, since the streaming file source only accepts a directory or a glob."""
    if files.is_dir(spark, path) or not files.get_last_matching_name(spark, path):
        return path
    parent_dir, _, file_name = files.qualify_path(spark, path).rpartition("/")
    return f"{parent_dir}/{{{file_name}}}"

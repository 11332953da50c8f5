"""Entry points for the daily country loads."""

from __future__ import annotations

from pyspark.sql import SparkSession

from martsmith.plans.countries import load
from martsmith.sources.inputs import stream_responses
from martsmith.streaming.batches import Progress, load_new_files


def append_countries(
    spark: SparkSession, landing: str, warehouse: str, json_files: bool = False
) -> int:
    """Append newly landed country responses, skipping any already loaded, and return the number of rows added."""
    loads_table = load.CountryTables.at(spark, warehouse).loads.create_if_missing()
    responses = stream_responses(spark, landing, "country_responses", json_files)
    stream_config = Progress.through(landing, loads_table)
    return sum(
        load_new_files(
            responses,
            lambda batch_df: load.append_countries(batch_df, loads_table).count(),
            stream_config,
        )
    )


def upsert_countries(
    spark: SparkSession, landing: str, warehouse: str, json_files: bool = False
) -> None:
    """Merge newly landed country responses into one current row per country code."""
    tables = load.CountryTables.at(spark, warehouse)
    responses = stream_responses(spark, landing, "country_responses", json_files)
    stream_config = Progress.through(landing, tables.current.create_if_missing())
    load_new_files(
        responses,
        lambda batch_df: load.upsert_countries(batch_df, tables),
        stream_config,
    )

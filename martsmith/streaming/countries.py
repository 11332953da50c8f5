"""Streaming ingestion of country responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from martsmith.plans.countries.load import append_countries
from martsmith.sources.feeds import filter_successful_responses
from martsmith.sources.tables import Table
from martsmith.streaming.batches import Progress, for_each_batch


def start_countries_stream(
    responses_df: DataFrame, loads_table: Table, config: Progress
) -> StreamingQuery:
    """Append each successful response once. Replays and duplicates of already loaded responses are skipped."""
    loads_table.create_if_missing()
    return for_each_batch(
        filter_successful_responses(responses_df),
        lambda batch_df, _: append_countries(batch_df, loads_table),
        config,
    )

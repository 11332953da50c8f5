"""Market job entry points. ``run_time`` defaults to the current time and sets ``inserted_at`` on new rates."""

from __future__ import annotations

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

from martsmith.operators.quality import require_passing
from martsmith.plans.market import checks, load, tables
from martsmith.plans.market.tables import MarketTables
from martsmith.sources.inputs import read_input, read_landing, stream_responses
from martsmith.streaming.batches import Progress, load_new_files


def load_market(
    spark: SparkSession,
    landing: str,
    warehouse: str,
    json_files: bool = False,
    run_time: datetime | None = None,
) -> int:
    """Load newly landed market responses through staging into the fact table and return the upserted row count."""
    market_tables = MarketTables.at(spark, warehouse).create_if_missing()
    responses = stream_responses(spark, landing, "market_responses", json_files)
    load_batch = partial(
        load.load_market, tables=market_tables, run_time=run_time or datetime.now(UTC)
    )
    return sum(
        load_new_files(
            responses, load_batch, Progress.through(landing, market_tables.staging)
        )
    )


def replay_market(
    spark: SparkSession,
    warehouse: str,
    snapshot: datetime,
    run_time: datetime | None = None,
) -> int:
    """Replay one snapshot from staging into the fact table and return the upserted row count."""
    return load.replay_snapshot(
        MarketTables.at(spark, warehouse), lit(snapshot), run_time or datetime.now(UTC)
    )


def catch_up_market(
    spark: SparkSession, warehouse: str, run_time: datetime | None = None
) -> int:
    """Backfill valid staged records missing from the fact table and return the inserted row count."""
    return load.backfill_missing_rates(
        MarketTables.at(spark, warehouse), run_time or datetime.now(UTC)
    ).count()


def import_rates(spark: SparkSession, landing: str, warehouse: str) -> None:
    """Import externally loaded rates, overwriting the daily partitions they cover."""
    tables.import_rates(
        MarketTables.at(spark, warehouse).fact,
        read_landing(spark, landing, "coin_rates"),
    )


def check_market(spark: SparkSession, data: str) -> None:
    """Validate the rate fact table. The job fails if any error-level check fails."""
    require_passing(
        checks.build_constraint_report(read_input(spark, data, "coin_rates"))
    )

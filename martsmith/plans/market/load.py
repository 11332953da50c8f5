"""Load market data, and repair the fact table from staging by replay or backfill.

Every step is an upsert that commits all its daily partitions atomically. It looks up the batch's keys within
the batch's time range, appends new keys, and rewrites only the earlier writes that contain a matching key.
Steps are idempotent, and running batches out of order produces the same tables.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from martsmith.operators.skew import is_broadcastable
from martsmith.operators.upsert import upsert
from martsmith.plans.market.records import (
    parse_feed_records,
    get_rejected_records,
    parse_staged_records,
    get_valid_rates,
)
from martsmith.plans.market.tables import (
    KEY_COLUMNS,
    MarketTables,
    SnapshotRange,
    between,
)
from martsmith.session import materialize, scratch_scope, run_concurrently
from martsmith.sources.feeds import RECORD_ORDER
from martsmith.sources.tables import Table

# Value of the fact table's source column for rows loaded from the feed.
FEED_SOURCE = "coingecko"

# A daily partition is compacted once the next day starts, or earlier if it accumulates too many batches.
_FOLDERS_OF_A_CLOSED_DAY = 16
_MAX_OPEN_DAY_FOLDERS = 500

log = logging.getLogger(__name__)


def load_market(responses: DataFrame, tables: MarketTables, run_time: datetime) -> int:
    """Load landed responses into the staging, fact and quarantine tables and return the number of rates upserted.

    ``run_time`` sets ``inserted_at`` on new fact rows. If the load is interrupted at any point,
    retrying the same call completes it.
    """
    tables.create_if_missing()
    with scratch_scope():
        records = materialize(parse_feed_records(responses), "market-records")
        span = SnapshotRange.of(records)
        if not span.days:
            return 0
        stage_records(records, tables.staging, span)
        promote = partial(_promote_to_fact, records, tables.fact, run_time, span)
        quarantine = partial(quarantine_records, records, tables.quarantine, span)
        upserted_count, _ = run_concurrently(
            responses.sparkSession, [promote, quarantine]
        )
    log.info("Upserted %d rates into %s", upserted_count, tables.fact.path)
    return upserted_count


def stage_records(
    records: DataFrame, staging: Table, span: SnapshotRange | None = None
) -> None:
    """Upsert the latest record per coin and minute into staging, valid or not, keeping the earliest fetch time."""
    updates = records.withColumn("inserted_at", col("fetched_at")).select(
        *staging.schema.names
    )
    _upsert(
        staging,
        updates,
        span,
        KEY_COLUMNS,
        order_by=RECORD_ORDER,
        least=["inserted_at"],
    )


def upsert_rates(
    rates: DataFrame, fact: Table, span: SnapshotRange | None = None
) -> DataFrame:
    """Upsert and return the latest rate per coin and minute, preserving existing ``source`` and ``inserted_at``."""
    order_by = ["fetched_at", "response_id"]
    return _upsert(
        fact,
        rates,
        span,
        KEY_COLUMNS,
        order_by=order_by,
        insert_only=["source", "inserted_at"],
    )


def quarantine_records(
    records: DataFrame, quarantine: Table, span: SnapshotRange | None = None
) -> None:
    """Upsert invalid records into the quarantine table, one row each, with their reject reason."""
    _upsert(
        quarantine, get_rejected_records(records), span, ["response_id", "record_no"]
    )


def replay_snapshot(tables: MarketTables, snapshot: Column, run_time: datetime) -> int:
    """Replay one snapshot from staging into the fact table and return the number of rates upserted."""
    staged = between(tables.staging.read(), snapshot, snapshot)
    with scratch_scope():
        records = materialize(parse_staged_records(staged), "market-records")
        return _promote_to_fact(
            records, tables.fact, run_time, SnapshotRange.of(records)
        )


def backfill_missing_rates(tables: MarketTables, run_time: datetime) -> DataFrame:
    """Insert and return the valid staged rows whose keys are missing from the fact table."""
    fact = tables.fact.create_if_missing()
    # Anti-join on the keys first, so JSON is parsed only for the few missing rows.
    existing = fact.read(tables.staging.partitions())
    missing = tables.staging.read().join(existing, list(KEY_COLUMNS), "left_anti")
    return fact.append(fact_rows(parse_staged_records(missing), run_time))


def fact_rows(records: DataFrame, run_time: datetime) -> DataFrame:
    """Return the valid records with the default ``source`` and ``inserted_at`` values for new fact rows."""
    return get_valid_rates(records).withColumns(
        {"source": lit(FEED_SOURCE), "inserted_at": lit(run_time)}
    )


def _promote_to_fact(
    records: DataFrame, fact: Table, run_time: datetime, span: SnapshotRange
) -> int:
    return upsert_rates(fact_rows(records, run_time), fact, span).count()


def _upsert(
    table: Table,
    updates: DataFrame,
    span: SnapshotRange | None,
    key: Sequence[str],
    **merge_rules: Sequence[str],
) -> DataFrame:
    """Upsert ``updates`` into ``table``, compact it, and return the upserted rows.

    If ``span`` is given, the updates must fall within it and be cheap to read. Otherwise they are computed only once.
    """
    with scratch_scope():
        if span is None and table.partitions():
            updates = materialize(updates, "updates")
            span = SnapshotRange.of(updates)
        days, range_filter = span or (None, lit(True))
        keys = updates.select(*key)
        keys = keys if is_broadcastable(keys) else keys.distinct()
        upserted = table.revise(
            lambda existing: upsert(existing, updates, key, **merge_rules),
            keys,
            list(key),
            range_filter,
            days,
        )
    table.compact(_FOLDERS_OF_A_CLOSED_DAY, _MAX_OPEN_DAY_FOLDERS)
    return upserted

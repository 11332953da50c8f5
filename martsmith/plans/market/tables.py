"""Market table definitions. All tables are partitioned by the snapshot's UTC date."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    lit,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.types import LongType, TimestampType

from martsmith.functions.times import HOUR, shifted, utc_date
from martsmith.sources.schemas import COIN_RATES
from martsmith.sources.tables import Partitioning, Table

KEY_COLUMNS = ("coin_id", "snapshot_ts")
RATE_COLUMNS = tuple(COIN_RATES.stored_schema.names)

_STAGING_COLUMNS = """
    coin_id string not null, snapshot_ts timestamp not null, symbol string, name string, raw string not null,
    response_id bigint not null, record_no int not null, inserted_at timestamp not null,
    fetched_at timestamp not null"""
_QUARANTINE_COLUMNS = """
    response_id bigint not null, record_no int not null, coin_id string not null,
    snapshot_ts timestamp not null, reject_reason string not null, raw string not null"""


@dataclass(frozen=True)
class MarketTables:
    """The raw staging, rate fact and quarantine tables.

    The fact table also stores each row's source ``fetched_at`` and ``response_id``, so that a
    late-arriving response cannot overwrite a newer one. Both are null for imported rows.
    """

    staging: Table
    fact: Table
    quarantine: Table

    @classmethod
    def at(cls, spark: SparkSession, warehouse_dir: str) -> MarketTables:
        """Return handles to the tables in a warehouse directory, whether or not they exist yet."""
        partitioning = Partitioning("snapshot_date", utc_date(col("snapshot_ts")))
        sort_columns = ("snapshot_ts", "coin_id")
        fact_schema = COIN_RATES.stored_schema.add("fetched_at", TimestampType()).add(
            "response_id", LongType()
        )
        return cls(
            staging=Table(
                spark,
                f"{warehouse_dir}/rate_staging",
                _STAGING_COLUMNS,
                partitioning,
                sort_columns,
            ),
            fact=Table(
                spark,
                f"{warehouse_dir}/{COIN_RATES.name}",
                fact_schema,
                partitioning,
                sort_columns,
            ),
            quarantine=Table(
                spark,
                f"{warehouse_dir}/rate_quarantine",
                _QUARANTINE_COLUMNS,
                partitioning,
            ),
        )

    def create_if_missing(self) -> MarketTables:
        """Create any tables that do not exist yet."""
        for table in (self.staging, self.fact, self.quarantine):
            table.create_if_missing()
        return self


class SnapshotRange(NamedTuple):
    """The UTC dates of a set of snapshots, and a predicate covering their inclusive timestamp range."""

    days: list[str]
    within: Column

    @classmethod
    def of(cls, df: DataFrame) -> SnapshotRange:
        """Compute the ``snapshot_ts`` range of ``df``. The bounds are literals, which enables file skipping."""
        snapshot_ts = col("snapshot_ts")
        days, *bounds = df.agg(
            collect_set(utc_date(snapshot_ts).cast("string")),
            unix_micros(F.min(snapshot_ts)),
            unix_micros(F.max(snapshot_ts)),
        ).first()
        return cls(
            days,
            snapshot_ts.between(
                *(timestamp_micros(lit(bound).cast("long")) for bound in bounds)
            ),
        )


def to_imported_fact_rows(rates: DataFrame) -> DataFrame:
    """Convert externally loaded rates to fact rows with null ``fetched_at`` and ``response_id``."""
    return rates.withColumns(
        {
            "fetched_at": lit(None).cast("timestamp"),
            "response_id": lit(None).cast("long"),
        }
    )


def import_rates(fact: Table, rates: DataFrame) -> None:
    """Write externally loaded rates, overwriting only the date partitions they cover."""
    fact.replace_partitions(to_imported_fact_rows(rates))


def filter_since(df: DataFrame, start_ts: Column) -> DataFrame:
    """Filter to snapshots at or after ``start_ts``, pruning earlier partitions of a stored table."""
    if "snapshot_date" in df.columns:
        df = df.filter(col("snapshot_date") >= utc_date(start_ts))
    return df.filter(col("snapshot_ts") >= start_ts)


def between(df: DataFrame, start_ts: Column, end_ts: Column) -> DataFrame:
    """Filter to snapshots in an inclusive range, pruning a stored table's partitions outside it."""
    if "snapshot_date" in df.columns:
        df = df.filter(col("snapshot_date") <= utc_date(end_ts))
    return filter_since(df, start_ts).filter(col("snapshot_ts") <= end_ts)


def get_latest_snapshot_ts(rates: DataFrame) -> Column:
    """Return the maximum ``snapshot_ts`` as a literal to enable file skipping, or null for empty input."""
    latest_micros = rates.agg(unix_micros(F.max("snapshot_ts"))).first()[0]
    return timestamp_micros(lit(latest_micros).cast("long"))


def summarize_by_day(stored_rates: DataFrame) -> DataFrame:
    """Summarize each date partition of the fact table, to verify that a write lost no data."""
    is_late = col("inserted_at") > shifted(col("snapshot_ts"), HOUR)
    return stored_rates.groupBy("snapshot_date").agg(
        count("*").alias("row_count"),
        count_distinct("coin_id").alias("coin_count"),
        F.min("snapshot_ts").alias("first_ts"),
        F.max("snapshot_ts").alias("last_ts"),
        F.sum("price").alias("price_sum"),
        count_if(is_late).alias("late_rows"),
    )

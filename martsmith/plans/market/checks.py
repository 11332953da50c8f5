"""Data quality checks for the rate fact table: constraints and reconciliation with staging."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lower, struct, when

from martsmith.functions.times import MINUTE, floor_instant, utc_date
from martsmith.operators.quality import (
    WARN,
    RowCheck,
    check_report,
    declared_row_checks,
    unique,
)
from martsmith.plans.market.records import NUMBER_FIELDS, parse_staged_records
from martsmith.plans.market.tables import KEY_COLUMNS
from martsmith.sources.schemas import COIN_RATES


def build_constraint_report(rates: DataFrame) -> DataFrame:
    """Return one row per check on the fact table: key uniqueness, required columns and validation rules.

    A price can be rounded to 0 and the feed can report a wrong range, so those two rules only warn.
    """
    checks = [
        unique(*KEY_COLUMNS),
        *declared_row_checks(COIN_RATES),
        *(
            RowCheck("not_empty", name, col(name) == "")
            for name in ("coin_id", "symbol", "name")
        ),
        RowCheck(
            "whole_minute",
            "snapshot_ts",
            col("snapshot_ts") != floor_instant(col("snapshot_ts"), MINUTE),
        ),
        RowCheck("positive", "price", col("price") <= 0, WARN),
        RowCheck(
            "within_24h_range",
            "price",
            ~col("price").between(col("low_24h"), col("high_24h")),
            WARN,
        ),
    ]
    return check_report([(COIN_RATES.name, rates, checks)])


def reconcile_staging_with_fact(staged: DataFrame, rates: DataFrame) -> DataFrame:
    """Count staged rows per UTC day that are invalid, missing from the fact table, different or equal.

    Fix missing rows with the catch-up job, and different rows by replaying their snapshots.
    """
    values = struct("symbol", "name", *NUMBER_FIELDS)
    records = parse_staged_records(staged).withColumn("symbol", lower("symbol"))
    outcome = (
        when(col("reject_reason").isNotNull(), "invalid")
        .when(col("in_fact").isNull(), "missing")
        .when(col("in_fact") == col("in_staging"), "equal")
        .otherwise("different")
    )
    return (
        records.select(*KEY_COLUMNS, "reject_reason", values.alias("in_staging"))
        .join(
            rates.select(*KEY_COLUMNS, values.alias("in_fact")),
            list(KEY_COLUMNS),
            "left",
        )
        .groupBy(
            utc_date(col("snapshot_ts")).alias("snapshot_date"),
            outcome.alias("outcome"),
        )
        .agg(
            count("*").alias("row_count"),
            F.min("snapshot_ts").alias("first_ts"),
            F.max("snapshot_ts").alias("last_ts"),
        )
    )


def trace_keys(staged: DataFrame, fact: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Return each staged key with its raw record, fact response id and price, and quarantined record count."""
    join_keys = list(KEY_COLUMNS)
    return (
        staged.select(*join_keys, col("response_id").alias("staged_response_id"), "raw")
        .join(
            fact.select(
                *join_keys, col("response_id").alias("fact_response_id"), "price"
            ),
            join_keys,
            "left",
        )
        .join(
            quarantine.groupBy(*join_keys).agg(count("*").alias("quarantined")),
            join_keys,
            "left",
        )
        .fillna({"quarantined": 0})
    )

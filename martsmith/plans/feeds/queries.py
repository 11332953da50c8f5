"""Monitoring queries over raw feed responses, before they are loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from martsmith.plans.countries.records import NAME_PATH
from martsmith.plans.feeds.monitoring import (
    audit_responses,
    summarize_daily_health,
    profile_fields,
)
from martsmith.plans.market.records import ID_PATH
from martsmith.session import configure_session
from martsmith.sources.inputs import read_input


def _read_responses(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_input(configure_session(spark), data_dir, table)


def feed_response_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each landed response of both feeds can be loaded, and if not, why.

    Returns one row per response with its number of ``copies``. The ``outcome`` is 'request_failed', 'not_json',
    'not_a_list', 'empty', 'bad_record' if any record is missing its id or name, or 'ok'.
    """

    def audit_feed(feed: str, table: str, required_path: str) -> DataFrame:
        return audit_responses(
            _read_responses(spark, data_dir, table), required_path
        ).select(lit(feed).alias("feed"), "*")

    return audit_feed("market", "market_responses", ID_PATH).union(
        audit_feed("countries", "country_responses", NAME_PATH)
    )


def feed_daily_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily health metrics per feed: failures, malformed responses, redeliveries and record counts."""
    return summarize_daily_health(feed_response_audit(spark, data_dir))


def market_payload_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the market feed's fields and JSON types by day to detect schema drift.

    No schema is assumed, so added fields, removed fields and numbers sent as strings show up
    here first. ``share`` is relative to all records of that UTC day.
    """
    return profile_fields(_read_responses(spark, data_dir, "market_responses"))


def countries_payload_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the country feed's fields and JSON types by day to detect schema drift."""
    return profile_fields(_read_responses(spark, data_dir, "country_responses"))

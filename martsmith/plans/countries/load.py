"""Country loads: append every record, or upsert one current row per country code."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from martsmith.functions.times import month_of, utc_date
from martsmith.operators.joins import join_dimension
from martsmith.operators.skew import ensure_parallelism
from martsmith.operators.upsert import upsert
from martsmith.plans.countries.records import parse_country_records
from martsmith.session import materialize, persisted
from martsmith.sources import feeds
from martsmith.sources.tables import Partitioning, Table

_RECORD_SCHEMA = """
    response_id bigint not null, record_no int not null, fetched_at timestamp not null, name string not null,
    cca2 string, cca3 string, region string, subregion string, population bigint"""


@dataclass(frozen=True)
class CountryTables:
    """Tables for all loaded records, the current row per country code, and quarantined records without a code."""

    loads: Table
    current: Table
    quarantine: Table

    @classmethod
    def at(cls, spark: SparkSession, warehouse: str) -> CountryTables:
        """Return the tables in a warehouse directory, whether or not they exist yet."""
        by_month = Partitioning("load_month", month_of(utc_date(col("fetched_at"))))
        return cls(
            loads=Table(spark, f"{warehouse}/country_loads", _RECORD_SCHEMA, by_month),
            current=Table(
                spark,
                f"{warehouse}/countries",
                f"{_RECORD_SCHEMA}, first_seen timestamp not null",
            ),
            quarantine=Table(
                spark, f"{warehouse}/country_quarantine", _RECORD_SCHEMA, by_month
            ),
        )


def append_countries(responses: DataFrame, loads_table: Table) -> DataFrame:
    """Append the records of all responses not yet loaded in a single commit, and return them.

    The table has no primary key, so a country is repeated with every response. Each row stores its
    response ID, which makes the load idempotent under retries and redelivered responses.
    """
    new_responses = feeds.filter_successful_responses(responses)
    if loads_table.create_if_missing().partitions():
        new_responses = join_dimension(
            new_responses,
            _find_loaded_response_ids(new_responses, loads_table),
            "response_id",
            "left_anti",
        )
    appended = loads_table.append(
        parse_country_records(
            ensure_parallelism(feeds.deduplicate_responses(new_responses))
        )
    )
    loads_table.compact()
    return appended


def upsert_countries(responses: DataFrame, tables: CountryTables) -> None:
    """Upsert the latest record for each country code, regardless of the order in which responses are loaded."""
    upsert_latest = partial(
        upsert, key=["cca3"], order_by=feeds.RECORD_ORDER, least=["first_seen"]
    )
    has_code = col("cca3").isNotNull()
    with persisted(parse_country_records(ensure_parallelism(responses))) as records:
        valid_records = records.filter(has_code).withColumn(
            "first_seen", col("fetched_at")
        )
        tables.current.create_if_missing().merge(valid_records, upsert_latest)
        tables.quarantine.merge(
            records.filter(~has_code), partial(upsert, key=["response_id", "record_no"])
        )


def _find_loaded_response_ids(responses: DataFrame, loads_table: Table) -> DataFrame:
    """Return the already loaded IDs in ``responses``. IDs that increase over time let the scan skip older files."""
    response_ids = responses.select("response_id").distinct()
    min_id, max_id = responses.agg(F.min("response_id"), F.max("response_id")).first()
    first_records = loads_table.read().filter(
        (col("record_no") == 1) & col("response_id").between(min_id, max_id)
    )
    return materialize(
        first_records.select("response_id").join(
            response_ids, "response_id", "left_semi"
        ),
        "loaded-ids",
    )

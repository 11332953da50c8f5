"""Run the country jobs on a directory of input tables. Output tables are written to scratch space."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from martsmith.operators.skew import ensure_parallelism
from martsmith.plans.countries import load, reports
from martsmith.plans.countries.records import (
    ATTRIBUTE_COLUMNS,
    COUNTRY_COLUMNS,
    parse_country_records,
)
from martsmith.session import configure_session, create_scratch_dir
from martsmith.sources.inputs import read_input


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(configure_session(spark), data_dir, "country_responses")


def _create_scratch_tables(spark: SparkSession) -> load.CountryTables:
    return load.CountryTables.at(spark, create_scratch_dir(spark, "countries"))


def countries_daily_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flattened country table after appending each landed response exactly once.

    The table has no primary key, so each country is repeated with every response. A response is loaded only if
    it is a JSON array in which every record has a common name; the other fields are optional.
    """
    loads_table = _create_scratch_tables(spark).loads
    load.append_countries(_read_responses(spark, data_dir), loads_table)
    return loads_table.read().select(*COUNTRY_COLUMNS)


def countries_keyed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one current row per country code, with its first-seen and last-seen timestamps.

    Unlike the append-only table, this can be summed without double counting. The most recently fetched
    record supplies all values, and records without a code are quarantined.
    """
    tables = _create_scratch_tables(spark)
    load.upsert_countries(_read_responses(spark, data_dir), tables)
    return tables.current.read().select(
        "cca3", *ATTRIBUTE_COLUMNS, "first_seen", col("fetched_at").alias("last_seen")
    )


def countries_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an SCD Type 2 history with validity periods, built from the repeated loads.

    A country code gets a new version whenever its name, two-letter code, region, subregion or population
    differs from the previous record. The current version has a null ``valid_to``.
    """
    return reports.build_change_history(
        parse_country_records(ensure_parallelism(_read_responses(spark, data_dir)))
    )


def countries_population_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current country count, population and share of world population by region and subregion.

    Each country code is counted once, using its latest record. ``level`` is 0 for the world, 1 for a region
    and 2 for a subregion.
    """
    return reports.build_population_rollup(
        parse_country_records(ensure_parallelism(_read_responses(spark, data_dir)))
    )

"""JDBC round-trip tests against a database embedded in the Spark JVM."""

from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col

from martsmith.sources.database import (
    DatabaseTable,
    get_configured_database,
    require_database,
)
from tests.databases import create_embedded_database
from tests.odd_rows import DST_GAP_TIME
from tests.rows import create_df, get_physical_plan, values, parse_naive_datetime

SCHEMA = "id bigint not null, text string, price decimal(12,2), at timestamp_ntz"
ROWS = [
    (-(2**63), None, None, None),
    (0, "", Decimal("0.00"), DST_GAP_TIME),
    (
        1,
        " Ü'🍕 ",
        Decimal("-9999999999.99"),
        parse_naive_datetime("1582-10-10 00:00:00.000001"),
    ),
    (
        2**63 - 1,
        "x" * 40_000,
        Decimal("0.01"),
        parse_naive_datetime("2025-11-02 01:30"),
    ),
]


@pytest.fixture
def table(spark):
    return DatabaseTable(
        spark, create_embedded_database(spark), "things", SCHEMA, key="id"
    ).create_if_missing()


def test_append_missing_round_trips_rows_without_duplicates(spark, table):
    assert values(table.read()) == []
    table.append_missing(create_df(spark, SCHEMA, ROWS[:2]))
    table.create_if_missing().append_missing(create_df(spark, SCHEMA, ROWS))
    assert values(table.read()) == ROWS


def test_read_is_partitioned_and_pushes_down_filters(spark, table):
    table.append_missing(create_df(spark, SCHEMA, [(row_id,) for row_id in range(100)]))
    filtered_df = table.read().filter(col("id") >= 90)
    assert filtered_df.count() == 10
    assert "numPartitions=4" in get_physical_plan(
        filtered_df
    ) and "GreaterThanOrEqual(id,90)" in get_physical_plan(filtered_df)


def test_database_rejects_duplicate_keys(spark, table):
    with pytest.raises(Exception, match="duplicate key"):
        table.append_missing(create_df(spark, SCHEMA, [(1, "one"), (1, "other")]))
    assert values(table.read()) == []


def test_retry_skips_rows_committed_before_failure(spark, table, monkeypatch):
    original_jdbc = DataFrameWriter.jdbc

    def fail_after_partial_commit(_, *jdbc_args):
        monkeypatch.undo()
        original_jdbc(create_df(spark, "id bigint", [ROWS[0][:1]]).write, *jdbc_args)
        raise PySparkException("lost on purpose")

    monkeypatch.setattr(DataFrameWriter, "jdbc", fail_after_partial_commit)
    table.append_missing(create_df(spark, SCHEMA, ROWS))
    assert values(table.read()) == ROWS


def test_url_and_credentials_are_read_from_config_and_hidden_from_repr(spark, settings):
    with pytest.raises(RuntimeError, match="spark.martsmith.database.url"):
        require_database(spark)
    # The URL and password are dummy test values.
    settings("spark.martsmith.database.url", "jdbc:postgresql://example.invalid/shop")
    settings("spark.martsmith.database.password", "made-up")
    database = get_configured_database(spark)
    assert database.properties == {"password": "made-up"}
    assert "made-up" not in repr(database) and "example" not in repr(database)

"""Test the market load, replay and backfill. All response bodies, including malformed ones, are synthetic."""

import json
from datetime import UTC, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from martsmith.plans.feeds.monitoring import audit_responses
from martsmith.plans.market import checks, load
from martsmith.plans.market.records import ID_PATH, parse_feed_records
from martsmith.plans.market.statistics import (
    STATS_VIEW,
    publish_stats_24h,
    compute_stats_24h,
)
from martsmith.plans.market.tables import MarketTables, between, import_rates
from tests.faults import fail_before_commit
from tests.rows import (
    make_coin_record,
    create_df,
    get_physical_plan,
    make_response_row,
    utc,
    values,
)

NOON, IMPORTED, FIRST_RUN, SECOND_RUN = map(
    utc, ["2025-07-05 12:00", "2025-07-06", "2025-07-08", "2025-07-09"]
)


def make_rate_row(coin_id, snapshot_ts, price):
    return (
        coin_id,
        snapshot_ts,
        "old",
        "Old",
        Decimal(price),
        Decimal(1000),
        *[None] * 5,
        "import",
        IMPORTED,
    )


def create_responses_df(spark, *responses):
    return create_df(spark, "market_responses", responses)


def read_prices(tables):
    return values(tables.fact.read(), "coin_id", "snapshot_ts", "price")


@pytest.fixture
def tables(spark, warehouse):
    tables = MarketTables.at(spark, warehouse)
    import_rates(
        tables.fact, create_df(spark, "coin_rates", [make_rate_row("known", NOON, 1)])
    )
    return tables


def test_upsert_overwrites_all_columns_except_source_and_inserted_at(spark, tables):
    responses = create_responses_df(
        spark,
        make_response_row(
            1,
            "2025-07-05 12:00:59",
            [make_coin_record("known", 2, symbol="KÖ"), make_coin_record("new", 3)],
        ),
    )
    assert load.load_market(responses, tables, FIRST_RUN) == 2
    assert values(
        tables.fact.read(),
        "coin_id",
        "symbol",
        "price",
        "market_cap",
        "source",
        "inserted_at",
    ) == [
        ("known", "kö", 2, None, "import", IMPORTED),
        ("new", "sym", 3, None, load.FEED_SOURCE, FIRST_RUN),
    ]


def test_load_recovers_from_failure_and_is_idempotent(spark, tables):
    responses = create_responses_df(
        spark,
        make_response_row(
            1,
            "2025-07-05 12:00",
            [
                make_coin_record("known", 2),
                make_coin_record("new", 3),
                make_coin_record("bad", 0),
            ],
        ),
    )
    with fail_before_commit("coin_rates"):
        load.load_market(responses, tables, FIRST_RUN)
    assert tables.staging.read().count() == 3 and read_prices(tables) == [
        ("known", NOON, 1)
    ]

    load.load_market(responses, tables, FIRST_RUN)
    rows_after_retry = [
        values(table.read())
        for table in (tables.staging, tables.fact, tables.quarantine)
    ]
    load.load_market(responses, tables, SECOND_RUN)
    assert read_prices(tables) == [("known", NOON, 2), ("new", NOON, 3)]
    assert [
        values(table.read())
        for table in (tables.staging, tables.fact, tables.quarantine)
    ] == rows_after_retry


def test_late_arriving_response_does_not_overwrite_newer_data(spark, tables):
    load.load_market(
        create_responses_df(
            spark,
            make_response_row(1, "2025-07-05 12:00:30", [make_coin_record("known", 2)]),
        ),
        tables,
        FIRST_RUN,
    )
    load.load_market(
        create_responses_df(
            spark,
            make_response_row(2, "2025-07-05 12:00:10", [make_coin_record("known", 3)]),
        ),
        tables,
        SECOND_RUN,
    )
    assert read_prices(tables) == [("known", NOON, 2)]
    assert values(tables.staging.read(), "response_id", "inserted_at") == [
        (1, utc("2025-07-05 12:00:10"))
    ]


def test_empty_or_all_invalid_input_does_not_rewrite_fact_files(spark, tables):
    original_files = tables.fact.read().inputFiles()
    invalid = create_responses_df(
        spark,
        make_response_row(1, "2025-07-05 12:00", [make_coin_record("known", -1)]),
        make_response_row(2, "2025-07-05", "<html>"),
    )
    assert [
        load.load_market(responses, tables, FIRST_RUN)
        for responses in (create_responses_df(spark), invalid)
    ] == [0, 0]
    assert tables.fact.read().inputFiles() == original_files


def test_replay_and_backfill_resolve_reconciliation_mismatches(spark, tables):
    def get_reconciliation_counts():
        return values(
            checks.reconcile_staging_with_fact(
                tables.staging.read(), tables.fact.read()
            ),
            "outcome",
            "row_count",
        )

    noon_response = make_response_row(
        1, "2025-07-05 12:00", [make_coin_record("known", 2)]
    )
    later_response = make_response_row(2, "2025-07-05 12:01", [make_coin_record("new")])
    load.stage_records(
        parse_feed_records(create_responses_df(spark, noon_response, later_response)),
        tables.staging,
    )
    assert get_reconciliation_counts() == [("different", 1), ("missing", 1)]

    assert load.replay_snapshot(tables, lit(utc("2025-07-05 11:59")), FIRST_RUN) == 0
    assert load.replay_snapshot(tables, lit(NOON), FIRST_RUN) == 1
    assert values(tables.fact.read(), "price", "inserted_at") == [(2, IMPORTED)]

    assert values(load.backfill_missing_rates(tables, FIRST_RUN), "coin_id") == [
        ("new",)
    ]
    assert values(load.backfill_missing_rates(tables, SECOND_RUN)) == []
    assert get_reconciliation_counts() == [("equal", 2)]


def test_parsing_preserves_precision_and_keeps_last_value_of_duplicate_key(spark):
    body = '[{"id":"x","id":"y","symbol":"s","name":"n","current_price":123456789012.123456785,"more":{"a":[1.10]}}]'
    records = parse_feed_records(
        create_responses_df(spark, make_response_row(1, "2025-07-05", body))
    )
    [(coin_id, price, raw)] = values(records, "coin_id", "price", "raw")
    assert (coin_id, price) == ("y", Decimal("123456789012.12345679"))
    assert [json.loads(raw, parse_float=Decimal)] == json.loads(
        body, parse_float=Decimal
    )


def test_only_strict_json_is_accepted(spark):
    bodies = [
        '[{"id":NaN}]',
        '[{"id":"x"},]',
        "[{'id':'x'}]",
        '[{"id":"x"}][]',
        '[{"id":"x"}],[]',
        '[{"id":"x"}]]',
    ]
    responses = create_responses_df(
        spark,
        *(
            make_response_row(response_id, "2025-07-05", body)
            for response_id, body in enumerate(bodies)
        ),
    )
    assert values(audit_responses(responses, ID_PATH), "outcome") == [
        ("not_json",)
    ] * len(bodies)


def test_time_range_filter_prunes_date_partitions(spark, tables):
    plan = get_physical_plan(between(tables.fact.read(), lit(NOON), lit(NOON)))
    partition_filters = plan.partition("PartitionFilters")[2].partition(
        "PushedFilters"
    )[0]
    assert ">= 2025-07-05" in partition_filters and "<= 2025-07-05" in partition_filters


def test_24h_window_includes_start_and_has_no_upper_bound(spark):
    start = NOON - timedelta(hours=24)
    rows = [
        make_rate_row("x", start - timedelta(microseconds=1), 100),
        make_rate_row("x", start, 1),
        make_rate_row("x", IMPORTED, 3),
    ]
    stats = compute_stats_24h(create_df(spark, "coin_rates", rows), lit(NOON))
    assert values(stats) == [("x", "old", "Old", IMPORTED, 3, 2.0, 1, 3, 50)]


def test_stats_view_defaults_to_current_time_and_can_be_replaced(spark):
    rates = create_df(
        spark,
        "coin_rates",
        [
            make_rate_row("stale", utc("2001-01-01"), 1),
            make_rate_row("fresh", datetime.now(UTC), 1),
        ],
    )
    publish_stats_24h(rates)
    assert values(spark.table(STATS_VIEW), "coin_id") == [("fresh",)]
    publish_stats_24h(rates, lit(utc("2001-01-01")))
    assert spark.table(STATS_VIEW).count() == 2

"""Test incremental market loads and the views published to other sessions. All responses are synthetic."""

import json
import os
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from martsmith import warehouse as warehouse_jobs
from martsmith.plans.market import jobs, load
from martsmith.plans.market.statistics import publish_rate_views, compute_stats_24h
from martsmith.plans.market.tables import MarketTables, import_rates
from martsmith.sources.inputs import read_input
from martsmith.sources.views import create_scratch_database
from martsmith.streaming import jobs as streams
from tests.faults import fail_after_commit
from tests.rows import (
    make_coin_record,
    create_df,
    get_physical_plan,
    make_response_row,
    utc,
    values,
    write_parquet_file,
)


def write_response_file(directory, response_id, fetched_at, *records):
    write_parquet_file(
        directory / f"{response_id}.parquet",
        "market_responses",
        [make_response_row(response_id, fetched_at, list(records))],
    )


def list_data_files(*tables):
    return {
        path for table in tables if table.exists() for path in table.read().inputFiles()
    }


@pytest.mark.parametrize(
    "job", [jobs.load_market, streams.follow_market, streams.follow_rates]
)
def test_incremental_load_preserves_existing_files_and_is_noop_without_new_data(
    spark, tmp_path, warehouse, job
):
    landing = tmp_path / "landing"
    tables = MarketTables.at(spark, warehouse)
    initial_responses = [
        make_response_row(
            n,
            f"2025-07-05 {n // 60:02}:{n % 60:02}",
            [make_coin_record("a"), make_coin_record("bad", 0)],
        )
        for n in range(1439)
    ]
    write_parquet_file(landing / "day.parquet", "market_responses", initial_responses)
    job(spark, str(landing), warehouse)
    output_tables = tables.staging, tables.fact, tables.quarantine
    initial_files = list_data_files(*output_tables)

    for response_id, price in [(2000, 2), (2001, 3)]:
        write_response_file(
            landing,
            response_id,
            "2025-07-05 23:59",
            make_coin_record("a", price),
            make_coin_record("bad", 0),
        )
        job(spark, str(landing), warehouse)
        assert initial_files < list_data_files(*output_tables)
    assert values(tables.fact.read().groupBy("price").count()) == [(1, 1439), (3, 1)]

    paths_before_rerun = set(Path(warehouse).glob("*/data/*"))
    # Corrupt an already processed file so the load fails if it is read again.
    (landing / "day.parquet").write_text("overwritten on purpose")
    job(spark, str(landing), warehouse)
    assert set(Path(warehouse).glob("*/data/*")) == paths_before_rerun


def test_date_partition_is_compacted_when_next_day_starts(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(load, "_FOLDERS_OF_A_CLOSED_DAY", 1)
    tables = MarketTables.at(spark, warehouse)
    dir_counts = []
    for response_id, fetched_at in enumerate(
        ["2025-07-05 01:00", "2025-07-05 02:00", "2025-07-06"]
    ):
        load.load_market(
            create_df(
                spark,
                "market_responses",
                [make_response_row(response_id, fetched_at, [make_coin_record("a")])],
            ),
            tables,
            utc(fetched_at),
        )
        dir_counts.append(
            len(
                {
                    os.path.dirname(path)
                    for path in list_data_files(tables.fact)
                    if "2025-07-05" in path
                }
            )
        )
    assert dir_counts == [1, 2, 1] and tables.fact.read().count() == 3


def test_skips_touched_file_and_loads_late_arriving_file(spark, tmp_path, warehouse):
    landing = tmp_path / "landing"
    landing.mkdir()
    counts = []
    for file_name, mtime in [
        ("first.json", 1_750_000_000),
        ("first.json", 1_760_000_000),
        ("old.json", 1_700_000_000),
    ]:
        (landing / file_name).write_text(json.dumps([make_coin_record("a")]))
        os.utime(landing / file_name, (mtime, mtime))
        counts.append(jobs.load_market(spark, str(landing), warehouse, json_files=True))
    assert counts == [1, 0, 1]


def test_other_session_sees_completed_loads_sorted_by_coin(spark, tmp_path, warehouse):
    landing = tmp_path / "landing"
    database = create_scratch_database(spark)
    reader_session = spark.newSession()
    now = datetime.now(UTC).replace(tzinfo=None).isoformat()

    def read_published_prices():
        return [
            (row.coin_id, row.current_price)
            for row in reader_session.table(f"{database}.coin_stats_24h").collect()
        ]

    write_response_file(landing, 1, now, make_coin_record("m", 1))
    jobs.load_market(spark, str(landing), warehouse)
    warehouse_jobs.views(spark, warehouse, database)
    assert read_published_prices() == [("m", 1)]

    write_response_file(
        landing,
        2,
        now,
        make_coin_record("z", 2),
        make_coin_record("m", 2),
        make_coin_record("a", 2),
    )
    with fail_after_commit("coin_rates"):
        jobs.load_market(spark, str(landing), warehouse)
    assert read_published_prices() == [("m", 1)]
    jobs.load_market(spark, str(landing), warehouse)
    assert (
        read_published_prices() == [("a", 2), ("m", 2), ("z", 2)]
        and reader_session.table(f"{database}.coin_rates").count() == 3
    )


def test_published_stats_match_report_and_prune_older_partitions(
    spark, random_folder, warehouse
):
    rates = read_input(spark, random_folder, "coin_rates")
    fact = MarketTables.at(spark, warehouse).fact
    import_rates(fact, rates)
    _, view = publish_rate_views(
        fact, create_scratch_database(spark), utc("2025-07-05 01:00")
    )
    assert values(spark.table(view)) == values(
        compute_stats_24h(rates, lit(utc("2025-07-05 01:00")))
    )
    assert (
        ">= 2025-07-04"
        in get_physical_plan(spark.table(view))
        .partition("PartitionFilters")[2]
        .partition("PushedFilters")[0]
    )

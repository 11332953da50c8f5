"""End-to-end CLI tests, from landing files to SQL queries over the warehouse."""

import json

import pytest

from martsmith.catalog import QUERIES
from martsmith.cli import main
from tests.databases import create_embedded_database
from tests.odd_rows import COIN_RATES
from tests.rows import (
    make_coin_record,
    make_response_row,
    parse_naive_datetime,
    write_parquet_file,
    write_tables,
)


@pytest.fixture
def run(spark, capsys):
    """Provide a function that runs a CLI command, asserts that it succeeds and returns its stdout."""

    def run_command(command, *flags, **options):
        arguments = [
            arg
            for name, value in options.items()
            for arg in (f"--{name.replace('_', '-')}", str(value))
        ]
        assert main([command, *flags, *arguments], spark) == 0
        return capsys.readouterr().out.strip()

    return run_command


def test_lists_every_query_with_its_description(run):
    assert [
        line.partition(": ")[0] for line in run("list-queries").splitlines()
    ] == list(QUERIES)


def test_loads_replays_and_queries_rates(run, tmp_path, warehouse):
    landing = write_parquet_file(
        tmp_path / "feed.parquet",
        "market_responses",
        [make_response_row(1, "2025-07-05", [make_coin_record("old")])],
    )
    (tmp_path / "now.json").write_text(
        json.dumps([make_coin_record("fresh", 2), make_coin_record("other", 3)])
    )
    assert (
        run("load-market", landing=landing, warehouse=warehouse, run_time="2025-07-08")
        == "1"
    )
    assert (
        run(
            "load-market",
            "--json-files",
            landing=tmp_path / "now.json",
            warehouse=warehouse,
        )
        == "2"
    )
    assert (
        run("replay-market", warehouse=warehouse, snapshot="2025-07-05T02:00+02:00")
        == "1"
    )
    assert run("catch-up-market", warehouse=warehouse) == "0"
    run("check-market", data=warehouse)

    stats_output = run(
        "sql", warehouse=warehouse, statement="SELECT coin_id FROM coin_stats_24h"
    )
    assert "fresh" in stats_output and "old" not in stats_output
    assert "old" in run(
        "query", name="market_latest_rates", data=warehouse, warehouse=warehouse
    )
    assert "market_latest_rates" in run("views", warehouse=warehouse).split()
    assert "coin_rates/data/write_id=" in run("unused-folders", warehouse=warehouse)


def test_imports_rates_upserts_countries_and_seeds_users(run, odd_folder, warehouse):
    run("import-rates", landing=f"{odd_folder}/coin_rates.parquet", warehouse=warehouse)
    run(
        "upsert-countries",
        landing=f"{odd_folder}/country_responses.parquet",
        warehouse=warehouse,
    )
    run("seed-users", warehouse=warehouse)
    count_subqueries = ", ".join(
        f"(SELECT count(*) FROM {name})"
        for name in ("coin_rates", "countries", "app_users")
    )
    assert f"{len(COIN_RATES)} 4 100" in run(
        "sql",
        warehouse=warehouse,
        statement=f"SELECT concat_ws(' ', {count_subqueries})",
    )


def test_builds_refreshes_and_exports_orders(spark, run, tmp_path, warehouse, settings):
    data_dir = write_tables(
        tmp_path / "data",
        orders=[(1, 1, "O", 5.0, parse_naive_datetime("1999-01-01"))],
        lineitem=[(1, 1, 1, 1, 5, 0)],
    )
    assert "fact_date_valid" in run(
        "build-order-marts", data=data_dir, warehouse=warehouse
    )
    run(
        "refresh-order-fact",
        data=data_dir,
        landing=f"{data_dir}/lineitem.parquet",
        warehouse=warehouse,
        batch=1,
    )
    join_sql = "SELECT gross_item_sales_amount FROM order_fact JOIN running_order_fact USING (gross_item_sales_amount)"
    assert "5.00" in run("sql", warehouse=warehouse, statement=join_sql)

    url = create_embedded_database(spark).url
    settings("spark.martsmith.database.url", url)
    run("export-orders", data=data_dir)
    run("seed-database-users", count=3)
    assert [
        spark.read.jdbc(url, table).count() for table in ("staged_orders", "app_users")
    ] == [1, 3]


@pytest.mark.parametrize(
    "command", ["check-orders", "check-market", "check-restaurant"]
)
def test_failed_checks_return_nonzero_exit_code(spark, odd_folder, command):
    assert main([command, "--data", odd_folder], spark) == 1

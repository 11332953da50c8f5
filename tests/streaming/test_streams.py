"""Tests that each stream matches its reference SQL across multiple micro-batches and restarts."""

import os
import random
from collections.abc import Callable
from typing import NamedTuple

import pytest
from pyspark.sql.functions import col

from martsmith.expected import load_expected_sql
from martsmith.functions.times import utc_date
from martsmith.plans.market.checks import trace_keys
from martsmith.sources.inputs import stream_landing
from martsmith.sources.tables import read_table
from martsmith.streaming import jobs, queries, restaurant
from martsmith.streaming.batches import Progress
from tests.comparison import assert_same_rows, run_sql
from tests.faults import fail_after_commit, fail_before_commit
from tests.odd_rows import ODD_TABLES
from tests.rows import (
    Line,
    create_df,
    values,
    parse_naive_datetime,
    write_parquet_file,
    write_tables,
)


class StreamCase(NamedTuple):
    job: Callable
    query: Callable
    source: str
    tables: tuple[str, ...]


STREAM_CASES = [
    StreamCase(
        jobs.follow_market,
        queries.stream_market_rates_upsert,
        "market_responses",
        ("coin_rates",),
    ),
    StreamCase(
        jobs.follow_rates,
        queries.stream_market_rates_upsert,
        "market_responses",
        ("coin_rates",),
    ),
    StreamCase(
        jobs.follow_sliding_stats,
        queries.stream_market_sliding_stats,
        "coin_rates",
        ("sliding_stats",),
    ),
    StreamCase(
        jobs.follow_price_alerts,
        queries.stream_market_price_alerts,
        "coin_rates",
        ("price_alerts", "price_anchors"),
    ),
    StreamCase(
        jobs.follow_countries,
        queries.stream_countries_append,
        "country_responses",
        ("country_loads",),
    ),
    StreamCase(
        jobs.follow_hourly_sales,
        queries.stream_hourly_sales,
        "order_lines",
        ("hourly_sales",),
    ),
    StreamCase(
        jobs.follow_stock, queries.stream_stock_levels, "order_lines", ("stock_levels",)
    ),
    StreamCase(
        jobs.follow_visits,
        queries.stream_customer_visits,
        "order_lines",
        ("customer_visits",),
    ),
    StreamCase(
        jobs.follow_staff_cost,
        queries.stream_daily_staff_cost,
        "rota",
        ("daily_staff_cost", "counted_rota_rows"),
    ),
]


def write_source_file(directory, source, file_index, rows):
    """Write a source file whose modification time increases with ``file_index``."""
    path = write_parquet_file(directory / f"{file_index}.parquet", source, rows)
    os.utime(path, (1_750_000_000 + file_index,) * 2)


@pytest.mark.parametrize("stream", STREAM_CASES, ids=lambda stream: stream.job.__name__)
def test_batching_and_restarts_do_not_change_result(spark, tmp_path, stream):
    warehouse = write_tables(tmp_path / "warehouse", **ODD_TABLES)
    landing = tmp_path / "landing"
    rows = random.Random(0).sample(
        ODD_TABLES[stream.source], len(ODD_TABLES[stream.source])
    )
    if stream.job is jobs.follow_price_alerts:
        rows.sort(key=lambda rate: rate[1])
    batch_size = len(rows) // 3

    write_source_file(landing, stream.source, 0, rows[:batch_size])
    stream.job(spark, str(landing), warehouse)
    write_source_file(landing, stream.source, 1, rows[batch_size:-batch_size])
    write_source_file(landing, stream.source, 2, reversed(rows[-batch_size:]))
    with fail_before_commit(stream.tables[-1]):
        stream.job(spark, str(landing), warehouse, max_files=1)
    with fail_after_commit(stream.tables[-1]):
        stream.job(spark, str(landing), warehouse, max_files=1)
    stream.job(spark, str(landing), warehouse, max_files=1)

    expected = run_sql(load_expected_sql(stream.query), warehouse)
    actual_df = read_table(spark, f"{warehouse}/{stream.tables[0]}")
    if "load_date" in expected.column_names:
        actual_df = actual_df.withColumn("load_date", utc_date(col("fetched_at")))
    assert_same_rows(actual_df.select(*expected.column_names).toArrow(), expected)


def test_late_order_line_merges_visits_across_week_boundary(spark, tmp_path):
    warehouse = write_tables(tmp_path / "warehouse")
    landing = tmp_path / "landing"
    for index, event_time in enumerate(
        ["2025-01-12 23:40", "2025-01-13 00:40", "2025-01-13 00:10"]
    ):
        write_source_file(
            landing,
            "order_lines",
            index,
            [Line(index, "o", parse_naive_datetime(event_time), cust_id=1)],
        )
    jobs.follow_visits(spark, str(landing), warehouse, max_files=1)
    visits = values(
        restaurant.get_visit_table(spark, warehouse).read(),
        "visit_start",
        "visit_end",
        "line_count",
    )
    assert visits == [
        (
            parse_naive_datetime("2025-01-12 23:40"),
            parse_naive_datetime("2025-01-13 00:40"),
            3,
        )
    ]


def test_stream_processes_new_files_and_reprocesses_without_double_counting(
    spark, tmp_path, warehouse
):
    landing = tmp_path / "landing"
    sales_table = restaurant.get_hourly_sales_table(spark, warehouse)
    landing.mkdir()
    lines_df = stream_landing(spark, str(landing), "order_lines")
    menu_df = create_df(spark, "menu_items", [])
    query = restaurant.start_hourly_sales_stream(
        lines_df, menu_df, sales_table, Progress.beside(sales_table, "100 milliseconds")
    )
    for count in (1, 2):
        write_source_file(
            tmp_path / "drafts",
            "order_lines",
            count,
            [Line(count, "o", parse_naive_datetime("2025-01-06"))],
        )
        (tmp_path / "drafts" / f"{count}.parquet").rename(landing / f"{count}.parquet")
        query.processAllAvailable()
        assert values(sales_table.read(), "line_count") == [(count,)]
    query.stop()

    restaurant.start_hourly_sales_stream(
        lines_df, menu_df, sales_table, Progress(str(tmp_path / "other"))
    ).awaitTermination()
    assert values(sales_table.read(), "line_count") == [(2,)]


def test_incremental_table_rejects_stream_with_different_checkpoint(
    spark, tmp_path, warehouse
):
    landing = tmp_path / "landing"
    visits_table = restaurant.get_visit_table(spark, warehouse)
    write_source_file(
        landing,
        "order_lines",
        0,
        [Line(1, "o", parse_naive_datetime("2025-01-06"), cust_id=1)],
    )
    lines_df = stream_landing(spark, str(landing), "order_lines")
    menu_df = create_df(spark, "menu_items", [])
    restaurant.start_visits_stream(
        lines_df, menu_df, visits_table, Progress.beside(visits_table)
    ).awaitTermination()
    with pytest.raises(Exception, match="empty it before"):
        restaurant.start_visits_stream(
            lines_df, menu_df, visits_table, Progress(str(tmp_path / "other"))
        ).awaitTermination()
    assert values(visits_table.read(), "line_count") == [(1,)]


def test_late_order_line_does_not_rewrite_other_week_partitions(spark, tmp_path):
    warehouse = write_tables(tmp_path / "warehouse")
    landing = tmp_path / "landing"
    visits_table = restaurant.get_visit_table(spark, warehouse)
    write_source_file(
        landing,
        "order_lines",
        0,
        [
            Line(day, "o", parse_naive_datetime(f"2025-01-{day:02} 12:00"), cust_id=1)
            for day in (7, 14, 21)
        ],
    )
    jobs.follow_visits(spark, str(landing), warehouse)
    later_week_files = {
        path for path in visits_table.read().inputFiles() if "2025-01-06" not in path
    }
    write_source_file(
        landing,
        "order_lines",
        1,
        [Line(1, "o", parse_naive_datetime("2025-01-07 11:30"), cust_id=1)],
    )
    jobs.follow_visits(spark, str(landing), warehouse)
    assert len(later_week_files) == 2 and later_week_files < set(
        visits_table.read().inputFiles()
    )
    assert [
        count for _, count in values(visits_table.read(), "visit_start", "line_count")
    ] == [2, 1, 1]


@pytest.mark.parametrize("table", ["rate_staging", "rate_quarantine"])
def test_staged_load_resumes_after_failure_between_table_commits(
    spark, tmp_path, table
):
    warehouse = write_tables(tmp_path / "warehouse", **ODD_TABLES)
    landing = tmp_path / "landing"
    for file_index in (0, 1):
        write_source_file(
            landing,
            "market_responses",
            file_index,
            ODD_TABLES["market_responses"][file_index::2],
        )
    with fail_after_commit(table):
        jobs.follow_market(spark, str(landing), warehouse, max_files=1)
    jobs.follow_market(spark, str(landing), warehouse, max_files=1)
    output_dfs = [
        read_table(spark, f"{warehouse}/{name}")
        for name in ("rate_staging", "coin_rates", "rate_quarantine")
    ]
    assert_same_rows(
        trace_keys(*output_dfs).toArrow(),
        run_sql(load_expected_sql(queries.stream_market_staged_load), warehouse),
    )

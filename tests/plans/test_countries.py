"""Test the append and upsert country loads across multiple runs."""

import json
import os
import re

from martsmith.plans.countries import jobs, load
from martsmith.sources.feeds import deduplicate_responses
from tests.faults import fail_before_commit
from tests.rows import (
    make_country_record,
    create_df,
    get_physical_plan,
    make_response_row,
    utc,
    values,
)

JANUARY_RESPONSE = make_response_row(
    1,
    "2025-01-31",
    [
        make_country_record("Alba", "ALB", population=1, region="North"),
        make_country_record("Nowhere", None),
    ],
)
FEBRUARY_RESPONSE = make_response_row(
    2, "2025-02-01", [make_country_record("New Alba", "ALB", population=2)]
)


def test_responses_are_appended_exactly_once_across_failures_and_retries(
    spark, warehouse
):
    loads = load.CountryTables.at(spark, warehouse).loads
    load.append_countries(
        create_df(spark, "country_responses", [JANUARY_RESPONSE]), loads
    )
    responses = create_df(
        spark,
        "country_responses",
        [JANUARY_RESPONSE, FEBRUARY_RESPONSE, FEBRUARY_RESPONSE],
    )
    with fail_before_commit("country_loads"):
        load.append_countries(responses, loads)
    assert [load.append_countries(responses, loads).count() for _ in range(2)] == [1, 0]
    assert values(loads.read(), "name") == [("Alba",), ("New Alba",), ("Nowhere",)]


def test_upsert_keeps_entire_latest_record_regardless_of_load_order(spark, warehouse):
    tables = load.CountryTables.at(spark, warehouse)
    for response in (FEBRUARY_RESPONSE, JANUARY_RESPONSE, JANUARY_RESPONSE):
        load.upsert_countries(create_df(spark, "country_responses", [response]), tables)
    current = values(
        tables.current.read(),
        "name",
        "region",
        "population",
        "first_seen",
        "fetched_at",
    )
    assert current == [("New Alba", None, 2, utc("2025-01-31"), utc("2025-02-01"))]
    assert values(tables.quarantine.read(), "name") == [("Nowhere",)]


def test_loads_json_files_as_responses(spark, tmp_path, warehouse):
    landing = tmp_path / "landing"
    landing.mkdir()
    body = json.dumps(
        [make_country_record("Älba", "ALB"), make_country_record("Bry", "BRY")],
        indent=2,
        ensure_ascii=False,
    )
    (landing / "monday.json").write_text(body, encoding="utf-8")
    # Intentionally truncated JSON.
    (landing / "tuesday.json").write_text(body[:-5], encoding="utf-8")
    assert [
        jobs.append_countries(spark, str(landing), warehouse, json_files=True)
        for _ in range(2)
    ] == [2, 0]
    assert values(load.CountryTables.at(spark, warehouse).loads.read(), "name") == [
        ("Bry",),
        ("Älba",),
    ]


def test_restored_file_with_new_directory_and_mtime_is_not_reloaded(
    spark, tmp_path, warehouse
):
    counts = []
    for dir_name, mtime in [("landing", 1_740_000_000), ("restored", 1_760_000_000)]:
        (tmp_path / dir_name).mkdir()
        (tmp_path / dir_name / "monday.json").write_text(
            json.dumps([make_country_record("Alba", "ALB")])
        )
        os.utime(tmp_path / dir_name / "monday.json", (mtime, mtime))
        counts.append(
            jobs.append_countries(
                spark, str(tmp_path / dir_name), warehouse, json_files=True
            )
        )
    assert counts == [1, 0]


def test_deduplicates_responses_by_id_only(spark):
    deduplicated = deduplicate_responses(
        create_df(
            spark,
            "country_responses",
            [JANUARY_RESPONSE, FEBRUARY_RESPONSE, FEBRUARY_RESPONSE],
        )
    )
    assert values(deduplicated) == [JANUARY_RESPONSE, FEBRUARY_RESPONSE]
    assert not re.search(r"partitioning\([^)]*body", get_physical_plan(deduplicated))

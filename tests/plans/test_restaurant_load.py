"""Tests for loading restaurant data from hand-written CSV files. All people and addresses are fictional."""

import json

import pytest

from martsmith.plans.restaurant import jobs
from martsmith.plans.restaurant.inputs import EXPORTED_TABLES
from martsmith.plans.restaurant.queries import (
    restaurant_kpi_totals,
    restaurant_table_previews,
)
from martsmith.sources.schemas import TABLE_SPECS
from martsmith.sources.tables import list_table_names
from tests.faults import fail_before_commit
from tests.odd_rows import ODD_TABLES
from tests.rows import sort_rows, values

CSV_RECORDS = {
    "customers": ["1,Ada,Example", "2,,Nameless"],
    "addresses": ["1,1 Mill Road,,Ashby,00100", '1,9 Other Road,"",Ashby,00100'],
    "menu_items": [
        "a,A,Margherita,Pizza,small,8.50",
        "b,B,Calzone,Pizza,far too long a size,9.00",
    ],
    "order_lines": [
        "1,o1,2025-01-06 12:00:00,a,2,1,true,1",
        "1,o1,2025-01-06 12:00:00,a,2,1,true,1",
        "1,o1,2025-01-06 12:00:00,a,2,1,true,1",
        "2,o2,2025-01-06 12:00:00,b,1,1,true,1",
        "3,o3,2025-01-06 12:00:00,a,1,2,true,1",
        "4,o4,yesterday,a,1,1,true,1",
    ],
}


def write_csv_files(directory, records):
    directory.mkdir()
    for name, lines in records.items():
        header = ",".join(TABLE_SPECS[name].input_schema.names)
        (directory / f"{name}.csv").write_text("\n".join([header, *lines]))
    return str(directory)


@pytest.fixture
def landing(tmp_path):
    return write_csv_files(tmp_path / "landing", CSV_RECORDS)


def test_previews_contain_first_five_rows_and_preserve_nulls(spark, odd_folder):
    previews = values(restaurant_table_previews(spark, odd_folder))
    expected_rows = [
        (name, row_number, row)
        for name in sorted(EXPORTED_TABLES)
        for row_number, row in enumerate(sort_rows(ODD_TABLES[name])[:5], start=1)
    ]
    for (*metadata, row_json), (name, row_number, row) in zip(
        previews, expected_rows, strict=True
    ):
        assert metadata == [name, row_number, str(row[0]), len(ODD_TABLES[name])]
        fields = json.loads(row_json)
        assert list(fields) == TABLE_SPECS[name].input_schema.names
        assert all(
            field == value
            for field, value in zip(fields.values(), row)
            if isinstance(value, str | int | None)
        )


def test_failed_run_leaves_no_partial_report_and_rerun_completes(
    spark, tmp_path, warehouse
):
    landing = write_csv_files(
        tmp_path / "landing", dict.fromkeys(EXPORTED_TABLES, []) | CSV_RECORDS
    )
    with fail_before_commit("stock_report"):
        jobs.run_restaurant(spark, landing, warehouse)
    assert "stock_report" not in list_table_names(spark, warehouse)
    totals = values(jobs.run_restaurant(spark, landing, warehouse))
    assert totals == [
        ("ingredient_cost", 1, 0),
        ("orders", 1, 17),
        ("staff_cost", 0, 0),
        ("stock", 1, 0),
    ]

"""Test the feed's numeric parsing against Python's exact decimals, since SQL engines read JSON numbers as doubles."""

import json
import re
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from pyspark.sql.functions import lit

from martsmith.plans.market import load
from martsmith.plans.market.records import NUMBER_FIELDS, parse_feed_records
from martsmith.plans.market.tables import MarketTables
from martsmith.sources.inputs import read_input
from martsmith.sources.schemas import COIN_RATES
from tests.rows import create_df, make_response_row, utc, values

# Synthetic test values.
NUMBERS = [
    *(
        "123456789012.123456785",
        "999999999999.999999995",
        "0.000000005",
        "-0.00005",
        "12345678901234567890123456",
    ),
    *(
        "5e-9",
        "1.5E+3",
        "1.00000000500e0",
        "1.234567850e-1",
        "1e25",
        "2e23",
        "8.41e21",
        "2.82879384806159E17",
    ),
    *(
        "1.23456789012345678e9",
        "4.9999999999999999999e-9",
        "0.00000000" + "4" + "9" * 40,
        "1e400",
        "1e-400",
        "-0e400",
    ),
]


def cast_to_column_decimal(value: object, column: str) -> Decimal | None:
    if isinstance(value, str) and re.fullmatch(
        r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", value, re.ASCII
    ):
        value = Decimal(value)
    if not isinstance(value, Decimal):
        return None
    decimal_type = COIN_RATES.stored_schema[column].dataType
    rounded = value.quantize(
        Decimal(1).scaleb(-decimal_type.scale), context=Context(999, ROUND_HALF_UP)
    )
    return (
        rounded
        if rounded.copy_abs() < 10 ** (decimal_type.precision - decimal_type.scale)
        else None
    )


def parsed(text: str):
    return json.loads(text, parse_float=Decimal, parse_int=Decimal)


@pytest.fixture(params=["made up", "sf0.1"])
def responses(request, spark, samples):
    if request.param != "made up":
        return read_input(spark, str(samples / request.param), "market_responses")
    fields = [
        ", ".join(f'"{field}": {number}' for field in NUMBER_FIELDS.values())
        for number in NUMBERS
    ]
    number_like_id = json.dumps('2e23 ":2e23, \\' * 5000)
    rows = [
        make_response_row(n, "2025-07-05", f'[{{"id": {number_like_id}, {text}}}]')
        for n, text in enumerate(fields)
    ]
    return create_df(spark, "market_responses", rows)


def test_numbers_are_rounded_from_exact_values_and_preserved_in_raw_record(responses):
    bodies = dict(values(responses, "response_id", "body"))
    records = values(
        parse_feed_records(responses), "response_id", "record_no", "raw", *NUMBER_FIELDS
    )
    source_records = {
        response_id: parsed(bodies[response_id])
        for response_id in {record[0] for record in records}
    }
    assert len(records) >= len(NUMBERS)
    for response_id, record_no, raw, *numbers in records:
        record = source_records[response_id][record_no - 1]
        assert numbers == [
            cast_to_column_decimal(record.get(field), column)
            for column, field in NUMBER_FIELDS.items()
        ]
        assert parsed(raw) == record


@pytest.mark.parametrize("route", ["load", "replay", "catch up"])
def test_prices_not_representable_as_doubles_are_validated_exactly(
    spark, warehouse, route
):
    prices = [
        "1.23456789012345678e9",
        "4.9999999999999999999e-9",
        "1e-400",
        "1e400",
        "-1e-400",
    ]
    records = [
        f'{{"id": "{n}", "symbol": "s", "name": "n", "current_price": {text}}}'
        for n, text in enumerate(prices)
    ]
    responses_df = create_df(
        spark,
        "market_responses",
        [make_response_row(1, "2025-07-05", f"[{', '.join(records)}]")],
    )
    tables = MarketTables.at(spark, warehouse)
    time = utc("2025-07-05")
    if route == "load":
        load.load_market(responses_df, tables, time)
        reasons = values(tables.quarantine.read(), "coin_id", "reject_reason")
        assert reasons == [("3", "price_overflow"), ("4", "price_not_positive")]
    else:
        load.stage_records(parse_feed_records(responses_df), tables.staging)
    if route == "replay":
        load.replay_snapshot(tables, lit(time), time)
    if route == "catch up":
        load.backfill_missing_rates(tables, time)
    assert values(tables.fact.read(), "coin_id", "price") == [
        ("0", Decimal("1234567890.12345678")),
        ("1", 0),
        ("2", 0),
    ]
    assert [
        parsed(raw) for _, raw in values(tables.staging.read(), "coin_id", "raw")
    ] == list(map(parsed, records))


def test_number_preprocessing_does_not_make_malformed_json_valid(spark):
    # Intentionally malformed JSON.
    fields = [
        '"a": 01e5',
        '"a": 1.e5',
        '"a": +1e5',
        '"a": 1e',
        "1e5: 1",
        '"a": 1e5 1e5',
        '"a": 1e5, "b": "1e5',
    ]
    rows = [
        make_response_row(n, "2025-07-05", f'[{{"id": "x", {text}}}]')
        for n, text in enumerate(fields)
    ]
    assert (
        values(
            parse_feed_records(create_df(spark, "market_responses", rows)),
            "response_id",
        )
        == []
    )

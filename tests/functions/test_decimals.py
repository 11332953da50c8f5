"""Tests for decimal arithmetic, using Python's decimal module as the reference."""

import random
from decimal import ROUND_HALF_UP, Decimal, localcontext
from math import inf, nan

from pyspark.sql.functions import lit
from pyspark.sql.types import DecimalType

from martsmith.functions import decimals
from tests.rows import evaluate_expression


def round_half_up(number: Decimal, scale: int) -> Decimal:
    return number.quantize(Decimal(1).scaleb(-scale), ROUND_HALF_UP)


def as_small_decimal(text):
    return decimals.parse_decimal(text, DecimalType(5, 2))


def test_to_cents_rounds_half_away_from_zero_and_nulls_unrepresentable_values(spark):
    amounts = [2.675, -2.675, 1.005, 9999999999.994, 9999999999.995, nan, inf, None]
    cents = evaluate_expression(spark, decimals.to_cents, "amount double", zip(amounts))
    assert cents == [
        *map(Decimal, ["2.68", "-2.68", "1.01", "9999999999.99"]),
        None,
        None,
        None,
        None,
    ]


def test_discount_is_exact_at_half_cent_boundaries(spark):
    rows = [
        (base_price + 0.5, percent / 100)
        for base_price in range(69400, 69450)
        for percent in range(11)
    ]
    expected = [
        round_half_up(-Decimal(str(price)) * Decimal(str(discount)), 2)
        for price, discount in rows
    ]
    assert (
        evaluate_expression(
            spark, decimals.discount_amount, "price double, discount double", rows
        )
        == expected
    )


def test_discount_supports_custom_scale_and_compound_expressions(spark):
    def compute_discount_on_sum(left, right):
        return decimals.discount_amount(left + right, lit(0.05), scale=4)

    assert evaluate_expression(
        spark, compute_discount_on_sum, "one double, other double", [(100.0, 0.5)]
    ) == [Decimal("-5.0250")]


def test_parse_decimal_parses_valid_strings_and_nulls_invalid_ones(spark):
    valid_cases = {
        " 2.5 ": "2.5",
        "+.5e1": "5",
        "7.": "7",
        "-0.125": "-0.13",
        "1E-999999999": "0",
        "1e+0002": "100",
    }
    invalid_cases = [
        "",
        " ",
        ".",
        "abc",
        "NaN",
        "Infinity",
        "1,000",
        "1_0",
        "1\n",
        "\t1",
        "1d",
        "١",
        "1e3",
        "1e999999999",
    ]
    parsed = evaluate_expression(
        spark, as_small_decimal, "text string", zip([*valid_cases, *invalid_cases])
    )
    assert parsed == [*map(Decimal, valid_cases.values()), *[None] * len(invalid_cases)]


def test_parse_decimal_accepts_zero_with_any_exponent(spark):
    texts = ["0e99", "-0.0E+500", "0e9999"]
    assert evaluate_expression(spark, as_small_decimal, "text string", zip(texts)) == [
        0,
        0,
        0,
    ]


def test_is_positive_number_checks_sign_before_rounding(spark):
    texts = ["1e-400", " +0.0001", "0", "0.000e5", "-1e-400"]
    assert evaluate_expression(
        spark, decimals.is_positive_number, "text string", zip(texts)
    ) == [True, True, False, False, False]


def test_deviation_uses_exact_mean_and_rounds_once(spark):
    rng = random.Random(1)
    samples = [
        [Decimal("1.0000005"), Decimal("0.9999995")],
        [Decimal("999999999999.99999999"), Decimal("1e-8")],
    ]
    samples += [
        [Decimal(rng.randrange(1, 10**digits)).scaleb(-8) for _ in range(7)]
        for digits in range(1, 21)
    ]
    rows = [(prices[0], sum(prices), len(prices)) for prices in samples]
    with localcontext(prec=80):
        expected = [
            round_half_up((price * count - total) / total * 100, 4)
            for price, total, count in rows
        ]
    schema = "price decimal(20,8), total decimal(30,8), count bigint"
    assert evaluate_expression(
        spark, decimals.deviation_from_mean, schema, [*rows, (0, 0, 3)]
    ) == [*expected, None]

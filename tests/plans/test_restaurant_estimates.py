"""Tests comparing sketch estimates with exact results at cardinalities too high for a sketch to be exact."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal

import pytest

from martsmith.plans.restaurant import queries
from tests.odd_rows import ORDER_LINES
from tests.rows import Line, values, parse_naive_datetime, write_parquet_file

PRICE = Decimal("1.37")


def generate_random_lines(count: int) -> list[Line]:
    rng, lines = random.Random(0), []
    for row_id in range(count):
        created_at = parse_naive_datetime("2025-01-27") + timedelta(seconds=4 * row_id)
        add_id = rng.choice([0, int(rng.paretovariate(0.5)), rng.randrange(10**9)])
        quantity = int(rng.lognormvariate(3, 2)) % 10**6 - 2
        lines.append(
            Line(
                -row_id,
                str(row_id // 3),
                created_at,
                "a",
                quantity,
                rng.randrange(50_000),
                True,
                add_id,
            )
        )
    return lines


@pytest.fixture(scope="module")
def lines():
    return [*generate_random_lines(200_000), *(Line(*line) for line in ORDER_LINES)]


@pytest.fixture(scope="module")
def data(tmp_path_factory, lines):
    """Write the order lines to multiple files so that sketches must be merged across tasks."""
    data_dir = tmp_path_factory.mktemp("estimates")
    write_parquet_file(
        data_dir / "menu_items.parquet",
        "menu_items",
        [("a", "A", "Dish", "Pizza", "one", PRICE)],
    )
    for part in range(4):
        write_parquet_file(
            data_dir / "order_lines.parquet" / f"{part}.parquet",
            "order_lines",
            lines[part::4],
        )
    return str(data_dir)


def test_distinct_counts_are_within_five_percent_for_every_period(spark, data, lines):
    lines_by_period = defaultdict(list)
    for line in lines:
        day = line.created_at.date()
        for period in (("day", day), ("month", day.replace(day=1)), ("all", None)):
            lines_by_period[period].append(line)
    estimates = {
        row[:2]: row[2:] for row in values(queries.approx_order_counts(spark, data))
    }
    assert estimates.keys() == lines_by_period.keys()
    for period, period_lines in lines_by_period.items():
        orders = {line.order_id for line in period_lines}
        customers = {line.cust_id for line in period_lines} - {None}
        assert estimates[period] == (
            len(period_lines),
            pytest.approx(len(orders), 0.05),
            pytest.approx(len(customers), 0.05),
        )


def test_quantiles_are_actual_order_values_within_half_percent_rank_error(
    spark, data, lines
):
    order_totals = defaultdict(Decimal)
    order_months = {}
    for line in sorted(lines, key=lambda line: line.created_at):
        order_months.setdefault(line.order_id, line.created_at.date().replace(day=1))
        if line.item_id == "a" and line.quantity is not None:
            order_totals[line.order_id] += line.quantity * PRICE
    estimates = values(queries.approx_order_value_quantiles(spark, data))
    assert {row[0] for row in estimates} == {
        None,
        *(order_months[order_id] for order_id in order_totals),
    }
    for month, count, *quantiles in estimates:
        sorted_totals = sorted(
            total
            for order_id, total in order_totals.items()
            if month in (None, order_months[order_id])
        )
        assert count == len(sorted_totals)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            lower_rank = bisect_left(sorted_totals, estimate)
            upper_rank = bisect_right(sorted_totals, estimate)
            assert (
                lower_rank < upper_rank
                and lower_rank / count <= probability + 0.005
                and upper_rank / count >= probability - 0.005
            )


def test_busiest_addresses_include_all_heavy_hitters_and_exclude_rare_addresses(
    spark, data, lines
):
    exact_counts = Counter(line.add_id for line in lines if line.add_id is not None)
    error_bound = 0.0001 * exact_counts.total()
    estimates = values(queries.approx_busiest_addresses(spark, data))
    assert {row[0] for row in estimates} >= {
        add_id for add_id, count in exact_counts.items() if count >= 2 * error_bound
    }
    for add_id, estimate, total in estimates:
        assert (
            exact_counts[add_id] >= error_bound
            and abs(estimate - exact_counts[add_id]) <= error_bound
            and total == exact_counts.total()
        )

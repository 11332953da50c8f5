"""Random low-cardinality tables in which ties, duplicates and boundary values are common.

Tables that are not randomized come from ``ODD_TABLES``. All data is synthetic.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

from tests.odd_rows import ODD_TABLES
from tests.rows import (
    make_coin_record,
    make_country_record,
    make_response_row,
    utc,
    parse_naive_datetime,
)


def generate_random_tables(seed: int) -> dict[str, list]:
    """Generate rows for every input table."""
    rng = Random(seed)
    return (
        ODD_TABLES
        | _generate_wholesale_tables(rng)
        | _generate_restaurant_tables(rng)
        | _generate_feed_responses(rng)
        | {"coin_rates": _generate_coin_rates(rng)}
    )


def _generate_timestamp(
    rng: Random, start: datetime, step_minutes: int, steps: int
) -> datetime:
    return start + timedelta(minutes=step_minutes * rng.randrange(steps))


def _sample_edge_case_row(rng: Random, table: str) -> list:
    """Build a row by sampling each column independently from the table's edge-case rows."""
    return [rng.choice(column) for column in zip(*ODD_TABLES[table])]


def _add_duplicates(rng: Random, rows: list) -> list:
    return rows + rng.choices(rows, k=len(rows) // 4)


def _generate_wholesale_tables(rng: Random) -> dict[str, list]:
    return {
        "orders": [
            (key, *_sample_edge_case_row(rng, "orders")[1:]) for key in range(150)
        ],
        "lineitem": [
            (rng.randrange(160), *_sample_edge_case_row(rng, "lineitem")[1:])
            for _ in range(400)
        ],
    }


def _generate_restaurant_tables(rng: Random) -> dict[str, list]:
    lines = []
    # Reuse a few order IDs repeatedly with different timestamps and addresses.
    for order_number in [*range(440), *rng.choices(range(12), k=60)]:
        created_at = _generate_timestamp(
            rng,
            parse_naive_datetime(
                rng.choice(["2024-12-29", "2025-01-30", "2025-03-08"])
            ),
            15,
            250,
        )
        order_attrs = [
            rng.choice([None, 0, 0, rng.randrange(120), rng.randrange(120)]),
            True,
            rng.randrange(90),
        ]
        for _ in range(rng.randint(1, 4)):
            if rng.random() < 0.1:
                created_at = _generate_timestamp(rng, created_at, 30, 3)
                order_attrs = _sample_edge_case_row(rng, "order_lines")[5:]
            quantity = rng.choice([None, -5, -1, 0, 1, 1, 2, 3])
            lines.append(
                (
                    len(lines),
                    f"o{order_number}",
                    created_at,
                    _sample_edge_case_row(rng, "order_lines")[3],
                    quantity,
                    *order_attrs,
                )
            )
    rota = [
        (
            n,
            "r",
            _generate_timestamp(rng, parse_naive_datetime("2025-01-25"), 360, 60),
            *_sample_edge_case_row(rng, "rota")[3:],
        )
        for n in range(200)
    ]
    return {
        "order_lines": lines,
        "addresses": [
            (key, *_sample_edge_case_row(rng, "addresses")[1:]) for key in range(80)
        ],
        "ingredients": [
            (f"i{n}", "Same", rng.randrange(4), "g", Decimal("0.07")) for n in range(40)
        ],
        "recipes": [
            (n, rng.choice("ABCF"), f"i{rng.randrange(42)}", rng.randint(-1, 3))
            for n in range(90)
        ],
        "inventory": [
            (n, f"i{rng.randrange(42)}", rng.randrange(-2, 60)) for n in range(45)
        ],
        "rota": _add_duplicates(rng, rota),
    }


def _generate_coin_rates(rng: Random) -> list:
    keys = {
        (
            f"c{int(rng.expovariate(0.2))}",
            _generate_timestamp(rng, utc("2025-07-02"), 20, 280),
        )
        for _ in range(1500)
    }
    rows = []
    for key in sorted(keys):
        price = Decimal(
            rng.choice(
                ["0", "75", "95", "100", "100", "100", "105", "125", "125.00000001"]
            )
        )
        market_cap, volume = (
            rng.choice([None, Decimal(0), Decimal(5), Decimal(rng.randrange(99))])
            for _ in range(2)
        )
        rows.append(
            (
                *key,
                rng.choice("sssssS"),
                "Name",
                price,
                market_cap,
                volume,
                *[None] * 4,
                "import",
                utc("2025-07-04"),
            )
        )
    return rows


def _generate_feed_responses(rng: Random) -> dict[str, list]:
    def generate_coin() -> dict:
        return make_coin_record(
            f"c{rng.randrange(4)}",
            rng.choice([1, 2.5, "3", 0, None]),
            market_cap=rng.choice([None, 1.005]),
        )

    def generate_country() -> dict:
        code = rng.choice([None, "A", "B", "C"])
        region = rng.choice([None, "", "North", "North", "North"])
        return make_country_record(
            "Name", code, region=region, population=rng.choice([None, 1, 1, 1])
        )

    def generate_responses(record_factory, step_seconds: int) -> list:
        fetch_times = [
            parse_naive_datetime("2025-07-04 23:58")
            + timedelta(seconds=step_seconds * rng.randrange(25))
            for _ in range(60)
        ]
        bodies = [
            [record_factory() for _ in range(rng.randrange(5))] for _ in fetch_times
        ]
        return _add_duplicates(
            rng,
            [
                make_response_row(n, fetched_at.isoformat(), bodies[n])
                for n, fetched_at in enumerate(fetch_times)
            ],
        )

    return {
        "market_responses": generate_responses(generate_coin, 20),
        "country_responses": generate_responses(generate_country, 20_000),
    }


def generate_skewed_tables(seed: int) -> dict[str, list]:
    """Generate tables where a third of the rows share one order, item, customer, address, employee or response."""
    tables = generate_random_tables(seed)

    def inject_hot_keys(table: str, overrides: dict[int, object]) -> list:
        hot_rows = [
            tuple(
                overrides.get(column_index, value)
                for column_index, value in enumerate(row)
            )
            for row in tables[table]
        ]
        return [
            hot_rows[row_index] if row_index % 3 == 0 else row
            for row_index, row in enumerate(tables[table])
        ]

    def replicate_first_row(table: str) -> list:
        return tables[table] + tables[table][:1] * (len(tables[table]) // 2)

    rates_by_key = {rate[:2]: rate for rate in inject_hot_keys("coin_rates", {0: "c0"})}
    return tables | {
        "lineitem": inject_hot_keys("lineitem", {0: 7}),
        "order_lines": inject_hot_keys(
            "order_lines", {3: ODD_TABLES["menu_items"][0][0], 5: 0, 7: 1}
        ),
        "coin_rates": list(rates_by_key.values()),
        **{
            table: replicate_first_row(table)
            for table in ("rota", "market_responses", "country_responses")
        },
    }

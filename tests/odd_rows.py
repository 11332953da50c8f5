"""Edge-case rows for every input table: nulls, duplicates, ties, boundary values and malformed values.

All data is synthetic, including the deliberately corrupted feed response bodies.
"""

from __future__ import annotations

import json
from datetime import timedelta
from decimal import Decimal
from math import inf, nan

from tests.rows import (
    make_coin_record,
    make_country_record,
    make_response_row,
    utc,
    parse_naive_datetime,
)

# This local time does not exist in the test session's time zone because of the daylight saving transition.
DST_GAP_TIME = parse_naive_datetime("2025-03-09 02:30")

ORDERS = [
    (1, 10, "O", 95.48, parse_naive_datetime("1995-03-01")),
    (2, None, None, None, None),
    (3, 10, "X", nan, parse_naive_datetime("1989-12-31 23:59:59")),
    (4, 11, "p", inf, parse_naive_datetime("2001-07-01")),
    (5, 99, "F ", 9999999999.995, parse_naive_datetime("2001-06-30 23:59:59.999999")),
    (6, 10, "F", 1.0, parse_naive_datetime("1990-01-01")),
    (7, 12, "Ü", 2.675, DST_GAP_TIME),
    (8, 10, "", -0.005, parse_naive_datetime("1995-12-31")),
    (-(2**62), 13, "P", 9999999999.99, parse_naive_datetime("1990-01-01")),
]
LINEITEM = [
    (1, 1, 1, 1.0, 100.5, 0.05, 0.0, parse_naive_datetime("1999-12-31 23:59:59")),
    (2, None, None, None, None, None, None, None),
    (2, None, None, None, None, None, None, parse_naive_datetime("2001-01-01")),
    (3, 1, 1, 2.005, 69436.5, 0.03, 0.08, parse_naive_datetime("2000-01-01")),
    (3, 1, 1, 2.005, 69436.5, 0.03, 0.08, parse_naive_datetime("2000-01-01")),
    (3, 2, 2, 1.0, None, 0.1, 0.0, parse_naive_datetime("2001-05-01")),
    (4, 2, 1, nan, 10.0, -0.1, inf, parse_naive_datetime("1996-01-01")),
    (5, 2, 1, 1.0, 1e10, 0.1, 0.0, parse_naive_datetime("1996-01-01")),
    (5, 2, 2, 1.0, 0.125, 0.045, 0.0, parse_naive_datetime("2001-01-01")),
    (7, 2, 1, 1.0, 2.68, 0.0, 0.0, None),
    (8, 2, 1, 1.0, -5.0, 0.1, 0.0, parse_naive_datetime("2000-12-31 23:59:59")),
    (-(2**62), 2, -1, 1.0, 9999999999.99, 0.99, 0.0, None),
    (404, 3, 1, 1.0, 7.0, 0.0, 0.0, parse_naive_datetime("2000-06-01")),
    (404, 3, 1, 1.0, 7.0, 0.0, 0.0, parse_naive_datetime("2000-06-01")),
]

MENU_ITEMS = [
    ("a", "A", "Margherita", "Pizza", "small", Decimal("8.50")),
    ("b", "B", "Margherita", "pizza", "large", Decimal("12.00")),
    ("c", "C", 'Crème, "brûlée"', "Dessert ", "one", Decimal("0.00")),
    ("d", "D", "Water", "Drink", "far too long a size", Decimal("99999999.99")),
    ("e", "A", "Never ordered", "", "", Decimal("1.00")),
    ("🍕" * 10, "F", "Ten code points", "Pizza", "one", Decimal("2.00")),
]
ADDRESSES = [
    (1, "1 Mill Road", None, "Ashby", "00100"),
    (2, "1 Mill Road", None, "Ashby", "00100"),
    (3, "1 Mill Road", "", "ASHBY", "00100"),
    (4, " 2  Mill Rd ", 'Gate "North",\nring twice\r\n\\', "Ashby", "00100"),
    (5, "3 Mill Road", "x" * 201, "Bexley", "0"),
    (6, "", None, "", ""),
]
INGREDIENTS = [
    ("flour", "Flour", 1000, "grams", Decimal("1.99")),
    ("salt", "Flour", 0, "grams", Decimal("0.50")),
    ("oil", "Oil", 2**31 - 1, "ml", Decimal("999.99")),
    ("sugar", "S" * 201, 3, "grams", Decimal("1.00")),
    ("unused", "Unused", 1, "grams", Decimal("0.00")),
]
RECIPE_ROWS = [
    (1, "A", "flour", 200),
    (2, "A", "flour", 200),
    (3, "A", "salt", 5),
    (4, "B", "flour", 300),
    (5, "B", "flour", 50),
    (6, "B", "unknown", 1),
    (7, "B", "oil", 2**31 - 1),
    (8, "C", "sugar", 1),
    (9, "C", "flour", -100),
    (10, "C", "salt", 0),
    (11, "unknown", "flour", 1),
]
INVENTORY_ROWS = [
    (1, "flour", 1),
    (2, "flour", 1),
    (3, "oil", 2**31 - 1),
    (4, "salt", 0),
    (5, "a", 3),
    (6, "sugar", 1),
]

_NOON = parse_naive_datetime("2025-01-06 12:00")
_LINES = [
    ("o1", _NOON, "a", 1, 1, True, 1),
    ("o1", _NOON, "a", 1, 1, True, 1),
    ("o1", _NOON, "b", 1, 1, True, 1),
    ("o1", _NOON + timedelta(minutes=30), "c", 1, 1, False, 5),
    ("o2", _NOON + timedelta(minutes=60, microseconds=1), "a", 9, 1, True, 2),
    ("o2", _NOON + timedelta(minutes=60, microseconds=1), "a", -9, 1, True, 2),
    ("o2", _NOON + timedelta(minutes=61), "b", 1, 2, True, 2),
    ("o3", parse_naive_datetime("2025-01-31 23:59:59"), "a", 2, 2, True, 3),
    ("o3", parse_naive_datetime("2025-02-01"), "b", 2, 3, True, 3),
    ("O3", parse_naive_datetime("2025-02-01"), "b", -5, 3, None, None),
    ("o4", parse_naive_datetime("2025-02-02"), None, None, None, None, None),
    ("o4", parse_naive_datetime("2025-02-02"), None, None, None, None, None),
    ("", parse_naive_datetime("2025-02-09 23:00"), "A", 1, 4, True, 404),
    ("", parse_naive_datetime("2025-02-09 23:00"), "", 0, 5, True, 404),
    ("much too long", parse_naive_datetime("2025-02-10"), "d", 2**31 - 1, 5, False, 1),
    ("o5", DST_GAP_TIME, "c", 4, -1, True, 4),
    ("o5", DST_GAP_TIME, "🍕" * 10, None, -1, True, 4),
    ("o6", DST_GAP_TIME + timedelta(minutes=45), "🍕" * 10, 1, -1, True, 6),
    ("o7", parse_naive_datetime("2024-12-30"), "a ", 1, 3, False, 1),
]
ORDER_LINES = [(row_id, *line) for row_id, line in enumerate(_LINES, start=1)]

STAFF_ROWS = [
    ("ann", "Ann", "Ñu", "Chef", Decimal("17.33")),
    ("bo", "Bo", "L" * 21, "Rider", Decimal("999.99")),
    ("cy", "Ann", "Ñu", "Chef", Decimal("0.00")),
]
SHIFT_ROWS = [
    ("day", "Monday", "10:00", "14:30"),
    ("late", "Monday", "14:30:00", "22:00:01"),
    ("night", "Monday", "22:00", "06:00"),
    ("long", "Every other Monday", "05:59", "05:58:59"),
    ("none", "Monday", "12:00", "12:00"),
    ("to24", "Monday", "18:00", "24:00"),
    ("short", "Monday", "9:00", "17:00"),
    ("break", "Monday", "09:00\n", "17:00"),
]
ROTA_ROWS = [
    (1, "r", parse_naive_datetime("2025-01-06"), "day", "ann"),
    (1, "r", parse_naive_datetime("2025-01-06"), "day", "ann"),
    (2, "r", parse_naive_datetime("2025-01-06 23:00"), "day", "ann"),
    (3, "r", parse_naive_datetime("2025-01-06"), "late", "ann"),
    (4, "r", parse_naive_datetime("2025-01-06"), "night", "ann"),
    (5, "r", parse_naive_datetime("2025-01-07"), "long", "ann"),
    (6, "r", parse_naive_datetime("2025-01-06"), "none", "ann"),
    (7, "r", parse_naive_datetime("2025-01-12"), "night", "bo"),
    (8, "r", parse_naive_datetime("2025-01-13"), "long", "bo"),
    (9, "r", parse_naive_datetime("2025-01-14"), "to24", "bo"),
    (10, "r", parse_naive_datetime("2025-01-14"), "short", "cy"),
    (11, "r", parse_naive_datetime("2025-01-14"), "break", "cy"),
    (12, "r", parse_naive_datetime("2025-01-15"), None, None),
    (12, "r", parse_naive_datetime("2025-01-15"), None, None),
    (13, "r", parse_naive_datetime("2025-01-16"), "day", "nobody"),
    (14, "r", parse_naive_datetime("2025-01-16"), "day", "nobody"),
    (15, "r", parse_naive_datetime("2025-01-17"), "day", None),
    (16, "r", parse_naive_datetime("2025-03-08"), "night", "cy"),
    (17, "r", DST_GAP_TIME, "DAY", "cy"),
]


def _make_rate_series(
    coin_id: str,
    start: str,
    step_minutes: float,
    prices: str,
    market_cap: int | None,
    names: str = "N",
) -> list:
    """Build coin rate rows at fixed intervals, cycling through the characters of ``names`` for each row's name."""
    rows = []
    for i, price in enumerate(prices.split()):
        timestamp = utc(start) + timedelta(minutes=step_minutes * i)
        volume = Decimal(i) if i % 2 else None
        metrics = (
            Decimal(price),
            market_cap if market_cap is None else Decimal(market_cap),
            volume,
            Decimal(110),
            None,
            None,
            None,
        )
        inserted_at = timestamp + timedelta(minutes=59 + i % 3)
        rows.append(
            (
                coin_id,
                timestamp,
                "sym",
                names[i % len(names)],
                *metrics,
                "import",
                inserted_at,
            )
        )
    return rows


COIN_RATES = [
    *_make_rate_series(
        "lead",
        "2025-07-04 20:00",
        60,
        "100 105 99.75 200 101 100 80 80 200 210 209 300",
        900,
        "NNNMMMMN",
    ),
    *_make_rate_series(
        "Lead", "2025-07-04 20:30", 60, "10 11 9 30 12 0 9 8 7 9 12 13", 900
    ),
    *_make_rate_series("flat", "2025-07-04 20:00", 30, "5 " * 20, None),
    *_make_rate_series("dust", "2025-07-05 06:00", 0.25, "0 0 0 0 0 0", 0),
    *_make_rate_series(
        "daily", "2025-06-29 07:30", 1440, "4 4 5 4 4 5.00000001 4", 7, "AB"
    ),
    *_make_rate_series("gaps", "2025-07-01 00:00", 240, "3 2 3", 7),
    *_make_rate_series("gaps", "2025-07-01 12:01", 241, "2 1", 7),
    *_make_rate_series(
        "", "2025-07-05 07:29", 1, "999999999999.99999999 0.00000001", 10**25
    ),
]

_PRICES = [
    0,
    -1,
    None,
    "abc",
    "",
    " 2.5 ",
    "+.5e1",
    "1,000",
    "NaN",
    True,
    [1],
    1e12,
    5e-9,
    4e-9,
    "0.000000015",
]
MARKET_RESPONSES = [
    make_response_row(
        1,
        "2025-07-05 07:30:10",
        [
            make_coin_record("Lead", 14, symbol="ÉLAN", market_cap="12.345"),
            make_coin_record("new", 2),
        ],
    ),
    make_response_row(
        1,
        "2025-07-05 07:30:10",
        [
            make_coin_record("Lead", 14, symbol="ÉLAN", market_cap="12.345"),
            make_coin_record("new", 2),
        ],
    ),
    make_response_row(
        2,
        "2025-07-05 07:30:10",
        [
            make_coin_record("new", -2),
            make_coin_record("twice", 1),
            make_coin_record("twice", 2, roi={"id": "inner"}),
        ],
    ),
    make_response_row(
        3,
        "2025-07-05 07:30:05",
        [
            make_coin_record("Lead", 15),
            make_coin_record("spoiled", 1),
            make_coin_record("spoiled", "n/a"),
        ],
    ),
    make_response_row(
        4,
        "2025-07-05 23:59:59",
        [make_coin_record(f"price {i}", price) for i, price in enumerate(_PRICES)],
    ),
    make_response_row(
        5,
        "2025-07-06",
        [
            make_coin_record(""),
            make_coin_record("a", symbol=""),
            make_coin_record("b", name=None),
            make_coin_record(" ", symbol=" ", name=" "),
        ],
    ),
    make_response_row(
        6,
        "2025-07-06",
        [
            make_coin_record(
                "wide",
                1,
                market_cap=1e26,
                high_24h="x",
                price_change_percentage_24h=-0.00005,
            )
        ],
    ),
    make_response_row(
        7,
        "2025-07-06",
        json.dumps(
            [make_coin_record('q"\\\n', 1, name="名前", tags=[], ID="upper")], indent=2
        ),
    ),
    make_response_row(
        8, "2025-07-06", [make_coin_record("lost"), {"symbol": "no id"}, {}]
    ),
    make_response_row(9, "2025-07-06", [make_coin_record("lost"), None]),
    make_response_row(
        10,
        "2025-07-06",
        [
            make_coin_record("lost"),
            make_coin_record(None),
            7,
            [make_coin_record("nested")],
        ],
    ),
    make_response_row(11, "2025-07-06", [make_coin_record("lost")], 500),
    make_response_row(12, "2025-07-06", [make_coin_record("lost")], None),
    make_response_row(13, "2025-07-06", json.dumps(make_coin_record("lost"))),
    make_response_row(
        14,
        "2025-07-06",
        json.dumps([make_coin_record("lost"), make_coin_record("cut")])[:-9],
    ),
    make_response_row(
        15, "2025-07-06", json.dumps([make_coin_record("lost")]) + " and more"
    ),
    make_response_row(16, "2025-07-06", "<html>Busy</html>"),
    make_response_row(17, "2025-07-06", " [ ] "),
    make_response_row(18, "2025-07-06", "null"),
    make_response_row(19, "2025-07-06", ""),
    make_response_row(20, "2025-07-06", None),
]

_ALBA = make_country_record(
    "Alba",
    "ALB",
    cca2="AL",
    region="North",
    subregion="Coast",
    population=5_000_000_000,
)
COUNTRY_RESPONSES = [
    make_response_row(
        1,
        "2025-01-31 23:59",
        [
            _ALBA,
            make_country_record("Nowhere", None),
            make_country_record("", "", region="", population="7"),
        ],
    ),
    make_response_row(
        1,
        "2025-01-31 23:59",
        [
            _ALBA,
            make_country_record("Nowhere", None),
            make_country_record("", "", region="", population="7"),
        ],
    ),
    make_response_row(
        2,
        "2025-02-01",
        [
            _ALBA,
            make_country_record("Älba ", "ALB", population=1.5),
            make_country_record("Low", "alb", population=0),
        ],
    ),
    make_response_row(3, "2025-02-03", [make_country_record("Other", "ALB")]),
    make_response_row(
        4,
        "2025-02-03",
        [
            _ALBA,
            make_country_record(
                "Bry", "BRY", region="North", population=None, extra={"cca3": "X"}
            ),
        ],
    ),
    make_response_row(
        5,
        "2025-01-06",
        [_ALBA, make_country_record("Bry", "BRY", region="North", population=3)],
    ),
    make_response_row(
        6,
        "2025-02-04",
        [
            make_country_record("Lost", "LST"),
            {"name": {"native": {"common": "Deep"}}, "cca3": "DEE"},
        ],
    ),
    make_response_row(
        7, "2025-02-04", [make_country_record("Lost", "LST"), {"name": "Plain"}]
    ),
    make_response_row(
        8,
        "2025-02-04",
        [make_country_record("Lost", "LST"), make_country_record(None, "NUL")],
    ),
    make_response_row(9, "2025-02-04", [make_country_record("Lost", "LST"), None]),
    make_response_row(10, "2025-02-04", [make_country_record("Lost", "LST")], 404),
    make_response_row(11, "2025-02-04", json.dumps(make_country_record("Lost", "LST"))),
    make_response_row(12, "2025-02-04", []),
]

ODD_TABLES = {
    "orders": ORDERS,
    "lineitem": LINEITEM,
    "customer": [(10, 1), (11, None), (12, 2), (13, 404)],
    "nation": [(1, "Alba", 1), (2, "Bry", 404)],
    "region": [(1, "North")],
    "order_lines": ORDER_LINES,
    "menu_items": MENU_ITEMS,
    "addresses": ADDRESSES,
    "ingredients": INGREDIENTS,
    "recipes": RECIPE_ROWS,
    "inventory": INVENTORY_ROWS,
    "staff": STAFF_ROWS,
    "shifts": SHIFT_ROWS,
    "rota": ROTA_ROWS,
    "coin_rates": COIN_RATES,
    "market_responses": MARKET_RESPONSES,
    "country_responses": COUNTRY_RESPONSES,
}

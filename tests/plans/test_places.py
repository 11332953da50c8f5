"""Tests for address matching on synthetic addresses with known ground truth."""

import random
from collections import defaultdict
from itertools import combinations
from string import ascii_lowercase

from martsmith.plans.customers.places import match_addresses, build_place_report
from tests.rows import Line, create_df, values

ADDRESS_GROUPS = [
    [
        ("12 Harbour Street", None, "Ashby", "00100"),
        ("12 Harbour Street", "", "Ashby", "00100"),
        (" 12  HARBOUR st. ", None, "ASHBY ", "00100"),
        ("12 Harbor Street", None, "Ashby", "00100"),
        ("12Harbour Street", None, "Ashby", "00100"),
        ("12 HarbourStreet", None, "Ashby", "00100"),
        ("12 Habrour St", None, "Ashby", "00100"),
        ("12 Hárbour Street", 'Gate "North", ring twice', "Ashbey", " 00100"),
    ],
    [
        ("12 Harbour Street", "Flat 3", "Ashby", "00100"),
        ("12 Harbour Street", "apt. 3", "Ashby", "00100"),
        ("12 Harbour Street #3", None, "Ashby", "00100"),
    ],
    [("12 Harbour Street", "Flat 4", "Ashby", "00100")],
    [("13 Harbour Street", None, "Ashby", "00100")],
    [("12a Harbour Street", None, "Ashby", "00100")],
    [("12 Harbour Road", None, "Ashby", "00100")],
    [("12 Harbour Street", None, "Bexley", "00200")],
    [("1 Oak Road", None, "Ashby", "00100"), ("1 Oak Rd", None, "Ashby", "00100")],
    [("1 Oat Road", None, "Ashby", "00100")],
    [("3 Oak Road", None, "Ashby", "00100"), ("3 Oak Raod", None, "Ashby", "00100")],
    [("4 Elm Street", None, "Ashby", "00100"), ("4 Elm Stret", None, "Ashby", "00100")],
    *(
        [(f"5 {name} Road", None, "Ashby", "00100")]
        for name in ("Mill", "Hill", "Hall")
    ),
    # Consecutive names are one edit apart: the frequent ones must not merge, and the typo must not
    # transitively link the last one.
    [*[("6 Baker Lane", None, "Ashby", "00100")] * 2],
    [
        *[("6 Maker Lane", None, "Ashby", "00100")] * 3,
        ("6 Mayer Lane", None, "Ashby", "00100"),
    ],
    [("6 Layer Lane", None, "Ashby", "00100")],
    [("", None, "", "")],
]


def test_matches_addresses_if_and_only_if_same_place(spark):
    rows = [
        (100 * group_index + n, *address)
        for group_index, group in enumerate(ADDRESS_GROUPS)
        for n, address in enumerate(group)
    ]
    matched_groups = defaultdict(list)
    for add_id, place_id in values(
        match_addresses(create_df(spark, "addresses", rows))
    ):
        matched_groups[place_id].append(ADDRESS_GROUPS[add_id // 100][add_id % 100])
    assert list(matched_groups.values()) == ADDRESS_GROUPS


def test_place_report_uses_most_common_spelling_and_counts_distinct_orders(spark):
    streets = ["5 Harbor Street", "5 Harbour Street", "6 Harbour Street"]
    addresses_df = create_df(
        spark,
        "addresses",
        [(n, street, None, "Ashby", "1") for n, street in enumerate(streets)],
    )
    orders = [("o1", 0), ("o1", 1), ("o2", 1), ("o3", None), ("o4", 404)]
    lines_df = create_df(
        spark,
        "order_lines",
        [Line(0, order_id, add_id=add_id) for order_id, add_id in orders],
    )
    report_df = build_place_report(addresses_df, lines_df)
    assert values(
        report_df, "add_id", "delivery_address1", "place_addresses", "place_orders"
    ) == [
        (0, "5 Harbour Street", 2, 2),
        (1, "5 Harbour Street", 2, 2),
        (2, "6 Harbour Street", 1, 0),
    ]


def test_matches_synthetic_variants_with_high_precision_and_recall(spark):
    rng = random.Random(0)

    def add_typo(word):
        pos = rng.randrange(1, len(word) - 1)
        letter = rng.choice(ascii_lowercase)
        edits = [
            word[pos + 1],
            letter + word[pos + 1],
            letter + word[pos : pos + 2],
            word[pos + 1] + word[pos],
        ]
        return word[:pos] + rng.choice(edits) + word[pos + 2 :]

    rows, ground_truth = [], []
    for street_id in range(60):
        name = "".join(
            rng.choices(["ba", "mor", "len", "to", "ri", "gal", "ven", "sku"], k=4)
        ).title()
        suffix, abbreviation = rng.choice(
            [("Street", "St."), ("Road", "Rd"), ("Avenue", "Ave")]
        )
        for house_number in range(1, 11):
            variants = [
                f"{house_number}{name.upper()}  {abbreviation}",
                f"{house_number} {add_typo(name)} {suffix}",
            ]
            variants.append(f"{house_number} {name} {add_typo(suffix)}")
            for address_line in [
                f"{house_number} {name} {suffix}",
                *rng.sample(variants, rng.randrange(3)),
            ]:
                ground_truth.append((len(rows), (street_id, house_number)))
                rows.append(
                    (len(rows), address_line, None, "Ashby", str(street_id % 3))
                )

    def get_matching_pairs(assignments):
        return {
            (left[0], right[0])
            for left, right in combinations(assignments, 2)
            if left[1] == right[1]
        }

    predicted = get_matching_pairs(
        values(match_addresses(create_df(spark, "addresses", rows)))
    )
    expected = get_matching_pairs(ground_truth)
    assert len(predicted & expected) >= 0.99 * len(predicted) and len(
        predicted & expected
    ) >= 0.97 * len(expected)

"""Address matching: resolve different spellings of the same physical address to one place.

Rows match if they have the same postal code, house number and flat, and their street and city are equal
ignoring case, accents, spacing, punctuation, abbreviations and typos. Numbers are never fuzzy-matched,
since 12 and 13 are different addresses. The city, street name and street type are corrected
separately, each to a more frequent spelling within the same area.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    count,
    create_map,
    explode,
    left,
    length,
    lit,
    min_by,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from martsmith.functions.text import folded, one_edit_patterns
from martsmith.operators.joins import join_dimension
from martsmith.operators.skew import ensure_parallelism
from martsmith.plans.restaurant.sales import ADDRESS_COLUMNS, order_count
from martsmith.session import materialize

# Common postal abbreviations and their expansions.
ABBREVIATIONS = {
    "av": "avenue",
    "ave": "avenue",
    "blvd": "boulevard",
    "cl": "close",
    "cres": "crescent",
    "ct": "court",
    "dr": "drive",
    "hwy": "highway",
    "ln": "lane",
    "pl": "place",
    "rd": "road",
    "sq": "square",
    "st": "street",
    "ter": "terrace",
}
STREET_TYPES = sorted(set(ABBREVIATIONS.values()))

# In shorter names, a single letter can distinguish real streets, e.g. Oak Road and Oat Road.
MIN_LETTERS_FOR_TYPO = 5
# A spelling used by multiple rows is a typo only if the alternative is at least this many times as frequent.
_MIN_FREQUENCY_RATIO = 3

_FLAT_PATTERN = r"(?:\b(?:flat|apartment|apt|unit|suite|room)\.?|#)(?:\s+|(?=\d))(\p{L}?\d+\p{L}?|\p{L})\b"
_BARE_FLAT_PATTERN = r"^\s*(\p{L}?\d+\p{L}?)\s*$"
# Up to two letters stay attached to a number, as in 12a and 5th.
_DIGIT_WORD_BOUNDARY_PATTERN = r"(?<=\d)(?=\p{L}{3})|(?<=\p{L}{3})(?=\d)"
_STREET_KEY = ("zipcode", "city", "name", "kind")
_ADDRESS_KEY = ("street", "house", "flat")


def match_addresses(addresses: DataFrame) -> DataFrame:
    """Map each ``add_id`` to a ``place_id``: the place's lowest ``add_id`` with the most frequent street spelling."""
    parsed = materialize(
        _parse_addresses(ensure_parallelism(addresses)), "parsed-addresses"
    )
    canonical = materialize(
        join_dimension(parsed, _canonicalize_streets(parsed), _STREET_KEY, "inner"),
        "doors",
    )
    most_frequent_first = struct(-col("spelling_rows"), "add_id")
    places = canonical.groupBy(*_ADDRESS_KEY).agg(
        min_by("add_id", most_frequent_first).alias("place_id")
    )
    return join_dimension(canonical, places, _ADDRESS_KEY, "inner").select(
        "add_id", "place_id"
    )


def build_place_report(addresses: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each address row with its place's id, canonical address, address count and order count."""
    matches = materialize(match_addresses(addresses), "address-matches")
    matched_lines = join_dimension(
        lines.select("add_id", "order_id"), matches, "add_id", "inner"
    )
    order_counts = matched_lines.groupBy("place_id").agg(order_count())
    places = (
        matches.groupBy("place_id")
        .agg(count("*").alias("place_addresses"))
        .join(
            order_counts.withColumnRenamed("order_count", "place_orders"),
            "place_id",
            "left",
        )
        .join(addresses.withColumnRenamed("add_id", "place_id"), "place_id")
        .fillna({"place_orders": 0})
    )
    return join_dimension(
        matches, materialize(places, "places"), "place_id", "inner"
    ).select("add_id", "place_id", *ADDRESS_COLUMNS, "place_addresses", "place_orders")


def _parse_addresses(addresses: DataFrame) -> DataFrame:
    """Parse addresses into normalized components. A second line with no flat is ignored as a delivery note."""
    first_line = col("first_line")
    second_line = col("second_line")
    abbreviation_map = create_map(
        *(lit(word) for pair in ABBREVIATIONS.items() for word in pair)
    )
    words = transform(
        regexp_extract_all("street_line", lit(r"(?<![\p{L}\d])\p{L}+(?![\p{L}\d])"), 0),
        lambda word: coalesce(try_element_at(abbreviation_map, word), word),
    )
    flat_candidates = [
        regexp_extract(second_line, _FLAT_PATTERN, 1),
        regexp_extract(second_line, _BARE_FLAT_PATTERN, 1),
        regexp_extract(first_line, _FLAT_PATTERN, 1),
    ]
    street_text = array_join("words", "")
    last_word = when(size("words") > 1, try_element_at("words", lit(-1))).otherwise("")
    street_type = coalesce(
        regexp_substr(street_text, lit(f"({'|'.join(STREET_TYPES)})$")), last_word
    )
    return (
        addresses.withColumns(
            {
                "first_line": folded("delivery_address1"),
                "second_line": folded("delivery_address2"),
            }
        )
        .withColumn(
            "street_line",
            regexp_replace(
                regexp_replace(first_line, _FLAT_PATTERN, " "),
                _DIGIT_WORD_BOUNDARY_PATTERN,
                " ",
            ),
        )
        .withColumn("words", words)
        .withColumn("kind", street_type)
        .select(
            "add_id",
            _strip_non_alphanumeric(folded("delivery_zipcode")).alias("zipcode"),
            _strip_non_alphanumeric(folded("delivery_city")).alias("city"),
            left(street_text, length(street_text) - length("kind")).alias("name"),
            "kind",
            array_join(
                regexp_extract_all("street_line", lit(r"\p{L}*\d[\p{L}\d]*"), 0), " "
            ).alias("house"),
            coalesce(
                *(nullif(flat, lit("")) for flat in flat_candidates), lit("")
            ).alias("flat"),
        )
    )


def _strip_non_alphanumeric(text: Column) -> Column:
    return regexp_replace(text, r"[^\p{L}\d]", "")


def _canonicalize_streets(parsed: DataFrame) -> DataFrame:
    """Return each street spelling with its row count and canonical ``street``."""
    counts = parsed.groupBy(*_STREET_KEY).agg(count("*").alias("spelling_rows"))
    spellings = materialize(
        counts.withColumn("spelling", struct(*_STREET_KEY)), "street-spellings"
    )
    spellings = _correct_typos(spellings, "city", ["zipcode"])
    spellings = _correct_typos(
        spellings, "kind", ["zipcode", "city", "name"], known=STREET_TYPES
    )
    spellings = _correct_typos(spellings, "name", ["zipcode", "city", "kind"])
    return spellings.select(
        "spelling.*", "spelling_rows", concat_ws(",", *_STREET_KEY).alias("street")
    )


def _correct_typos(
    spellings: DataFrame, column: str, group_cols: list[str], known: Sequence[str] = ()
) -> DataFrame:
    """Replace each rare value of ``column`` with the most frequent value in its group that is one edit away.

    ``known`` values are always valid. A replaced value is never a correction target, so corrections do not chain.
    """
    is_known = col(column).isin(*known)
    row_count = col("rows")
    priority = struct(
        is_known.alias("is_known"),
        row_count,
        length(column).alias("letters"),
        col(column).alias("value"),
    )
    is_candidate = is_known | (length(column) >= MIN_LETTERS_FOR_TYPO)
    is_rare = (
        col("best.is_known")
        | (row_count == 1)
        | (row_count * _MIN_FREQUENCY_RATIO <= col("best.rows"))
    )
    typos = (
        spellings.groupBy(*group_cols, column)
        .agg(F.sum("spelling_rows").alias("rows"))
        .withColumn("pattern", explode(one_edit_patterns(col(column))))
        # Values that share a pattern differ by one character, so the alphabet size bounds each window partition.
        .withColumn(
            "best",
            F.max(when(is_candidate, priority)).over(
                Window.partitionBy(*group_cols, "pattern")
            ),
        )
        .groupBy(*group_cols, column, "rows")
        .agg(F.max("best").alias("best"))
        .filter(~is_known & is_rare & (col("best.value") != col(column)))
        .select(*group_cols, column, col("best.value").alias("meant"))
    )
    typos = materialize(typos, "typos")
    corrections = join_dimension(
        typos,
        typos.select(*group_cols, col(column).alias("meant")),
        [*group_cols, "meant"],
        "left_anti",
    )
    corrected = join_dimension(
        spellings, corrections, [*group_cols, column]
    ).withColumn(column, coalesce("meant", column))
    return materialize(corrected.drop("meant"), "street-spellings")

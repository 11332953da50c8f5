"""Parse landed market responses into typed, validated coin records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    explode,
    forall,
    get,
    inline,
    lit,
    lower,
    parse_json,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from martsmith.functions.decimals import is_number, is_positive_number, parse_decimal
from martsmith.functions.times import MINUTE, floor_instant
from martsmith.operators.skew import ensure_parallelism
from martsmith.sources import feeds
from martsmith.sources.schemas import COIN_RATES

ID_PATH = "$.id"

# Maps each numeric column of the rate fact table to its field name in the feed.
NUMBER_FIELDS = {
    "price": "current_price",
    "market_cap": "market_cap",
    "total_volume": "total_volume",
    "high_24h": "high_24h",
    "low_24h": "low_24h",
    "price_change_24h": "price_change_24h",
    "price_change_pct_24h": "price_change_percentage_24h",
}
VALUE_COLUMNS = ("coin_id", "snapshot_ts", "symbol", "name", *NUMBER_FIELDS)


def parse_feed_records(responses: DataFrame) -> DataFrame:
    """Explode successful responses into one row per record, skipping malformed responses.

    Each row has the columns from ``_parse_and_validate_records`` plus ``snapshot_ts``, its position in the
    feed, ``raw`` and ``is_superseded`` (true if the same coin appears later in the response). Duplicate
    responses are left for the upserts to deduplicate, which avoids shuffling the response bodies.
    """
    is_loadable = forall("by_id", lambda entry: entry["id"].isNotNull())
    indexed_records = _index_and_flag_duplicates(col("elements"), col("by_id"))
    records = (
        ensure_parallelism(feeds.filter_successful_responses(responses))
        .withColumn("body", feeds.escape_json_numbers(col("body")))
        .transform(feeds.with_elements)
        .withColumn("by_id", _sort_positions_by_id(col("elements")))
        .select("fetched_at", "response_id", inline(when(is_loadable, indexed_records)))
        .withColumns(
            {
                "snapshot_ts": floor_instant(col("fetched_at"), MINUTE),
                "raw": feeds.to_exact_json("record"),
            }
        )
    )
    return _parse_and_validate_records(records)


def parse_staged_records(staged: DataFrame) -> DataFrame:
    """Re-parse and validate staging rows from their raw JSON."""
    raw_records = staged.select(
        "snapshot_ts", *feeds.RECORD_ORDER, lit(False).alias("is_superseded"), "raw"
    )
    # Parse inside a generator; with a plain column, Spark would re-parse in every downstream filter predicate.
    record = explode(array(parse_json(feeds.escape_json_numbers(col("raw")))))
    return _parse_and_validate_records(raw_records.withColumn("record", record))


def get_valid_rates(records: DataFrame) -> DataFrame:
    """Return the valid, non-superseded records for the fact table, with lowercased symbols."""
    valid_records = records.filter(
        ~col("is_superseded") & col("reject_reason").isNull()
    )
    return valid_records.select(
        "coin_id",
        "snapshot_ts",
        lower("symbol").alias("symbol"),
        "name",
        *NUMBER_FIELDS,
        "fetched_at",
        "response_id",
    )


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return the non-superseded records that failed validation, each with its reject reason."""
    invalid_records = records.filter(
        ~col("is_superseded") & col("reject_reason").isNotNull()
    )
    return invalid_records.select(
        "response_id", "record_no", "coin_id", "snapshot_ts", "reject_reason", "raw"
    )


def _sort_positions_by_id(elements: Column) -> Column:
    """Return each element's ``id`` and array index (``place``), sorted so that duplicate ids are adjacent."""

    def build_entry(element: Column, index: Column) -> Column:
        return struct(
            feeds.extract_exact_text(element, ID_PATH).alias("id"), index.alias("place")
        )

    return sort_array(transform(elements, build_entry))


def _index_and_flag_duplicates(elements: Column, sorted_entries: Column) -> Column:
    """Wrap each element as a ``record`` with its ``record_no``, flagging it if a later one has the same id."""

    def build_record(entry: Column, next_entry: Column) -> Column:
        return struct(
            (entry["place"] + 1).alias("record_no"),
            entry["id"].eqNullSafe(next_entry["id"]).alias("is_superseded"),
            get(elements, entry["place"]).alias("record"),
        )

    return zip_with(
        sorted_entries,
        F.slice(sorted_entries, 2, array_size(sorted_entries)),
        build_record,
    )


def _parse_and_validate_records(records: DataFrame) -> DataFrame:
    """Replace ``record`` with ``coin_id``, ``symbol``, ``name``, the numeric columns and ``reject_reason``."""
    fields = {"coin_id": "id", "symbol": "symbol", "name": "name"} | NUMBER_FIELDS
    schema = COIN_RATES.stored_schema
    numeric_columns = {
        name: parse_decimal(col(name), schema[name].dataType) for name in NUMBER_FIELDS
    }
    return (
        records.withColumns(
            {
                name: feeds.extract_exact_text("record", f"$.{field}")
                for name, field in fields.items()
            }
        )
        .withColumns({"price_text": col("price")} | numeric_columns)
        .withColumn("reject_reason", _reject_reason(col("price_text")))
        .drop("record", "price_text")
    )


def _reject_reason(price_text: Column) -> Column:
    def is_empty(name: str) -> Column:
        return coalesce(name, lit("")) == ""

    return (
        when(price_text.isNull(), "price_missing")
        .when(~is_number(price_text), "price_not_numeric")
        .when(~is_positive_number(price_text), "price_not_positive")
        .when(col("price").isNull(), "price_overflow")
        .when(is_empty("coin_id"), "empty_id")
        .when(is_empty("symbol"), "empty_symbol")
        .when(is_empty("name"), "empty_name")
    )

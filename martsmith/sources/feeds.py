"""Parsing of raw responses landed from JSON feeds.

A response has ``response_id``, ``fetched_at``, ``http_status`` and ``body``, and a valid body is an
array of records. Bodies are parsed once into Spark's variant type, which preserves unknown fields and JSON
types. The session must be configured with ``session.FEED_SETTINGS``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    concat,
    create_map,
    lit,
    regexp_replace,
    replace,
    schema_of_variant,
    size,
    split,
    substring,
    to_json,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from martsmith.operators.joins import join_dimension
from martsmith.session import materialize

HTTP_OK = 200
RECORD_ORDER = ("fetched_at", "response_id", "record_no")

_END_MARKER = "martsmith: end of body"
# Spark parses a number as a double if it has an exponent or exceeds the maximum decimal precision. Such numbers
# are escaped as strings prefixed with this marker, which is random so that it cannot collide with feed data.
_NUMBER_MARKER = uuid.uuid4().hex
_INEXACT_HINT_PATTERN = r"[0-9][eE]|[0-9.]{38}"
_INEXACT_NUMBER_PATTERN = r"(?=-?[0-9.]++[eE]|-?[0-9.]{38})-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?(?=\s*[,\]}])"
_OTHER_TOKEN_PATTERN = (
    rf'[^-+."0-9]++|"(?:[^"\\]++|\\.)*+"|(?!{_INEXACT_NUMBER_PATTERN})[-+.0-9eE]++'
)


def files_to_responses(text_files: DataFrame, root_depth: int) -> DataFrame:
    """Convert whole text files to responses, using the file modification time as ``fetched_at``.

    The ID is a hash of the content and the path after its first ``root_depth`` segments, so it stays
    stable when a file is touched, restored or redelivered.
    """
    segments = array_remove(split("_metadata.file_path", "/"), "")
    return text_files.select(
        xxhash64(F.slice(segments, root_depth + 1, size(segments)), "value").alias(
            "response_id"
        ),
        col("_metadata.file_modification_time").alias("fetched_at"),
        lit(HTTP_OK).alias("http_status"),
        col("value").alias("body"),
    )


def filter_successful_responses(responses: DataFrame) -> DataFrame:
    """Return the responses with HTTP status 200."""
    return responses.filter(col("http_status") == HTTP_OK)


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate responses by ``response_id``. Only the bodies of duplicate IDs are shuffled."""
    duplicate_ids = materialize(
        responses.groupBy("response_id").count().filter("count > 1").drop("count"),
        "repeated-ids",
    )
    deduplicated = join_dimension(
        responses, duplicate_ids, "response_id", "left_semi"
    ).dropDuplicates(["response_id"])
    return join_dimension(
        responses, duplicate_ids, "response_id", "left_anti"
    ).unionByName(deduplicated)


def escape_json_numbers(json_text: Column) -> Column:
    """Escape numbers that would lose precision in parsing. Read them with ``extract_exact_text`` or ``to_exact_json``."""
    quoted = regexp_replace(
        json_text,
        rf"\G((?:{_OTHER_TOKEN_PATTERN})*+)({_INEXACT_NUMBER_PATTERN})",
        f'$1"{_NUMBER_MARKER}$2"',
    )
    return when(json_text.rlike(_INEXACT_HINT_PATTERN), quoted).otherwise(json_text)


def extract_exact_text(record: Column | str, path: str) -> Column:
    """Extract a value like ``extract_text``, restoring escaped numbers to their original text."""
    return replace(extract_text(record, path), lit(_NUMBER_MARKER))


def to_exact_json(record: Column | str) -> Column:
    """Serialize a record to JSON, restoring escaped numbers to their original literals."""
    return regexp_replace(to_json(record), f'"{_NUMBER_MARKER}([^"]*)"', "$1")


def with_elements(responses: DataFrame) -> DataFrame:
    """Parse ``body`` and replace it with ``is_json`` and ``elements``, which is null unless the body is an array."""
    # Spark stops parsing after the first JSON value. Append a sentinel to the body to detect trailing content.
    parsed = try_parse_json(concat(lit("["), col("body"), lit(f',"{_END_MARKER}"]')))
    is_json = try_variant_get("_marked", "$[1]", "string").eqNullSafe(_END_MARKER)
    elements = when(is_json, try_variant_get("_marked", "$[0]", "array<variant>"))
    return (
        responses.withColumn("_marked", parsed)
        .withColumns({"is_json": is_json, "elements": elements})
        .drop("body", "_marked")
    )


def extract_text(record: Column | str, path: str) -> Column:
    """Return the value at a JSON path as a string, or null if it is missing or null."""
    return try_variant_get(record, path, "string")


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant: 'string', 'number', 'boolean', 'null', 'object' or 'array'."""
    # Keyed by the first two letters of the Spark type name; all other types are numeric.
    json_types = {
        "ST": "string",
        "BO": "boolean",
        "VO": "null",
        "OB": "object",
        "AR": "array",
    }
    by_prefix = create_map(*(lit(text) for pair in json_types.items() for text in pair))
    return coalesce(
        try_element_at(by_prefix, substring(schema_of_variant(value), 1, 2)),
        lit("number"),
    )

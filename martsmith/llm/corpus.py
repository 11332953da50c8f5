"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

# Characters that delimit words and pad lines: space, and ASCII tab through carriage return.
WHITESPACE = " \t\n\x0b\x0c\r"

_NUM_PREFIX_SUM_BUCKETS = 1024


def filter_valid_doc_ids(docs: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id`` and cast the column to long."""
    return docs.filter(col("doc_id").isNotNull()).withColumn(
        "doc_id", col("doc_id").cast("long")
    )


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce("text", lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping null ids and replacing null text with the empty string."""
    return filter_valid_doc_ids(docs).select("doc_id", text_or_empty().alias("text"))


def total_bytes(texts: DataFrame) -> int:
    """Return the total size in bytes of all texts and their ids."""
    return texts.agg(F.sum(octet_length("text").cast("long") + 8)).first()[0] or 0


def deduplicate_by_doc_id(docs: DataFrame, sort_key: Column) -> DataFrame:
    """Keep the record with the lowest ``sort_key`` per ``doc_id``, returned in full as a ``row`` struct."""
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("preference"))
    nested_df = docs.select(
        "doc_id", sort_key.alias("preference"), struct("*").alias("row")
    )
    return (
        nested_df.withColumn("place", row_number)
        .filter("place = 1")
        .select("doc_id", "row")
    )


def prefix_sum_bucket(*key_cols: Column | str) -> Column:
    """Hash a row's key columns into one of a fixed number of buckets for ``with_exclusive_prefix_sum``."""
    return pmod(xxhash64(*key_cols), lit(_NUM_PREFIX_SUM_BUCKETS))


def with_exclusive_prefix_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    group: Sequence[str],
    bucket: Column,
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Add the sum of ``value`` over the preceding rows of each group, ordered by ``bucket`` and then ``order_by``.

    A task sorts a single bucket or the per-bucket totals, never an entire group. Keys must be
    non-null. ``df`` is scanned twice, so it should be cheap to read.
    """
    keys = [*group, "_stretch"]
    df = df.withColumns({"_stretch": bucket, "_value": value.cast("long")})

    def sum_preceding(
        partition_cols: Sequence[Column | str], order_cols: Sequence[Column | str]
    ) -> Column:
        running_window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("_value").over(running_window) - col("_value")

    bucket_totals = df.groupBy(*keys).agg(F.sum("_value").alias("_value"))
    bucket_offsets = bucket_totals.select(
        *keys, sum_preceding(group, ["_stretch"]).alias("_base")
    )
    result_df = df.join(bucket_offsets, keys).withColumn(
        output_col, col("_base") + sum_preceding(keys, order_by)
    )
    return result_df.drop("_stretch", "_value", "_base")

"""Incremental line-level deduplication across documents.

Texts are split on line feeds; a null or empty text counts as one empty line. The deduplication key is the line
with ASCII whitespace trimmed and A to Z lowercased. For keys of at least ``min_length`` code points, only the first
document containing the key keeps its matching lines, including any repeats. Keys are compared by SHA-256 digest,
truncated to 128 bits. Rows with the same id each produce a result and are not deduplicated against each other.

To avoid skew, frequent lines are partially aggregated to one row per task before the shuffle, and their
occurrences are only joined on the composite key of hash and id. The texts are shuffled once.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    length,
    lit,
    percentile_approx,
    posexplode_outer,
    sequence,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

from martsmith.llm.corpus import (
    WHITESPACE,
    filter_valid_doc_ids,
    select_texts,
    text_or_empty,
)
from martsmith.llm.line_runs import LineRunStore
from martsmith.operators.skew import get_shuffle_partitions, ensure_parallelism
from martsmith.session import materialize, create_scratch_dir


def dedup_batch(
    docs: DataFrame, store: LineRunStore, batch_id: int, min_length: int = 10
) -> DataFrame:
    """Remove lines seen in earlier batches or under a lower id in this batch, and add the new hashes to ``store``.

    Returns ``doc_id``, ``n_lines``, ``n_dropped`` and ``document``, a struct of all input columns with the
    remaining lines as its ``text``. Texts with no dropped lines are unchanged, including null texts.
    """
    lines = _materialize_lines(docs, min_length)
    return _drop_duplicate_lines(docs, lines, store.add(batch_id, lines))


def dedup_lines(
    docs: DataFrame, num_batches: int = 4, min_length: int = 10
) -> DataFrame:
    """Deduplicate a full corpus like ``dedup_batch``, in batches of ascending ids, using a new store in scratch space.

    ``num_batches`` limits how much data is shuffled at once and does not affect the result.
    """
    spark = docs.sparkSession
    lines = _materialize_lines(docs, min_length)
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    upper_bounds = sorted(
        set(lines.agg(percentile_approx("doc_id", quantiles)).first()[0] or [])
    )[:-1]
    batch_id_col = sum(
        ((col("doc_id") > bound).cast("int") for bound in upper_bounds), lit(0)
    )

    store = LineRunStore(
        spark, create_scratch_dir(spark, "line-runs"), get_shuffle_partitions(docs)
    )
    first_occurrences = [
        store.add(batch_id, lines.filter(batch_id_col == batch_id))
        for batch_id in range(len(upper_bounds) + 1)
    ]
    return _drop_duplicate_lines(
        docs, lines, reduce(DataFrame.unionByName, first_occurrences)
    )


def _text_version() -> Column:
    """Return a hash that distinguishes different texts with the same ``doc_id``."""
    return xxhash64(text_or_empty()).alias("version")


def _materialize_lines(docs: DataFrame, min_length: int) -> DataFrame:
    texts = ensure_parallelism(select_texts(docs)).select(
        "doc_id", _text_version(), split("text", "\n").alias("lines")
    )
    lines = texts.select(
        "doc_id", "version", posexplode_outer("lines").alias("number", "line")
    )
    stripped = btrim("line", lit(WHITESPACE))
    dedup_key = translate(stripped, string.ascii_uppercase, string.ascii_lowercase)
    digest = unhex(substring(sha2(dedup_key, 256), 1, 32))
    line_hashes = lines.filter(length(stripped) >= min_length).select(
        "doc_id", "version", "number", digest.alias("hash")
    )
    return materialize(line_hashes, "lines")


def _drop_duplicate_lines(
    docs: DataFrame, lines: DataFrame, first_occurrences: DataFrame
) -> DataFrame:
    duplicate_lines = lines.join(first_occurrences, ["hash", "doc_id"], "left_anti")
    dropped_by_doc = duplicate_lines.groupBy("doc_id", "version").agg(
        collect_set("number").alias("dropped")
    )
    df = filter_valid_doc_ids(docs).select(
        "doc_id", _text_version(), struct("*").alias("document")
    )
    df = df.join(dropped_by_doc, ["doc_id", "version"], "left")
    df = df.withColumn("lines", split(coalesce("document.text", lit("")), "\n"))

    remaining_indices = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    deduplicated_text = array_join(
        transform(remaining_indices, lambda i: col("lines")[i]), "\n"
    )
    text = when(col("dropped").isNull(), col("document.text")).otherwise(
        deduplicated_text
    )
    return df.select(
        "doc_id",
        size("lines").cast("long").alias("n_lines"),
        coalesce(array_size("dropped"), lit(0)).cast("long").alias("n_dropped"),
        col("document").withField("text", text).alias("document"),
    )

"""Packs tokenized documents into fixed-length training sequences.

Each document is split into full-window chunks and one remainder. Only the histogram of chunk lengths is
collected for the planner, and only the plan is broadcast back. A chunk's position is derived from its rank
among chunks of the same length. Token ids are computed once and shuffled once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_repeat,
    broadcast,
    col,
    collect_list,
    concat,
    desc,
    expr,
    flatten,
    inline,
    least,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    row_number,
    size,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from martsmith.llm.arrays import to_binary_array, concat_ranges
from martsmith.llm.corpus import (
    prefix_sum_bucket,
    select_texts,
    with_exclusive_prefix_sum,
)
from martsmith.llm.pack_plan import Placement, plan_sequences
from martsmith.llm.tokens import DocumentEncoder, unpack_token_ids
from martsmith.operators.skew import ensure_parallelism
from martsmith.session import materialize

_PIECE_SCHEMA = (
    "doc_id long, content long, doc_tokens long, start long, length long, ids binary"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    window: int = 2048,
    max_padding: float = 0.02,
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, and pack them into sequences of at most ``window`` tokens.

    Returns one row per chunk: ``doc_id``, its ``start`` and ``length`` within the document's ``doc_tokens``,
    its ``sequence_id`` and ``offset`` in that sequence (both contiguous from 0), ``copy`` and its token ``ids``.
    The padding fraction is at most ``max_padding`` for all but the last sequence; remainders are split again
    where needed to achieve this. A null or empty text produces only ``end_id``. Rows with the same ``doc_id``
    are all packed, and ``copy`` numbers them from 0.
    """
    encoder = DocumentEncoder(docs.sparkSession, tokenizer_path, end_id)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, token_ids, token_counts in encoder.encode(batches):
            chunk_counts = -(-token_counts // window)
            doc_indices, starts = (
                np.repeat(np.arange(len(batch)), chunk_counts),
                concat_ranges(0, chunk_counts) * window,
            )
            lengths = np.minimum(token_counts[doc_indices] - starts, window)
            doc_columns = {
                name: batch[name].take(doc_indices) for name in ("doc_id", "content")
            }
            span_columns = {
                "doc_tokens": token_counts[doc_indices],
                "start": starts,
                "length": lengths,
            }
            yield pa.record_batch(
                {
                    **doc_columns,
                    **span_columns,
                    "ids": to_binary_array(token_ids, lengths),
                }
            )

    texts = ensure_parallelism(select_texts(docs)).withColumns(
        {"content": xxhash64("text"), "text": make_valid_utf8("text")}
    )
    tokenized = texts.mapInArrow(tokenize, _PIECE_SCHEMA)
    chunks = materialize(
        tokenized.withColumn("piece", monotonically_increasing_id()), "tokens"
    )

    # Sort longest first so that texts sharing a doc_id keep the same copy number across all of their chunks.
    copy_window = Window.partitionBy("doc_id", "start").orderBy(
        desc("doc_tokens"), "content", "piece"
    )
    placed_chunks = place_pieces(
        chunks.drop("ids").withColumn("copy", row_number().over(copy_window) - 1),
        window,
        max_padding,
    )
    byte_offset, byte_length = (
        (col(name) * encoder.id_type.itemsize).cast("int")
        for name in ("skipped", "length")
    )
    token_ids = encoder.widened(substring("ids", byte_offset + 1, byte_length))
    return placed_chunks.join(chunks.select("piece", "ids"), "piece").select(
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        "sequence_id",
        "offset",
        "copy",
        token_ids.alias("ids"),
    )


def place_pieces(chunks: DataFrame, window: int, max_padding: float) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each chunk, given its ``doc_id``, ``copy``, ``start`` and ``length``.

    A chunk that spans two sequences is split into two rows; ``skipped`` in the second is the length of the first.
    """
    placements = plan_sequences(
        dict(chunks.groupBy("length").count().collect()), window, max_padding
    )
    plan_columns = np.array(placements, np.int64).reshape(-1, len(Placement._fields)).T
    plan = chunks.sparkSession.createDataFrame(
        pa.table(list(plan_columns), names=Placement._fields)
    )

    key_columns = ["doc_id", "copy", "start"]
    ranked = with_exclusive_prefix_sum(
        chunks, "rank", lit(1), ["length"], prefix_sum_bucket(*key_columns), key_columns
    )
    placed_chunks = (
        ranked.join(broadcast(plan), "length")
        .withColumn("nth", col("rank") - col("first_rank"))
        .filter("nth >= 0 AND nth < pieces")
        .withColumn(
            "position",
            expr(
                f"position + (nth DIV per_sequence) * {window} + nth % per_sequence * length"
            ),
        )
    )

    head_length = least("length", window - col("position") % window)
    segments = array(
        struct(lit(0).cast("long").alias("skipped"), head_length.alias("size")),
        struct(
            head_length.alias("skipped"), (col("length") - head_length).alias("size")
        ),
    )
    segment_columns = {
        "start": col("start") + col("skipped"),
        "length": col("size"),
        "sequence_id": expr(f"(position + skipped) DIV {window}"),
        "offset": (col("position") + col("skipped")) % window,
    }
    split_chunks = (
        placed_chunks.select("*", inline(segments))
        .filter("size > 0")
        .withColumns(segment_columns)
    )
    return split_chunks.select(*chunks.columns, "skipped", "sequence_id", "offset")


def assemble_sequences(
    chunks: DataFrame, window: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its padded ``input_ids`` and the ``doc_ids`` and ``lengths`` of its chunks."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    sequences = (
        chunks.withColumn("ids", unpack_token_ids("ids"))
        .groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
    )
    token_ids = flatten("pieces.ids")
    return sequences.select(
        "sequence_id",
        concat(token_ids, array_repeat(lit(pad_id), window - size(token_ids))).alias(
            "input_ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
    )

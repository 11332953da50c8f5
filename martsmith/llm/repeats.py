"""Exact substring deduplication against earlier documents, using a partitioned suffix array.

A *window* is a substring of the minimum match length. Its *anchor* (minimizer) is the minimum hash of its
substrings of half that length. Equal windows have equal anchors, so the suffix array can be partitioned by anchor.
Adjacent windows usually share an anchor and are shuffled together as one *fragment* of text.

1. Partition the documents into blocks of a few megabytes and count the anchors across all blocks.
2. Skip fragments whose anchor occurs once, as they cannot be duplicates. Deduplicate the rest and shuffle
   them by anchor. For a heavily skewed anchor, shuffle each window by its own hash instead.
3. In each partition, sort the suffixes and report the *original* windows: those found in no earlier document.
4. In each block, remove the candidate windows that were not reported as original.

Hashes only determine partitioning; duplicates are identified by comparing bytes. The texts are
shuffled once, and steps 1, 2 and 4 reuse that shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    lit,
    min_by,
    pmod,
    substring,
    when,
    xxhash64,
)

from martsmith.llm.arrays import (
    to_binary_array,
    flatten_text_bytes,
    to_list_array,
    concat_ranges,
    runs,
    hash_int64,
    rebatch_by_key,
)
from martsmith.llm.corpus import select_texts
from martsmith.llm.suffix_array import (
    Q,
    covering_offsets,
    find_min_owners,
    encode_q_grams,
)
from martsmith.operators.joins import join_dimension
from martsmith.operators.skew import get_shuffle_partitions
from martsmith.session import materialize

_BLOCKS_PER_TASK = 4
# Batch sizes for sorting and hashing within a task.
_SORT_BATCH_BYTES = 1 << 19
_HASH_BATCH_BYTES = 1 << 15
# Each window of a fragment needs one bit in the integer bitmask that flags the original windows.
_MAX_WINDOWS = 31
_HASH_MULTIPLIER = 1_000_000_007

_ANCHOR_SCHEMA = "bucket long, block long, hashes array<int>, counts array<int>, is_varied array<boolean>"
_SHARED_ANCHOR_SCHEMA = (
    "block long, bucket long, hashes array<int>, is_common array<boolean>"
)
_FRAGMENT_SCHEMA = "route int, fragment binary, doc_id long, block long, position int"
_ORIGINAL_WINDOWS_SCHEMA = "block long, position int, original_windows int"
_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


def remove_duplicate_substrings(
    docs: DataFrame,
    length: int = 50,
    block_bytes: int = 4 << 20,
    common_anchor: int = 2048,
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that also occurs in a document with a smaller id.

    Returns ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as half-open UTF-8 byte ranges, and
    the ``kept`` bytes, which can end mid-character. Matches are found in the original input and never
    cross document boundaries. Null, empty and shorter texts are left unchanged, as are repeats within
    one document. Rows that share an id each get a result and are not deduplicated against each other.

    ``block_bytes`` and ``common_anchor`` bound per-task memory and do not affect the result.
    """
    if length < 2 * Q:
        raise ValueError(f"Repeats must be at least {2 * Q} bytes long")
    texts, num_blocks = _assign_blocks(
        select_texts(docs).withColumn("text", col("text").cast("binary")),
        length,
        block_bytes,
    )
    num_partitions = max(
        get_shuffle_partitions(docs), math.ceil(num_blocks / _BLOCKS_PER_TASK)
    )
    stages = _DedupStages(length, num_partitions, common_anchor)

    def repartition_and_group(df: DataFrame, key: str) -> GroupedData:
        return df.repartition(num_partitions, key).groupBy(key)

    def apply_per_block(
        stage: Callable[[pa.Table, pa.Table], pa.Table],
        metadata: DataFrame,
        schema: str,
    ) -> DataFrame:
        cogrouped = repartition_and_group(texts, "block").cogroup(
            repartition_and_group(metadata, "block")
        )
        return cogrouped.applyInArrow(
            lambda block_texts, block_metadata: stage(block_texts, block_metadata),
            schema,
        )

    anchor_counts = repartition_and_group(texts, "block").applyInArrow(
        lambda table: stages.count_anchors(table), _ANCHOR_SCHEMA
    )
    shared_anchors = repartition_and_group(anchor_counts, "bucket").applyInArrow(
        lambda table: stages.find_shared(table), _SHARED_ANCHOR_SCHEMA
    )
    originals = (
        apply_per_block(stages.cut_fragments, shared_anchors, _FRAGMENT_SCHEMA)
        .repartition(num_partitions, "route")
        .groupBy("route", "fragment")
        .agg(
            F.min("doc_id").alias("doc_id"),
            *(min_by(name, "doc_id").alias(name) for name in ("block", "position")),
        )
        .sortWithinPartitions("route")
        .mapInArrow(
            lambda batches: map(
                stages.find_originals,
                rebatch_by_key(batches, "route", _SORT_BATCH_BYTES),
            ),
            _ORIGINAL_WINDOWS_SCHEMA,
        )
        # Use empty arrays: Spark takes quadratic time to convert a long run of null arrays to Arrow.
        .withColumns({"hashes": array(), "is_common": array()})
    )
    return apply_per_block(
        stages.remove,
        shared_anchors.unionByName(originals, allowMissingColumns=True),
        _RESULT_SCHEMA,
    )


def _assign_blocks(
    texts: DataFrame, length: int, block_bytes: int
) -> tuple[DataFrame, int]:
    """Return the texts with a ``block`` column, and the number of blocks.

    Texts with the same prefix are co-located so that copies can be deduplicated within the block. A skewed
    prefix is salted across as many blocks as it needs. Rows that share an id must stay together, so they hash by id.
    """
    texts = texts.withColumn("opening", xxhash64(substring("text", 1, length)))
    sizes = materialize(
        texts.select(
            "doc_id", "opening", (F.length("text").cast("long") + 8).alias("size")
        ),
        "sizes",
    )
    total_bytes = sizes.agg(F.sum("size")).first()[0] or 1
    num_blocks = max(
        get_shuffle_partitions(texts), math.ceil(total_bytes / block_bytes)
    )
    num_salts = ceil(F.sum("size") / (total_bytes / num_blocks / 4))
    skewed_prefixes = (
        sizes.groupBy("opening").agg(num_salts.alias("parts")).filter("parts > 1")
    )
    duplicate_ids = (
        sizes.groupBy("doc_id")
        .agg((count("*") > 1).alias("is_repeated"))
        .filter("is_repeated")
    )
    texts = join_dimension(
        texts, materialize(skewed_prefixes, "crowded-openings"), "opening", base=sizes
    )
    texts = join_dimension(
        texts, materialize(duplicate_ids, "repeated-ids"), "doc_id", base=sizes
    )
    id_hash = xxhash64("doc_id")
    block_hash = when(col("is_repeated"), id_hash).otherwise(
        xxhash64("opening", pmod(id_hash, "parts"))
    )
    return (
        texts.select(
            "doc_id", "text", pmod(block_hash, lit(num_blocks)).alias("block")
        ),
        num_blocks,
    )


class _Fragments(NamedTuple):
    """Runs of consecutive windows in a block."""

    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray

    def take(self, rows: np.ndarray) -> _Fragments:
        return _Fragments(*(column[rows] for column in self))

    def cut(self, max_windows: np.ndarray | int) -> _Fragments:
        """Split the fragments so that each has at most ``max_windows`` windows."""
        max_windows = np.broadcast_to(max_windows, len(self.starts))
        chunk_counts = -(-self.windows // max_windows)
        parent_indices = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
        offsets = concat_ranges(0, chunk_counts) * max_windows[parent_indices]
        starts, window_counts, anchors = self.take(parent_indices)
        return _Fragments(
            starts + offsets,
            np.minimum(window_counts - offsets, max_windows[parent_indices]),
            anchors,
        )


class _TextBlock:
    """The texts of a block, concatenated in a deterministic order."""

    def __init__(self, texts: pa.Table, length: int, buckets: int):
        texts = texts.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.doc_ids = texts["doc_id"].to_numpy()
        self.data, self.offsets = flatten_text_bytes(texts["text"])
        self.length = length
        self.buckets = buckets

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def doc_at(self, positions: np.ndarray) -> np.ndarray:
        return self.doc_ids[self.row_at(positions)]

    def fragments(self) -> _Fragments:
        """Return all windows that lie within one text, as fragments. An anchor is a bucket followed by 32 hash bits."""
        num_windows = max(0, len(self.data) - self.length + 1)
        starts = [np.zeros(0, np.int64)]
        hashes = [np.zeros(0, np.uint64)]
        for batch_start in range(0, num_windows, _HASH_BATCH_BYTES):
            min_hashes = _compute_window_min_hashes(
                self.data[
                    batch_start : batch_start + _HASH_BATCH_BYTES + self.length - 1
                ],
                self.length,
            )
            run_starts, _ = runs(min_hashes)
            starts.append(batch_start + run_starts)
            hashes.append(hash_int64(min_hashes[run_starts]))
        starts = np.concatenate(starts)
        hashes = np.concatenate(hashes)

        start_limits = np.maximum(self.offsets[:-1], self.offsets[1:] - self.length + 1)
        boundaries = np.union1d(self.offsets, start_limits)
        boundaries = boundaries[boundaries < num_windows]
        insert_at = np.searchsorted(starts, boundaries, "right")
        starts = np.insert(starts, insert_at, boundaries)
        hashes = np.insert(hashes, insert_at, hashes[insert_at - 1])
        anchors = ((hashes >> 32) % self.buckets << 32 | hashes & 0xFFFFFFFF).view(
            np.int64
        )
        fragments = _Fragments(starts, np.diff(starts, append=num_windows), anchors)
        return fragments.take(
            (fragments.windows > 0) & (starts < start_limits[self.row_at(starts)])
        )

    def window_hashes(self, starts: np.ndarray) -> np.ndarray:
        hashes = np.zeros(starts.shape, np.uint64)
        for offset in covering_offsets(self.length):
            hashes *= _HASH_MULTIPLIER
            hashes += encode_q_grams(self.data, starts + offset)
        return hash_int64(hashes)

    def bytes_of(self, fragments: _Fragments) -> pa.Array:
        sizes = fragments.windows + self.length - 1
        max_size = _MAX_WINDOWS + self.length - 1
        rows = sliding_window_view(np.pad(self.data, (0, max_size)), max_size)[
            fragments.starts
        ]
        return to_binary_array(rows[np.arange(max_size) < sizes[:, None]], sizes)

    def first_starts(self, fragments: _Fragments) -> np.ndarray:
        """For each fragment, return the start offset of the first fragment with identical bytes."""
        codes = self.bytes_of(fragments).dictionary_encode().indices.to_numpy()
        first_indices, _ = runs(np.maximum.accumulate(codes))
        return fragments.starts[first_indices[codes]]


class _CandidateFragments:
    """The fragments of a block that have a shared anchor, and the distinct representatives that get shuffled."""

    def __init__(self, block: _TextBlock, shared_anchors: pa.Table):
        buckets = (
            shared_anchors["bucket"]
            .take(pc.list_parent_indices(shared_anchors["hashes"]))
            .to_numpy()
        )
        anchors = buckets << 32 | pc.list_flatten(
            shared_anchors["hashes"]
        ).to_numpy().view(np.uint32)
        self.common = anchors[pc.list_flatten(shared_anchors["is_common"]).to_numpy()]

        fragments = block.fragments()
        self.all = fragments.take(_is_in(fragments.anchors, anchors)).cut(_MAX_WINDOWS)
        first_starts = block.first_starts(self.all)
        distinct = self.all.take(first_starts == self.all.starts)
        chunks = distinct.cut(
            np.where(_is_in(distinct.anchors, self.common), 1, _MAX_WINDOWS)
        )
        first_chunk_starts = (
            block.first_starts(chunks) if len(self.common) else chunks.starts
        )
        self.sent = chunks.take(first_chunk_starts == chunks.starts)
        self.stand_ins = [(chunks, first_chunk_starts), (self.all, first_starts)]


@dataclass(frozen=True)
class _DedupStages:
    """Executor-side functions for each stage of the deduplication."""

    length: int
    buckets: int
    common_anchor: int

    def count_anchors(self, texts: pa.Table) -> pa.Table:
        block = _TextBlock(texts, self.length, self.buckets)
        starts, window_counts, all_anchors = block.fragments()
        anchors, counts = np.unique(all_anchors, return_counts=True)
        # Sample a few fragments by content hash. An anchor in thousands of contexts is almost always marked as varied,
        # while one that is frequent only because of exact copies, which are deduplicated anyway, rarely is.
        content_hashes = block.window_hashes(starts) + 2 * block.window_hashes(
            starts + window_counts - 1
        )
        is_sampled = content_hashes % math.ceil(self.common_anchor / 4) == 0
        bucket_starts, sizes = runs(anchors >> 32)
        return pa.table(
            {
                "bucket": anchors[bucket_starts] >> 32,
                "block": pa.repeat(texts["block"][0], len(bucket_starts)),
                "hashes": to_list_array(anchors.astype(np.int32), sizes),
                "counts": to_list_array(counts.astype(np.int32), sizes),
                "is_varied": to_list_array(
                    _is_in(anchors, all_anchors[is_sampled]), sizes
                ),
            }
        )

    def find_shared(self, anchor_counts: pa.Table) -> pa.Table:
        hashes = pc.list_flatten(anchor_counts["hashes"]).combine_chunks()
        codes = hashes.dictionary_encode().indices.to_numpy()
        totals = np.bincount(
            codes, pc.list_flatten(anchor_counts["counts"]).to_numpy()
        )[codes]
        is_varied = (
            np.bincount(codes, pc.list_flatten(anchor_counts["is_varied"]).to_numpy())[
                codes
            ]
            > 0
        )
        is_shared = totals > 1
        sizes = np.bincount(
            pc.list_parent_indices(anchor_counts["hashes"]).to_numpy()[is_shared],
            minlength=len(anchor_counts),
        )
        columns = {
            "block": anchor_counts["block"],
            "bucket": anchor_counts["bucket"],
            "hashes": to_list_array(hashes.filter(is_shared), sizes),
            "is_common": to_list_array(
                (is_varied & (totals > self.common_anchor))[is_shared], sizes
            ),
        }
        return pa.table(columns).filter(sizes > 0)

    def cut_fragments(self, texts: pa.Table, shared_anchors: pa.Table) -> pa.Table:
        block = _TextBlock(texts, self.length, self.buckets)
        candidates = _CandidateFragments(block, shared_anchors)
        fragments = candidates.sent
        partition_keys = fragments.anchors.astype(np.int32)
        is_skewed = _is_in(fragments.anchors, candidates.common)
        partition_keys[is_skewed] = block.window_hashes(
            fragments.starts[is_skewed]
        ).astype(np.int32)
        return pa.table(
            {
                "route": partition_keys,
                "fragment": block.bytes_of(fragments),
                "doc_id": block.doc_at(fragments.starts),
                "block": np.repeat(texts["block"].to_numpy()[:1], len(partition_keys)),
                "position": pa.array(fragments.starts, pa.int32()),
            }
        )

    def find_originals(self, fragments: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = flatten_text_bytes(fragments["fragment"])
        window_counts = np.diff(offsets) - self.length + 1
        doc_ids = np.repeat(fragments["doc_id"].to_numpy(), window_counts)
        is_original = doc_ids == find_min_owners(
            data, concat_ranges(offsets[:-1], window_counts), doc_ids, self.length
        )
        bitmasks = np.add.reduceat(
            is_original << concat_ranges(0, window_counts),
            np.cumsum(window_counts) - window_counts,
        )
        result = fragments.select(["block", "position"]).append_column(
            "original_windows", pa.array(bitmasks, pa.int32())
        )
        return result.filter(bitmasks > 0)

    def remove(self, texts: pa.Table, metadata: pa.Table) -> pa.Table:
        block = _TextBlock(texts, self.length, self.buckets)
        candidates = _CandidateFragments(
            block, metadata.filter(metadata["bucket"].is_valid())
        )
        originals = metadata.select(["position", "original_windows"]).drop_null()
        fragment_indices, window_offsets = np.nonzero(
            originals["original_windows"].to_numpy()[:, None] >> np.arange(_MAX_WINDOWS)
            & 1
        )
        is_original = np.zeros(len(block.data), bool)
        is_original[
            originals["position"].to_numpy()[fragment_indices] + window_offsets
        ] = True
        # A fragment inherits its representative's flags only within one document; in a later one it is a duplicate.
        for (starts, window_counts, _), first_starts in candidates.stand_ins:
            same_doc = (starts != first_starts) & (
                block.doc_at(starts) == block.doc_at(first_starts)
            )
            is_original[concat_ranges(starts[same_doc], window_counts[same_doc])] = (
                is_original[
                    concat_ranges(first_starts[same_doc], window_counts[same_doc])
                ]
            )
        candidate_positions = concat_ranges(
            candidates.all.starts, candidates.all.windows
        )
        return _remove_windows(
            block, candidate_positions[~is_original[candidate_positions]]
        )


def _remove_windows(block: _TextBlock, positions: np.ndarray) -> pa.Table:
    rows = block.row_at(positions)
    is_span_start = np.ones(len(positions), bool)
    is_span_start[1:] = (np.diff(positions) > block.length) | (np.diff(rows) > 0)
    starts = positions[is_span_start]
    ends = positions[np.roll(is_span_start, -1)] + block.length
    rows = rows[is_span_start]

    segment_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(block.data)
    )
    remaining_bytes = block.data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    sizes = np.diff(block.offsets)
    spans = pa.StructArray.from_arrays(
        [starts - block.offsets[rows], ends - block.offsets[rows]], ["start", "end"]
    )
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_bytes": sizes,
            "spans": to_list_array(spans, np.bincount(rows, minlength=len(sizes))),
            "kept": to_binary_array(
                remaining_bytes,
                sizes - np.bincount(rows, ends - starts, len(sizes)).astype(np.int64),
            ),
        }
    )


def _compute_window_min_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """For each window, compute the minimum hash of its substrings of half the window length."""
    gram_hashes = hash_int64(encode_q_grams(data))
    min_hashes = np.zeros(len(data) - length // 2 + 1, np.uint64)
    for offset in covering_offsets(length // 2):
        min_hashes *= _HASH_MULTIPLIER
        min_hashes += gram_hashes[offset : offset + len(min_hashes)]
    num_covered = 1
    num_substrings = length - length // 2 + 1
    while num_covered < num_substrings:
        step = min(num_covered, num_substrings - num_covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        num_covered = num_covered + step
    return min_hashes


def _is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(values, pa.array(value_set)).to_numpy(zero_copy_only=False)

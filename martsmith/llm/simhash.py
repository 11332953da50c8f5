"""Group near-duplicate documents by their SimHash fingerprints (Charikar, 2002).

Grouping reads the texts once and never shuffles them. Fingerprints are deduplicated before the
search, so many copies of a document cost no more to search than one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, xxhash64

from martsmith.llm.arrays import (
    flatten_text_bytes,
    lengths_to_offsets,
    concat_ranges,
    split_batches_by_text_size,
)
from martsmith.llm.corpus import (
    filter_valid_doc_ids,
    deduplicate_by_doc_id,
    select_texts,
)
from martsmith.llm.hamming import FINGERPRINT_BITS, find_spanning_edges
from martsmith.operators.graph import connected_components
from martsmith.operators.joins import join_dimension
from martsmith.operators.skew import ensure_parallelism
from martsmith.session import materialize

_HASH_SEED = 42
_TEXT_BYTES_PER_BATCH = 1 << 19
_SHINGLES_PER_BATCH = 1 << 18


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint``, a long with the bits set in more than half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace, and ASCII letters are lowercased. Every occurrence of a shingle counts.
    A text shorter than ``shingle_words`` forms a single shingle, and a text with no words has fingerprint 0.
    """

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_text_size(batches, _TEXT_BYTES_PER_BATCH):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "fingerprint": _compute_simhashes(batch["text"], shingle_words),
                }
            )

    return ensure_parallelism(select_texts(docs)).mapInArrow(
        fingerprint_batches, "doc_id long, fingerprint long"
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in the connected component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``; fingerprint 0 gets
    no special treatment. Rows with duplicate ids are grouped independently, each by its own text.
    """
    fingerprints = materialize(
        compute_fingerprints(docs, shingle_words), "fingerprints"
    )
    distinct_df = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")),
        "distinct-prints",
    )
    components = connected_components(
        find_spanning_edges(distinct_df, max_distance)
    ).withColumnRenamed("node", "fingerprint")

    members = distinct_df.join(components, "fingerprint", "left")
    members = members.withColumn("component", coalesce("component", "fingerprint"))
    members = materialize(members, "members")
    component_ids = members.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    groups = join_dimension(members, component_ids, "component").select(
        "fingerprint", "component_id"
    )
    return join_dimension(fingerprints, groups, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the document with the minimum id in each group, with all its columns, deduplicated by id."""
    representatives = find_near_duplicate_groups(
        docs, shingle_words, max_distance
    ).filter("doc_id = component_id")
    deduplicated_df = deduplicate_by_doc_id(
        filter_valid_doc_ids(docs), xxhash64("text")
    )
    return deduplicated_df.join(
        representatives.select("doc_id"), "doc_id", "left_semi"
    ).select("row.*")


def _compute_simhashes(texts: pa.Array, shingle_words: int) -> np.ndarray:
    normalized = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    words = pc.ascii_split_whitespace(normalized)
    # Append one space to every word so that each shingle is a contiguous slice of the buffer.
    data, word_starts = flatten_text_bytes(
        pc.binary_join_element_wise(words.flatten(), "", " ")
    )
    data = data.tobytes()
    word_counts = pc.list_value_length(words).to_numpy()
    shingle_sizes = np.minimum(word_counts, shingle_words)
    shingle_counts = np.where(
        pc.binary_length(normalized).to_numpy() > 0, word_counts - shingle_sizes + 1, 0
    )
    row_indices = np.repeat(np.arange(len(texts)), shingle_counts)
    first_words = concat_ranges(lengths_to_offsets(word_counts)[:-1], shingle_counts)
    starts = word_starts[first_words]
    ends = word_starts[first_words + shingle_sizes[row_indices]] - 1

    byte_to_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
    bit_counts = np.zeros((len(texts), FINGERPRINT_BITS // 8, 8))
    for chunk_start in range(0, len(row_indices), _SHINGLES_PER_BATCH):
        chunk = slice(chunk_start, chunk_start + _SHINGLES_PER_BATCH)
        shingles = [
            data[start:end]
            for start, end in zip(starts[chunk].tolist(), ends[chunk].tolist())
        ]
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)),
            "<u8",
            len(shingles),
        )
        for byte_index, byte_values in enumerate(
            hashes.view(np.uint8).reshape(-1, 8).T
        ):
            histogram = np.bincount(
                row_indices[chunk] * 256 + byte_values, minlength=len(texts) * 256
            )
            bit_counts[:, byte_index] += histogram.reshape(-1, 256) @ byte_to_bits
    is_set = 2 * bit_counts.reshape(-1, FINGERPRINT_BITS) > shingle_counts[:, None]
    return np.packbits(is_set, axis=1, bitorder="little").view("<i8").ravel()

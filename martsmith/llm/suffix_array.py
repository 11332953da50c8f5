"""Suffix array construction within a single task, by bucket-pointer refinement (Schuermann and Stoye, 2007).

Suffixes are first bucketed by their leading q-gram, and each holds a pointer to its bucket. Each bucket
is sorted by the pointers of the suffixes at offset q, its pointers are updated immediately, and remaining
ties are refined recursively in steps of q bytes. Later buckets are sorted using the refined pointers.
"""

from __future__ import annotations

import numpy as np

from martsmith.llm.arrays import concat_ranges, runs, slice_by_weight

Q = 8
# Whole buckets are refined in batches large enough to amortize NumPy overhead but small enough to fit in cache.
_SUFFIXES_PER_BATCH = 1 << 14


def encode_q_grams(
    data: np.ndarray, positions: np.ndarray | slice = slice(None)
) -> np.ndarray:
    """Encode the ``Q`` bytes at each position as an order-preserving integer, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(Q, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=(1,))[positions].astype(
        np.uint64
    )


def covering_offsets(length: int) -> list[int]:
    """Return the offsets of q-grams that together cover exactly ``length`` bytes."""
    return [*range(0, length - Q, Q), length - Q]


def build_suffix_array(
    q_grams: np.ndarray, is_selected: np.ndarray, depth: int
) -> np.ndarray:
    """Return the positions of the selected suffixes, sorted by at least their first ``depth`` bytes."""
    suffix_array = np.argsort(q_grams)
    bucket_starts, bucket_sizes = runs(q_grams[suffix_array])
    # Each pointer is the 1-based start of its bucket in the suffix array; 0 marks positions past the end.
    pointers = np.zeros(len(q_grams) + depth, np.int64)
    pointers[suffix_array] = np.repeat(bucket_starts + 1, bucket_sizes)

    def refine(indices: np.ndarray, offset: int) -> None:
        if offset >= depth or not len(indices):
            return
        suffixes = suffix_array[indices]
        keys = pointers[suffixes] << 32 | pointers[suffixes + offset]
        sort_order = np.argsort(keys)
        suffix_array[indices] = suffixes = suffixes[sort_order]
        run_starts, run_lengths = runs(keys[sort_order])
        pointers[suffixes] = np.repeat(indices[run_starts] + 1, run_lengths)
        refine(indices[np.repeat(run_lengths > 1, run_lengths)], offset + Q)

    has_ties = (
        np.add.reduceat(is_selected[suffix_array], bucket_starts, dtype=np.int32) > 1
    )
    bucket_starts = bucket_starts[has_ties]
    bucket_sizes = bucket_sizes[has_ties]
    for batch in slice_by_weight(bucket_sizes, _SUFFIXES_PER_BATCH):
        refine(concat_ranges(bucket_starts[batch], bucket_sizes[batch]), Q)
    return suffix_array[is_selected[suffix_array]]


def find_min_owners(
    data: np.ndarray, starts: np.ndarray, owners: np.ndarray, length: int
) -> np.ndarray:
    """For each start, return the minimum owner among all starts with the same ``length``-byte substring."""
    q_grams = encode_q_grams(data)
    position_to_index = np.full(len(data), -1, np.int32)
    position_to_index[starts] = np.arange(len(starts))
    sort_order = position_to_index[
        build_suffix_array(q_grams, position_to_index >= 0, length)
    ]

    positions = starts[sort_order]
    duplicate_indices = np.arange(1, len(positions))
    for offset in covering_offsets(length):
        is_match = (
            q_grams[positions[duplicate_indices] + offset]
            == q_grams[positions[duplicate_indices - 1] + offset]
        )
        duplicate_indices = duplicate_indices[is_match]
    run_starts = np.delete(np.arange(len(positions)), duplicate_indices)

    min_owners = np.empty_like(owners)
    min_owners[sort_order] = np.repeat(
        np.minimum.reduceat(owners[sort_order], run_starts),
        np.diff(run_starts, append=len(starts)),
    )
    return min_owners

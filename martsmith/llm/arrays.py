"""Executor-side NumPy and Arrow array utilities shared by several operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal keys."""
    is_run_start = np.ones(len(keys), bool)
    is_run_start[1:] = keys[1:] != keys[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(keys))


def hash_int64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to 64-bit integers."""
    # The shifts and multipliers come from the SplitMix64 generator.
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


def slice_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices with total weight at most ``max_weight``; an oversized item gets its own slice."""
    offsets = lengths_to_offsets(weights)
    start = 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_weight, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def flatten_text_bytes(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets."""
    texts = texts.cast(pa.large_binary())
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the bytes of consecutive slices of ``values``, one slice per row."""
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(lengths) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow list array from consecutive slices of ``values``, one slice per row."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def split_batches_by_text_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int, max_rows: int = 4096
) -> Iterator[pa.RecordBatch]:
    """Split batches by ``text`` size, so working memory scales with ``max_bytes`` or the longest text."""
    for batch in batches:
        weights = np.maximum(
            pc.binary_length(batch["text"]).to_numpy(), max_bytes // max_rows
        )
        for row_slice in slice_by_weight(weights, max_bytes):
            yield batch[row_slice]
        # Python workers are reused across tasks and would otherwise retain their peak memory allocation.
        pa.default_memory_pool().release_unused()


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by an integer ``key`` to roughly ``min_bytes``, never splitting a key across batches."""
    buffered, buffered_bytes = [], 0
    for batch in batches:
        keys = batch[key].to_numpy()
        buffered_bytes += batch.nbytes
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if buffered_bytes >= min_bytes and last_group_start:
            yield pa.concat_batches([*buffered, batch[:last_group_start]])
            buffered = []
            buffered_bytes = 0
            batch = batch[last_group_start:]
        buffered.append(batch)
    if buffered:
        yield pa.concat_batches(buffered)

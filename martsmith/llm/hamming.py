"""Hamming distance search over 64-bit fingerprints using the generalised pigeonhole principle (Qin et al., 2018).

The bits are split into partitions, each with a threshold (-1 skips the partition). If the sum of
(threshold + 1) exceeds the maximum distance, any two fingerprints within that distance differ by at most the
threshold in at least one partition. Thresholds are chosen per fingerprint to minimize the expected number of
candidates. Correlated bits are grouped into the same partition so that they can be skipped together.

The statistics cover all fingerprints and have a fixed size. They only affect performance: inaccurate
estimates never cause a missed match.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from martsmith.llm.arrays import (
    to_list_array,
    concat_ranges,
    hash_int64,
    slice_by_weight,
    rebatch_by_key,
)
from martsmith.operators.joins import join_dimension
from martsmith.session import materialize

FINGERPRINT_BITS = 64

# A partition's candidate count is estimated from per-field histograms, assuming the fields are independent.
_FIELD_BITS = 16
# Approximate cost of shuffling one probe, relative to verifying one candidate.
_PROBE_COST = 100
_ENTRIES_PER_BATCH = 1 << 17
_PAIRS_PER_BATCH = 1 << 20


def find_spanning_edges(
    fingerprints_df: DataFrame,
    max_distance: int,
    num_bit_partitions: int | None = None,
    tile_rows: int = 2048,
) -> DataFrame:
    """Return edges with the same connected components as the graph of all pairs within ``max_distance``.

    ``fingerprints_df`` is a materialized table of distinct longs in ``fingerprint``. Each task merges its
    matches with union-find and emits at most one edge per fingerprint, rather than every pair in a cluster.
    Buckets larger than ``tile_rows`` are split into tiles and verified across tasks. By default
    ``num_bit_partitions`` decreases as the table grows, which keeps the buckets small.
    """
    fingerprints_df = fingerprints_df.select("fingerprint")
    num_fingerprints = fingerprints_df.count()
    num_bit_partitions = num_bit_partitions or _choose_partition_count(
        num_fingerprints, max_distance
    )
    bit_partitions = group_correlated_bits(
        _compute_bit_correlations(fingerprints_df, num_fingerprints), num_bit_partitions
    )
    distributions_bc = fingerprints_df.sparkSession.sparkContext.broadcast(
        _compute_distance_distributions(fingerprints_df, bit_partitions, max_distance)
    )

    def index_and_probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = batch["fingerprint"].to_numpy()
            costs = [
                _estimate_threshold_costs(fingerprints, bits, tables, num_fingerprints)
                for bits, tables in zip(bit_partitions, distributions_bc.value)
            ]
            for partition_idx, thresholds in enumerate(allocate_thresholds(costs)):
                yield _build_bucket_entries(
                    fingerprints,
                    partition_idx,
                    bit_partitions[partition_idx],
                    _generate_flip_masks([], 0),
                    False,
                )
                for threshold in np.unique(thresholds[thresholds >= 0]):
                    selected = fingerprints[thresholds == threshold]
                    flip_masks = _generate_flip_masks(
                        bit_partitions[partition_idx], threshold
                    )
                    for chunk in slice_by_weight(
                        np.full(len(selected), len(flip_masks)), _ENTRIES_PER_BATCH
                    ):
                        yield _build_bucket_entries(
                            selected[chunk],
                            partition_idx,
                            bit_partitions[partition_idx],
                            flip_masks,
                            True,
                        )

    def verify_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entries in rebatch_by_key(batches, "tile", 16 * _ENTRIES_PER_BATCH):
            yield _verify_candidate_pairs(entries, max_distance)

    entries = fingerprints_df.mapInArrow(
        index_and_probe, "bucket long, fingerprint long, is_probe boolean"
    )
    tiles = (
        _tile_skewed_buckets(entries, tile_rows)
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    return tiles.mapInArrow(verify_tiles, "one long, other long")


def group_correlated_bits(
    correlations: np.ndarray, num_bit_partitions: int
) -> list[list[int]]:
    """Split the bits into equal-sized partitions, greedily adding the most correlated unassigned bit to each."""
    affinity = np.abs(correlations) * (1 - np.eye(FINGERPRINT_BITS))
    unassigned = list(range(FINGERPRINT_BITS))
    groups = []
    for remaining in range(num_bit_partitions, 0, -1):
        size = len(unassigned) // remaining
        group = [
            unassigned.pop(
                affinity[np.ix_(unassigned, unassigned)].sum(axis=1).argmax()
            )
        ]
        while len(group) < size:
            group.append(
                unassigned.pop(affinity[np.ix_(unassigned, group)].sum(axis=1).argmax())
            )
        groups.append(group)
    return groups


def allocate_thresholds(costs: list[np.ndarray]) -> list[np.ndarray]:
    """Find the minimum-cost valid thresholds for each fingerprint by dynamic programming over the partitions.

    ``costs`` has one matrix per partition, with a row per fingerprint and a column per threshold
    from -1 to the maximum distance. The selected column indices must sum to that distance plus one.
    """
    num_rows, num_cols = costs[0].shape
    min_costs = np.where(np.arange(num_cols) == 0, 0.0, np.full((num_rows, 1), np.inf))
    choices = []
    for cost in costs:
        options = [
            cost[:, : budget + 1] + min_costs[:, budget::-1]
            for budget in range(num_cols)
        ]
        choices.append(np.column_stack([option.argmin(axis=1) for option in options]))
        min_costs = np.column_stack([option.min(axis=1) for option in options])

    thresholds = []
    budgets = np.full(num_rows, num_cols - 1)
    for choice in reversed(choices):
        allocated = choice[np.arange(num_rows), budgets]
        thresholds.insert(0, allocated - 1)
        budgets = budgets - allocated
    return thresholds


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(math.comb(width, distance) for distance in range(radius + 1))


def _choose_partition_count(num_fingerprints: int, max_distance: int) -> int:
    def estimate_cost(num_bit_partitions: int) -> float:
        width = FINGERPRINT_BITS // num_bit_partitions
        num_probes = sum(
            _hamming_ball_size(
                width, (max_distance - partition_idx) // num_bit_partitions
            )
            for partition_idx in range(num_bit_partitions)
        )
        return num_probes * (_PROBE_COST + num_fingerprints / 2**width)

    return min(range(1, min(FINGERPRINT_BITS, max_distance + 1) + 1), key=estimate_cost)


def _compute_bit_correlations(
    fingerprints_df: DataFrame, num_fingerprints: int
) -> np.ndarray:
    def count_bit_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both_set = np.zeros((FINGERPRINT_BITS, FINGERPRINT_BITS))
        for batch in batches:
            is_set = (
                batch["fingerprint"].to_numpy()[:, None] >> np.arange(FINGERPRINT_BITS)
                & 1
            ).astype(float)
            both_set += is_set.T @ is_set
        yield pa.record_batch(
            {
                "bit": np.arange(FINGERPRINT_BITS),
                "both_set": to_list_array(
                    both_set.ravel(), [FINGERPRINT_BITS] * FINGERPRINT_BITS
                ),
            }
        )

    elementwise_sum = expr(
        f"array({', '.join(f'sum(both_set[{bit}])' for bit in range(FINGERPRINT_BITS))})"
    )
    joint_probs = np.zeros((FINGERPRINT_BITS, FINGERPRINT_BITS))
    partial_counts = fingerprints_df.mapInArrow(
        count_bit_pairs, "bit long, both_set array<double>"
    )
    for bit, counts in partial_counts.groupBy("bit").agg(elementwise_sum).collect():
        joint_probs[bit] = np.array(counts) / max(1, num_fingerprints)
    covariances = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    std_devs = np.sqrt(covariances.diagonal().clip(1e-12))
    return covariances / np.outer(std_devs, std_devs)


def _fields(bits: list[int]) -> list[list[int]]:
    return [
        bits[start : start + _FIELD_BITS] for start in range(0, len(bits), _FIELD_BITS)
    ]


def _extract_field_values(fingerprints: np.ndarray, field: list[int]) -> np.ndarray:
    return reduce(
        add, ((fingerprints >> bit & 1) << pos for pos, bit in enumerate(field))
    )


def _compute_distance_distributions(
    fingerprints_df: DataFrame, bit_partitions: list[list[int]], max_distance: int
) -> list[list[np.ndarray]]:
    """Compute, per partition and field, the fraction of fingerprints at each Hamming distance from each value."""
    fields = [field for bits in bit_partitions for field in _fields(bits)]

    def emit_histogram_bins(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for field_idx, field in enumerate(fields):
                values = _extract_field_values(batch["fingerprint"].to_numpy(), field)
                yield pa.record_batch({"cell": field_idx << _FIELD_BITS | values})

    bin_counts = (
        fingerprints_df.mapInArrow(emit_histogram_bins, "cell long")
        .groupBy("cell")
        .count()
        .toArrow()
    )
    histograms = np.zeros((len(fields), 1 << _FIELD_BITS))
    histograms.flat[bin_counts["cell"].to_numpy()] = bin_counts["count"].to_numpy()

    def build_distance_table(field: list[int]) -> np.ndarray:
        values = np.arange(1 << len(field))
        histogram = histograms[fields.index(field)]
        distance_probs = np.zeros((len(values), max_distance + 1), np.float32)
        distance_probs[:, 0] = histogram[values] / max(1, histogram.sum())
        for pos in range(len(field)):
            distance_probs[:, 1:] += distance_probs[values ^ 1 << pos, :-1]
        return distance_probs

    return [
        [build_distance_table(field) for field in _fields(bits)]
        for bits in bit_partitions
    ]


def _estimate_threshold_costs(
    fingerprints: np.ndarray,
    bits: list[int],
    tables: list[np.ndarray],
    num_fingerprints: int,
) -> np.ndarray:
    """Estimate each fingerprint's probe and verification cost in one partition, for every threshold from -1 up."""
    distance_probs, *remaining_probs = [
        table[_extract_field_values(fingerprints, field)]
        for field, table in zip(_fields(bits), tables)
    ]
    distances = range(distance_probs.shape[1])
    for field_probs in remaining_probs:
        distance_probs = np.column_stack(
            [
                (distance_probs[:, : d + 1] * field_probs[:, d::-1]).sum(axis=1)
                for d in distances
            ]
        )
    probe_counts = np.array(
        [_hamming_ball_size(len(bits), distance) for distance in distances], float
    )
    return np.column_stack(
        [
            np.zeros(len(fingerprints)),
            num_fingerprints * distance_probs.cumsum(axis=1)
            + _PROBE_COST * probe_counts,
        ]
    )


def _generate_flip_masks(bits: list[int], max_flips: int) -> np.ndarray:
    """Generate every bitmask with at most ``max_flips`` of the given bits set."""
    masks = [
        sum(1 << bit for bit in flipped_bits)
        for count in range(max_flips + 1)
        for flipped_bits in combinations(bits, count)
    ]
    return np.array(masks, np.uint64)


def _build_bucket_entries(
    fingerprints: np.ndarray,
    partition_idx: int,
    bits: list[int],
    flip_masks: np.ndarray,
    is_probe: bool,
) -> pa.RecordBatch:
    signatures = (fingerprints.view(np.uint64) & sum(1 << bit for bit in bits))[
        :, None
    ] ^ flip_masks
    buckets = (hash_int64(signatures.ravel()) + partition_idx).view(np.int64)
    probe_flags = np.full(len(buckets), is_probe)
    return pa.record_batch(
        {
            "bucket": buckets,
            "fingerprint": np.repeat(fingerprints, len(flip_masks)),
            "is_probe": probe_flags,
        }
    )


def _tile_skewed_buckets(entries: DataFrame, tile_rows: int) -> DataFrame:
    """Salt both sides of each skewed bucket into slices, and pair every probe slice with every member slice."""
    is_probe = col("is_probe")
    slice_counts = entries.groupBy("bucket").agg(
        ceil(count_if(is_probe) / tile_rows).alias("probe_slices"),
        ceil(count_if(~is_probe) / tile_rows).alias("member_slices"),
    )
    skewed_buckets = materialize(
        slice_counts.filter("probe_slices > 1 OR member_slices > 1"), "crowded-buckets"
    )
    num_probe_slices = greatest("probe_slices", lit(1))
    num_member_slices = greatest("member_slices", lit(1))
    salt = pmod(
        xxhash64("fingerprint"),
        when(is_probe, num_probe_slices).otherwise(num_member_slices),
    )
    opposite_salts = sequence(
        lit(0).cast("long"),
        when(is_probe, num_member_slices).otherwise(num_probe_slices) - 1,
    )
    tile = when(is_probe, xxhash64("bucket", salt, "opposite")).otherwise(
        xxhash64("bucket", "opposite", salt)
    )
    replicated_entries = join_dimension(entries, skewed_buckets, "bucket").withColumn(
        "opposite", explode(opposite_salts)
    )
    return replicated_entries.select(tile.alias("tile"), "fingerprint", "is_probe")


def _verify_candidate_pairs(
    entries: pa.RecordBatch, max_distance: int
) -> pa.RecordBatch:
    tiles = entries["tile"].to_numpy()
    is_probe = entries["is_probe"].to_numpy(zero_copy_only=False)
    fingerprints, nodes = np.unique(
        entries["fingerprint"].to_numpy(), return_inverse=True
    )
    probes = nodes[is_probe]
    members = nodes[~is_probe]
    starts = np.searchsorted(tiles[~is_probe], tiles[is_probe], "left")
    counts = np.searchsorted(tiles[~is_probe], tiles[is_probe], "right") - starts

    roots = np.arange(len(fingerprints))
    for chunk in slice_by_weight(counts, _PAIRS_PER_BATCH):
        src = np.repeat(probes[chunk], counts[chunk])
        dst = members[concat_ranges(starts[chunk], counts[chunk])]
        is_match = (
            np.bitwise_count((fingerprints[src] ^ fingerprints[dst]).view(np.uint64))
            <= max_distance
        )
        roots = _union_roots(roots, src[is_match], dst[is_match])
    is_non_root = fingerprints != fingerprints[roots]
    return pa.record_batch(
        {"one": fingerprints[is_non_root], "other": fingerprints[roots][is_non_root]}
    )


def _union_roots(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Merge the components of each (``src``, ``dst``) pair with union-find, and return every node's root."""
    while (roots_differ := roots[src] != roots[dst]).any():
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots

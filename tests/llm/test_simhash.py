"""Tests for SimHash fingerprints and near-duplicate groups against naive and all-pairs reference implementations."""

import random
import re
from itertools import product

import numpy as np
import pytest
import xxhash

from martsmith.llm.hamming import (
    allocate_thresholds,
    group_correlated_bits,
    find_spanning_edges,
)
from martsmith.llm.queries import near_duplicates
from martsmith.llm.simhash import (
    drop_near_duplicates,
    compute_fingerprints,
    find_near_duplicate_groups,
)
from martsmith.session import materialize
from tests.faults import with_failing_tasks
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read_sample_rows,
)
from tests.rows import create_df, values


def compute_reference_simhash(text, shingle_words=3):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(1, len(words) - shingle_words + 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[start : start + shingle_words]), 42)
        for start in starts
    ]
    bit_counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(axis=0)
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def find_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [
        (src, dst) for src, dst in edges if labels[src] != labels[dst]
    ]:
        for src, dst in unmerged_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels


def cluster_fingerprints(fingerprints, max_distance=3):
    """Cluster a dict of fingerprints by Hamming distance, mapping each key to the smallest key in its component."""
    edges = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]
    return find_connected_components(fingerprints, edges)


@pytest.mark.parametrize("shingle_words", [1, 3])
def test_fingerprints_match_reference_for_edge_case_texts(spark, shingle_words):
    texts = [
        *EDGE_CASE_TEXTS,
        "Two\tWORDS",
        " two words\n",
        "four words can tie",
        "ÄB äb " * 9,
        generate_text("long", 300_000),
    ]
    actual = values(
        compute_fingerprints(
            create_documents_df(spark, [*enumerate(texts), (None, "no id")]),
            shingle_words,
        )
    )
    assert [value % 2**64 for _, value in actual] == [
        compute_reference_simhash(text, shingle_words) for text in texts
    ]


def test_thresholds_minimize_cost_without_false_negatives():
    costs = list(
        np.random.default_rng(0).exponential(size=(3, 50, 5)).cumsum(axis=2) ** 3
    )
    valid_allocations = [
        allocation
        for allocation in product(range(-1, 4), repeat=3)
        if sum(allocation) == 3 - 3 + 1
    ]
    for row, actual in enumerate(zip(*allocate_thresholds(costs))):
        assert actual == min(
            valid_allocations,
            key=lambda allocation: sum(
                cost[row, t + 1] for cost, t in zip(costs, allocation)
            ),
        )


def test_correlated_bits_share_a_partition():
    bits = np.arange(64)
    groups = group_correlated_bits(
        np.where(bits[:, None] % 4 == bits % 4, -0.8, 0.1), 4
    )
    assert sorted(map(sorted, groups)) == [
        list(range(first_bit, 64, 4)) for first_bit in range(4)
    ]


@pytest.mark.parametrize(
    ("max_distance", "partitions", "tile_rows"),
    [(3, None, 2048), (3, 4, 16), (3, 3, 16), (3, 2, 2048), (5, 8, 2048)],
)
def test_spanning_edges_yield_same_components_as_all_pairs(
    spark, without_broadcast, max_distance, partitions, tile_rows
):
    rng = random.Random(0)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(8))]
    for _ in range(600):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        )
    fingerprints = {value - 2**63: value for value in fingerprints}
    fingerprints_df = materialize(
        create_df(spark, "fingerprint long", zip(fingerprints)), "prints"
    )
    edges = values(
        find_spanning_edges(fingerprints_df, max_distance, partitions, tile_rows)
    )
    assert find_connected_components(fingerprints, edges) == cluster_fingerprints(
        fingerprints, max_distance
    )


def test_dense_cluster_yields_far_fewer_edges_than_pairs(spark):
    fingerprints = sorted({1 << i | 1 << j for i in range(62) for j in range(62)})
    edges = values(
        find_spanning_edges(
            materialize(
                create_df(spark, "fingerprint long", zip(fingerprints)), "prints"
            ),
            3,
        )
    )
    assert set(find_connected_components(fingerprints, edges).values()) == {1} and len(
        edges
    ) < 20 * len(fingerprints)


def test_drop_near_duplicates_keeps_one_row_per_group_with_all_columns(
    spark, without_broadcast
):
    text = generate_text("text", 3000)
    expected_rows = [
        (1, None),
        (4, text, "en"),
        (9, generate_text("other", 50)),
        (20, "a flood of copies"),
    ]
    dropped_rows = [
        (2, ""),
        (5, text.upper()),
        (6, f"{text} more"),
        (9, generate_text("other", 50)),
        (None, "no id"),
    ]
    docs_df = create_documents_df(
        spark,
        [
            *expected_rows,
            *dropped_rows,
            *((doc_id, "a flood of copies") for doc_id in range(21, 500)),
        ],
    )
    assert values(drop_near_duplicates(with_failing_tasks(docs_df))) == values(
        create_documents_df(spark, expected_rows)
    )


def test_empty_input_returns_no_groups(spark):
    assert values(find_near_duplicate_groups(create_documents_df(spark, []))) == []


def test_near_duplicates_query_matches_brute_force(spark, samples):
    fingerprints = {
        doc_id: compute_reference_simhash(text)
        for doc_id, text in read_sample_rows(
            samples / "sf0.01", "documents", "doc_id", "text"
        )
    }
    expected = sorted(
        (doc_id, f"{fingerprints[doc_id]:016x}", group_id)
        for doc_id, group_id in cluster_fingerprints(fingerprints).items()
    )
    assert values(near_duplicates(spark, str(samples / "sf0.01"))) == expected

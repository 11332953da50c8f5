"""Tests for exact inner product search and approximate nearest neighbour search against brute force."""

import math
from itertools import zip_longest

import numpy as np
import pytest

from martsmith.expected import load_expected_sql
from martsmith.llm.pivot_search import (
    build_pivot_index,
    quantize_vectors,
    find_top_inner_products,
)
from martsmith.llm.prefix_forest import PrefixForest, find_nearest_neighbours
from martsmith.llm.queries import approximate_neighbours, highest_inner_products
from tests.comparison import assert_same_rows, run_sql
from tests.faults import with_failing_tasks
from tests.llm.corpora import read_sample_rows, with_conflicting_columns
from tests.rows import create_df, values

INVALID_VECTOR_ROWS = [
    (100, None),
    (101, [1.0, None]),
    (102, [math.nan, 1.0]),
    (103, [1.0, -math.inf]),
    (None, [1.0, 1.0]),
]


def vectors(spark, rows, element_type="float"):
    return with_conflicting_columns(
        create_df(
            spark, f"vec_id long, embedding array<{element_type}>", rows
        ).repartition(3)
    )


def generate_clustered_vectors(count, dim, num_clusters):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(num_clusters, dim)) * rng.uniform(
        10, 40, (num_clusters, 1)
    )
    return (
        centroids[rng.integers(num_clusters, size=count)]
        + rng.normal(size=(count, dim)) * 2
    )


def brute_force_top_k(rows, queries, k):
    def get_top_k(query_id, query):
        candidates = [
            (vec_id, zip_longest(query, vector, fillvalue=0))
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        return sorted(
            (-sum(a * b for a, b in pairs), vec_id) for vec_id, pairs in candidates
        )[:k]

    return [
        (query_id, rank, vec_id, -negated_score)
        for query_id, query in sorted(queries)
        for rank, (negated_score, vec_id) in enumerate(get_top_k(query_id, query), 1)
    ]


def compute_recall(results, rows, query_stride, k):
    """Validate the ordering and distances of the results, then return recall@k."""
    ids = np.array([row[0] for row in rows])
    points = np.array([row[1] for row in rows])
    hits = []
    for query_id, query in zip(
        ids[ids % query_stride == 0], points[ids % query_stride == 0]
    ):
        distances = dict(
            zip(ids.tolist(), np.linalg.norm(points - query, axis=1).tolist())
        )
        del distances[query_id]
        neighbours = [row for row in results if row[0] == query_id]
        assert [row[1] for row in neighbours] == list(range(1, k + 1))
        assert [row[3] for row in neighbours] == pytest.approx(
            [distances[row[2]] for row in neighbours], rel=1e-12
        )
        assert neighbours == sorted(neighbours, key=lambda row: (row[3], row[2]))
        ground_truth = sorted(
            distances, key=lambda vec_id: (distances[vec_id], vec_id)
        )[:k]
        hits += [row[2] in ground_truth for row in neighbours]
    return np.mean(hits)


@pytest.mark.parametrize("is_large", [False, True])
def test_pruned_search_is_exact_with_ties_and_many_duplicate_vectors(
    request, spark, is_large
):
    points = generate_clustered_vectors(1500, 4, 12).astype(int)
    points[::3] = points[1]
    rows = list(enumerate(points.tolist(), -20))
    vectors_df = vectors(spark, rows, "long")
    if is_large:
        request.getfixturevalue("without_broadcast")
    index = build_pivot_index(
        with_failing_tasks(vectors_df), pivots=10, sample_rows=200, annulus_rows=300
    )
    result_df = find_top_inner_products(
        index, vectors_df.filter("vec_id % 25 = 0"), k=5, block_rows=25, ring_rows=8
    )
    assert values(result_df) == brute_force_top_k(
        rows, [row for row in rows if row[0] % 25 == 0], 5
    )


def test_exact_search_handles_edge_case_vectors_and_fewer_than_k_candidates(spark):
    rows = [
        (1, [0.5, -0.001]),
        (2, [0.0, 0.0]),
        (3, []),
        (4, [0.5]),
        (4, [0.5]),
        (5, [4e6, 4e6]),
        (6, [4e6, 0.004]),
    ]
    quantized_rows = [
        (1, [128, -1]),
        (2, [0, 0]),
        (3, []),
        (4, [128]),
        (5, [1_024_000_000] * 2),
        (6, [1_024_000_000, 1]),
    ]
    vectors_df = quantize_vectors(
        vectors(spark, [*rows, (7, [1e30, 1.0]), *INVALID_VECTOR_ROWS]), 256
    )
    assert values(
        find_top_inner_products(build_pivot_index(vectors_df), vectors_df, k=9)
    ) == brute_force_top_k(quantized_rows, quantized_rows, 9)


def test_empty_input_returns_no_rows(spark):
    empty_df = vectors(spark, [], "long")
    single_row_df = vectors(spark, [(1, [1])], "long")
    assert (
        values(find_top_inner_products(build_pivot_index(empty_df), single_row_df, k=5))
        == []
    )
    assert (
        values(find_top_inner_products(build_pivot_index(single_row_df), empty_df, k=5))
        == []
    )
    assert [
        values(find_nearest_neighbours(vectors_df, queries_df, k=5))
        for vectors_df, queries_df in [
            (empty_df, single_row_df),
            (single_row_df, empty_df),
        ]
    ] == [[], []]


def test_highest_inner_products_query_matches_reference_sql(spark, samples):
    actual = highest_inner_products(spark, str(samples / "sf0.1")).toArrow()
    assert_same_rows(
        actual, run_sql(load_expected_sql(highest_inner_products), samples / "sf0.1")
    )


def test_ascend_selects_exactly_the_rows_sharing_each_prefix():
    points = generate_clustered_vectors(300, 8, 5)
    forest = PrefixForest(points, trees=3, seed=0)
    query = points[0] + 1
    key_diffs = forest.keys_of(points) ^ forest.keys_of(query[None])
    min_suffix_bits = np.array(
        [min(int(key_diff).bit_length() for key_diff in row) for row in key_diffs]
    )
    level_masks = {tuple(mask) for mask in forest.ascend(query)}
    assert level_masks == {tuple(min_suffix_bits <= bits) for bits in min_suffix_bits}


def test_clustered_vectors_need_few_candidates():
    assert (
        PrefixForest(
            generate_clustered_vectors(5000, 16, 100), trees=32, seed=0
        ).candidates_for(0.96, 10)
        < 250
    )


def test_approximate_search_recall_across_index_partitions_with_many_duplicate_vectors(
    spark,
):
    points = generate_clustered_vectors(3000, 8, 30)
    points[::3] = points[1]
    rows = list(enumerate(points.tolist()))
    vectors_df = with_failing_tasks(vectors(spark, rows, "double"))
    result_df = find_nearest_neighbours(
        vectors_df,
        vectors_df.filter("vec_id % 50 = 0"),
        k=10,
        trees=16,
        grove_rows=1000,
        block_rows=40,
    )
    assert compute_recall(values(result_df), rows, 50, 10) >= 0.9


def test_approximate_search_handles_edge_case_vectors(spark):
    rows = [
        (1, [3.0, 4.0]),
        (2, [3.0]),
        (2, [3.0]),
        (3, [3.0, 8.0]),
        (4, [0.0, 0.0]),
        (5, []),
    ]
    vectors_df = vectors(spark, [*rows, *INVALID_VECTOR_ROWS])
    actual = values(
        find_nearest_neighbours(vectors_df, vectors_df.filter("vec_id != 3"), k=10)
    )
    assert actual == [(1, 1, 2, 4.0), (1, 2, 3, 4.0), (2, 1, 1, 4.0), (2, 2, 3, 8.0)]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_approximate_neighbours_query_reaches_90_percent_recall(spark, samples, scale):
    rows = read_sample_rows(samples / scale, "embeddings", "vec_id", "embedding")
    assert (
        compute_recall(
            values(approximate_neighbours(spark, str(samples / scale))), rows, 100, 10
        )
        >= 0.9
    )

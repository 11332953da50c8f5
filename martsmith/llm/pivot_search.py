"""Exact maximum inner product search with a pivot-distance index (Jagadish et al., 2005).

Every vector is keyed by its nearest pivot and its distance to that pivot. A key range forms an annulus
around the pivot. By the triangle inequality, no vector in it is closer to a query than the *gap* between
the annulus and the query's own pivot distance. Since ``2 q.x = |q|^2 + |x|^2 - |q - x|^2``, the gap and
the largest norm in the annulus give an *upper bound* on its scores.

Each query first searches the annuli of its nearest pivot. Its k-th score there becomes a pruning *threshold*
(the ``floor`` column), and it is sent only to the other annuli whose upper bound reaches that threshold.
A task processes one annulus and one block of queries. It scans the annulus in thin rings, in descending
order of upper bound, and stops for each query once the bound falls below the threshold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    arrow_udf,
    coalesce,
    col,
    desc,
    floor,
    greatest,
    lit,
    posexplode,
    spark_partition_id,
    transform,
    xxhash64,
)

from martsmith.llm.arrays import to_list_array
from martsmith.llm.vectors import (
    as_matrix,
    get_count_and_dimension,
    deduplicate_vectors,
    explode_buckets,
    filter_finite_vectors,
    hash_bucket,
    squared_norm,
)
from martsmith.operators.ranking import top_n_per_group
from martsmith.session import materialize

Numbers = TypeVar("Numbers", Column, np.ndarray)

_NO_SCORE = np.iinfo(np.int64).min
# Relative tolerance used to loosen the bounds. It far exceeds double-precision rounding error.
_EPSILON = 1e-9
_KMEANS_ITERATIONS = 8
_ANNULUS_KEY = ["key_range", "pivot"]


def quantize_vectors(df: DataFrame, scale: int) -> DataFrame:
    """Quantize each vector component ``x`` to the integer ``floor(scale * x)``."""
    quantized = transform(
        "embedding", lambda value: floor(value.cast("double") * scale)
    )
    return filter_finite_vectors(df).withColumn("embedding", quantized)


@dataclass(frozen=True)
class PivotIndex:
    """An index holding the pivots, the vectors sorted by key, and the bounds of each annulus."""

    pivots: np.ndarray
    vectors: DataFrame
    annuli: DataFrame


def build_pivot_index(
    df: DataFrame, pivots: int = 64, sample_rows: int = 8192, annulus_rows: int = 16_384
) -> PivotIndex:
    """Index integer vectors, using the k-means centroids of at most ``sample_rows`` sampled rows as pivots.

    The partition key ends with the id, so even heavily duplicated vectors split into annuli of about ``annulus_rows``.
    Vectors with a norm of 2**31 or more are excluded because their scores could overflow a long.
    """
    vectors = materialize(_prepare_vectors(df), "vectors")
    count, dim = get_count_and_dimension(vectors)
    sample = vectors.orderBy(xxhash64("vec_id")).limit(sample_rows).toArrow()
    centroids = (
        _fit_kmeans(as_matrix(sample["embedding"], dim), pivots)
        if count
        else np.zeros((1, dim))
    )

    def assign_pivots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = as_matrix(batch["embedding"], dim)
            nearest = _find_nearest_centroids(points, centroids)
            distances = np.linalg.norm(points - centroids[nearest], axis=1)
            keys = [nearest.astype(np.int32), distances]
            yield pa.record_batch(
                [*batch.columns, *keys],
                names=[*batch.column_names, "pivot", "distance"],
            )

    keyed = vectors.mapInArrow(
        assign_pivots, "vec_id long, embedding array<long>, pivot int, distance double"
    )
    partitioned = keyed.repartitionByRange(
        max(1, math.ceil(count / annulus_rows)), "pivot", "distance", "vec_id"
    )
    sorted_vectors = partitioned.sortWithinPartitions("pivot", "distance").withColumn(
        "key_range", spark_partition_id()
    )
    indexed = materialize(sorted_vectors, "pivot-index")
    annuli = indexed.groupBy(*_ANNULUS_KEY).agg(
        F.min("distance").alias("inner"),
        F.max("distance").alias("outer"),
        F.max(squared_norm("embedding")).alias("longest"),
    )
    return PivotIndex(centroids, indexed, materialize(annuli, "annuli"))


def find_top_inner_products(
    index: PivotIndex,
    queries: DataFrame,
    k: int,
    block_rows: int = 4096,
    ring_rows: int = 512,
) -> DataFrame:
    """Return up to ``k`` highest inner products per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    The vector with the query's own id is excluded, and ties are broken by the smaller id. Queries are
    never collected or broadcast; each task processes a block of about ``block_rows`` queries.
    """
    queries = _prepare_vectors(queries).withColumnRenamed("vec_id", "query_id")
    count, dim = get_count_and_dimension(queries)
    num_blocks = max(1, math.ceil(count / block_rows))
    dim = max(dim, index.pivots.shape[1])
    pivots = np.pad(index.pivots, [(0, 0), (0, dim - index.pivots.shape[1])])

    def compute_pivot_distances(embeddings: pa.Array) -> pa.Array:
        points = as_matrix(embeddings, dim)
        distances = np.column_stack(
            [np.linalg.norm(points - pivot, axis=1) for pivot in pivots]
        )
        return to_list_array(distances.ravel(), np.full(len(points), len(pivots)))

    def select_top_k(scores: DataFrame) -> DataFrame:
        return top_n_per_group(
            scores, ["query_id"], [desc("score"), "vec_id"], k, "rank"
        )

    def search_annuli(with_thresholds: DataFrame, at_nearest_pivot: bool) -> DataFrame:
        distance = col("to_pivot")
        gap = greatest(
            lit(0.0), *_annulus_distances(distance, col("inner"), col("outer"))
        )
        # Force a sort-merge join: Spark estimates both sides' sizes before the explode and might broadcast one.
        annuli = index.annuli.withColumn("block", explode_buckets(num_blocks)).hint(
            "merge"
        )
        probes = (
            with_thresholds.select(
                "*", posexplode("to_pivots").alias("pivot", "to_pivot")
            )
            .filter((col("pivot") == col("home")) == at_nearest_pivot)
            .join(annuli, ["block", "pivot"])
            .filter(
                _score_upper_bound(col("square"), col("longest"), gap) >= col("floor")
            )
            .select(
                "block", *_ANNULUS_KEY, "query_id", "embedding", "to_pivot", "floor"
            )
        )
        candidates = index.vectors.join(
            materialize(probes.select("block", *_ANNULUS_KEY).distinct(), "visited"),
            _ANNULUS_KEY,
        )
        cogrouped = candidates.groupBy("block", *_ANNULUS_KEY).cogroup(
            probes.groupBy("block", *_ANNULUS_KEY)
        )
        return cogrouped.applyInArrow(
            lambda vector_table, query_table: _expand_rings(
                vector_table, query_table, dim, k, ring_rows
            ),
            "query_id long, vec_id long, score long",
        )

    with_distances = queries.withColumn(
        "to_pivots", arrow_udf(compute_pivot_distances, "array<double>")("embedding")
    )
    derived_columns = {
        "home": array_position("to_pivots", array_min("to_pivots")) - 1,
        "square": squared_norm("embedding"),
        "block": hash_bucket(num_blocks, "query_id"),
    }
    with_distances = materialize(with_distances.withColumns(derived_columns), "queries")
    initial_scores = materialize(
        select_top_k(
            search_annuli(
                with_distances.withColumn("floor", lit(_NO_SCORE)),
                at_nearest_pivot=True,
            )
        ),
        "first-scores",
    )
    thresholds = initial_scores.filter(col("rank") == k).select(
        "query_id", col("score").alias("floor")
    )
    with_thresholds = with_distances.join(thresholds, "query_id", "left").withColumn(
        "floor", coalesce("floor", lit(_NO_SCORE))
    )
    all_scores = initial_scores.drop("rank").unionByName(
        search_annuli(with_thresholds, at_nearest_pivot=False)
    )
    return select_top_k(all_scores).select("query_id", "rank", "vec_id", "score")


def _prepare_vectors(df: DataFrame) -> DataFrame:
    vectors = deduplicate_vectors(df).filter(squared_norm("embedding") < 2.0**62)
    return vectors.withColumn("embedding", col("embedding").cast("array<long>"))


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((centroids**2).sum(axis=1) - 2 * points @ centroids.T).argmin(axis=1)


def _fit_kmeans(points: np.ndarray, num_clusters: int) -> np.ndarray:
    _, first_indices = np.unique(points, axis=0, return_index=True)
    centroids = points[np.sort(first_indices)[:num_clusters]]
    for _ in range(_KMEANS_ITERATIONS):
        labels = _find_nearest_centroids(points, centroids)
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
    return centroids


def _annulus_distances(
    pivot_distance: Numbers, inner: Numbers, outer: Numbers
) -> tuple[Numbers, Numbers]:
    """Return a query's signed distances beyond an annulus's outer radius and within its inner radius."""
    return (
        pivot_distance * (1 - _EPSILON) - outer,
        inner * (1 - _EPSILON) - pivot_distance,
    )


def _score_upper_bound(
    query_sq_norm: Numbers, max_sq_norm: Numbers, gap: Numbers
) -> Numbers:
    """Return an upper bound on the inner product of vectors with these squared norms at least ``gap`` apart."""
    return ((query_sq_norm + max_sq_norm) * (1 + _EPSILON) - gap * gap) / 2


def _expand_rings(
    vector_table: pa.Table, query_table: pa.Table, dim: int, k: int, ring_rows: int
) -> pa.Table:
    vector_table = vector_table.sort_by("distance")
    ids = vector_table["vec_id"].to_numpy()
    distances = vector_table["distance"].to_numpy()
    query_ids = query_table["query_id"].to_numpy()
    thresholds = query_table["floor"].to_numpy().copy()
    vectors = as_matrix(vector_table["embedding"], dim)
    queries = as_matrix(query_table["embedding"], dim)

    ring_starts = np.arange(0, len(ids), ring_rows)
    max_sq_norms = np.maximum.reduceat((vectors**2).sum(axis=1), ring_starts)
    query_sq_norms = (queries**2).sum(axis=1)
    gaps = _annulus_distances(
        query_table["to_pivot"].to_numpy()[:, None],
        distances[ring_starts],
        np.maximum.reduceat(distances, ring_starts),
    )
    upper_bounds = _score_upper_bound(
        query_sq_norms[:, None], max_sq_norms, np.maximum(*gaps).clip(0)
    )
    # Multiplying doubles is much faster than multiplying longs, and is exact while all sums stay below 2**53.
    if max(max_sq_norms.max(), query_sq_norms.max()) >= 2**52:
        vectors = vectors.astype(np.int64)
        queries = queries.astype(np.int64)

    best_scores = np.full((len(queries), k), _NO_SCORE)
    best_ids = np.zeros((len(queries), k), np.int64)
    for next_rings in np.argsort(-upper_bounds, axis=1).T:
        is_active = upper_bounds[np.arange(len(queries)), next_rings] >= thresholds
        for ring in np.unique(next_rings[is_active]):
            rows = np.flatnonzero(is_active & (next_rings == ring))
            ring_slice = slice(ring_starts[ring], ring_starts[ring] + ring_rows)
            scores = (queries[rows] @ vectors[ring_slice].T).astype(np.int64)
            scores[query_ids[rows, None] == ids[ring_slice]] = _NO_SCORE
            meets_threshold = scores.max(axis=1) >= thresholds[rows]
            rows = rows[meets_threshold]
            scores = scores[meets_threshold]
            candidate_ids = np.hstack(
                [best_ids[rows], np.broadcast_to(ids[ring_slice], scores.shape)]
            )
            scores = np.hstack([best_scores[rows], scores])
            top_k = np.lexsort((candidate_ids, ~scores))[:, :k]
            best_scores[rows], best_ids[rows] = np.take_along_axis(
                scores, top_k, 1
            ), np.take_along_axis(candidate_ids, top_k, 1)
            thresholds[rows] = np.maximum(thresholds[rows], best_scores[rows, -1])

    is_match = (best_scores > _NO_SCORE) & (best_scores >= thresholds[:, None])
    return pa.table(
        {
            "query_id": query_ids[is_match.nonzero()[0]],
            "vec_id": best_ids[is_match],
            "score": best_scores[is_match],
        }
    )

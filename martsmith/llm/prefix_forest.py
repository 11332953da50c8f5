"""Approximate nearest neighbour search with an LSH Forest (Bawa, Condie and Ganesan, 2005).

In each tree, a vector's hash records which side of each random hyperplane it lies on, and the tree is
the sorted array of these hashes. A query descends to its longest matching prefix in every tree. It then
ascends all trees in step, one bit at a time, until it has enough candidates, and ranks them by distance.

Vectors are hash-partitioned by id into shards of bounded size (the ``grove`` column), each with its own
forest, and every block of queries is searched against every shard. A vector is therefore shuffled once per
block instead of once per tree, and duplicate vectors are spread over all tasks. The number of candidates
needed depends on the data, so each forest calibrates it against brute force on a fixed-size sample of its vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import exists

from martsmith.llm.arrays import concat_ranges
from martsmith.llm.vectors import (
    as_matrix,
    get_count_and_dimension,
    deduplicate_vectors,
    explode_buckets,
    filter_finite_vectors,
    hash_bucket,
)
from martsmith.operators.ranking import top_n_per_group

# A key is the tree index followed by the hash bits, so one sorted array holds all trees.
_HASH_BITS = 48
_CALIBRATION_ROWS = 100
_HASH_BATCH_ROWS = 512


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    recall: float = 0.96,
    trees: int = 128,
    grove_rows: int = 32_768,
    block_rows: int = 32_768,
    seed: int = 0,
) -> DataFrame:
    """Return up to ``k`` approximate nearest neighbours per query as ``query_id``, ``rank``, ``vec_id``, ``score``.

    The score is the exact Euclidean distance, and ties are broken by the smaller id. The vector with the query's
    own id is excluded. Zero vectors are treated as missing embeddings and ignored. Every row is indexed,
    and each forest retrieves enough candidates to reach the target ``recall`` on a sample of 100 of its rows.
    """
    vectors, queries = (
        df.filter(exists("embedding", lambda value: value != 0))
        for df in (vectors, queries)
    )
    (count, dim), (query_count, query_dim) = (
        get_count_and_dimension(filter_finite_vectors(df)) for df in (vectors, queries)
    )
    num_shards = max(1, math.ceil(count / grove_rows))
    num_blocks = max(1, math.ceil(query_count / block_rows))
    dim = max(dim, query_dim)

    def search_shard(vector_table: pa.Table, query_table: pa.Table) -> pa.Table:
        vector_table = vector_table.sort_by("vec_id")
        ids = vector_table["vec_id"].to_numpy()
        results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(vector_table) and len(query_table):
            forest = PrefixForest(
                as_matrix(vector_table["embedding"], dim), trees, seed
            )
            min_candidates = forest.candidates_for(recall, k)
            for query_id, query in zip(
                query_table["vec_id"].to_numpy(),
                as_matrix(query_table["embedding"], dim),
            ):
                candidates = forest.candidates(query, min_candidates)
                nearest, distances = forest.nearest(
                    query, candidates[ids[candidates] != query_id], k
                )
                results.append(
                    (np.full(len(nearest), query_id), ids[nearest], distances)
                )
        return pa.table(
            [np.concatenate(column) for column in zip(*results)],
            names=["query_id", "vec_id", "score"],
        )

    keyed_vectors = deduplicate_vectors(vectors).withColumns(
        {
            "grove": hash_bucket(num_shards, "vec_id"),
            "block": explode_buckets(num_blocks),
        }
    )
    keyed_queries = deduplicate_vectors(queries).withColumns(
        {
            "grove": explode_buckets(num_shards),
            "block": hash_bucket(num_blocks, "vec_id"),
        }
    )
    scores = keyed_vectors.groupBy("grove", "block").cogroup(
        keyed_queries.groupBy("grove", "block")
    )
    scores = scores.applyInArrow(
        search_shard, "query_id long, vec_id long, score double"
    )
    ranked = top_n_per_group(scores, ["query_id"], ["score", "vec_id"], k, "rank")
    return ranked.select("query_id", "rank", "vec_id", "score")


class PrefixForest:
    """An LSH Forest over the vectors of one shard, which are identified by row index."""

    def __init__(self, vectors: np.ndarray, trees: int, seed: int):
        rng = np.random.default_rng(seed)
        self.vectors = vectors
        self.sample = rng.permutation(len(vectors))[:_CALIBRATION_ROWS]
        # Each hyperplane passes through the mean of a few vectors, so it splits the data even if it is not centred.
        self.normals = rng.standard_normal((trees * _HASH_BITS, vectors.shape[1]))
        points = (
            sum(
                vectors[rng.integers(len(vectors), size=len(self.normals))]
                for _ in range(8)
            )
            / 8
        )
        self.heights = (self.normals * points).sum(axis=1)

        keys = np.empty((trees, len(vectors)), np.int64)
        for start in range(0, len(vectors), _HASH_BATCH_ROWS):
            batch = slice(start, start + _HASH_BATCH_ROWS)
            keys[:, batch] = self.keys_of(vectors[batch]).T
        self.rows = np.concatenate(
            [np.argsort(tree_keys).astype(np.int32) for tree_keys in keys]
        )
        keys.sort(axis=1)
        # Append a sentinel key that matches nothing. Lookups just past either end of the array read it.
        self.keys = np.append(keys, trees << _HASH_BITS)

    def keys_of(self, points: np.ndarray) -> np.ndarray:
        """Compute the key of each point in each tree."""
        bits = (points @ self.normals.T > self.heights).reshape(
            len(points), -1, _HASH_BITS
        )
        hash_bytes = np.pad(
            np.packbits(bits, axis=2), [(0, 0), (0, 0), (8 - _HASH_BITS // 8, 0)]
        )
        return np.arange(bits.shape[1]) << _HASH_BITS | hash_bytes.view(">i8")[:, :, 0]

    def ascend(self, query: np.ndarray) -> Iterator[np.ndarray]:
        """Yield a mask of the rows that share a prefix with the query in any tree, for decreasing prefix lengths."""
        [keys] = self.keys_of(query[None])
        low = np.searchsorted(self.keys, keys)
        high = low.copy()
        mask = np.zeros(len(self.vectors), bool)
        while not mask.all():
            # A tree matches more rows once the prefix drops the bits in which its next key differs from the query's.
            _, suffix_bits = np.frexp(
                np.minimum(self.keys[low - 1] ^ keys, self.keys[high] ^ keys)
            )
            shift = int(suffix_bits.min())
            trees = np.flatnonzero(suffix_bits == shift)
            prefixes = keys[trees] >> shift
            new_low, new_high = np.searchsorted(
                self.keys, [prefixes << shift, prefixes + 1 << shift]
            )
            mask[self.rows[concat_ranges(new_low, low[trees] - new_low)]] = True
            mask[self.rows[concat_ranges(high[trees], new_high - high[trees])]] = True
            low[trees], high[trees] = new_low, new_high
            yield mask

    def candidates(self, query: np.ndarray, min_candidates: int) -> np.ndarray:
        """Return the sorted row indices from the first level with at least ``min_candidates`` matches."""
        min_candidates = min(min_candidates, len(self.vectors))
        return next(
            np.flatnonzero(mask)
            for mask in self.ascend(query)
            if np.count_nonzero(mask) >= min_candidates
        )

    def nearest(
        self, query: np.ndarray, rows: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``k`` nearest rows and their distances. ``rows`` must be in ascending order."""
        differences = self.vectors[rows]
        differences -= query
        distances = np.sqrt(np.einsum("ij,ij->i", differences, differences))
        cutoff = np.partition(distances, k)[k] if len(rows) > k else np.inf
        within_cutoff = np.flatnonzero(distances <= cutoff)
        top_k = within_cutoff[np.argsort(distances[within_cutoff], kind="stable")[:k]]
        return rows[top_k], distances[top_k]

    def candidates_for(self, recall: float, k: int) -> int:
        """Return the minimum candidate count that achieves the target ``recall`` at ``k`` on the sample."""
        required_counts = [k + 1]
        for row in self.sample:
            missing, _ = self.nearest(
                self.vectors[row], np.delete(np.arange(len(self.vectors)), row), k
            )
            num_candidates = 0
            levels = self.ascend(self.vectors[row])
            while len(missing):
                mask = next(levels)
                required_counts += [num_candidates + 1] * np.count_nonzero(
                    mask[missing]
                )
                num_candidates = np.count_nonzero(mask)
                missing = missing[~mask[missing]]
        return max(k + 1, int(np.quantile(required_counts, recall, method="higher")))

"""Shared utilities for vector search.

A vector is a row with an integer ``vec_id`` and an ``embedding``. Rows are excluded if the id or embedding
is null, or if the embedding has a null or non-finite component. Shorter embeddings are treated as
zero-padded. Duplicate ids are resolved by keeping the lexicographically smallest embedding.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)


def filter_finite_vectors(df: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` for rows with a non-null id and a finite embedding."""
    is_finite = forall(
        "embedding", lambda x: coalesce(F.abs(x.cast("double")) < math.inf, lit(False))
    )
    return df.filter(col("vec_id").isNotNull() & is_finite).select(
        col("vec_id").cast("long"), "embedding"
    )


def deduplicate_vectors(df: DataFrame) -> DataFrame:
    """Return one valid vector per id, keeping the lexicographically smallest embedding."""
    return (
        filter_finite_vectors(df)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )


def get_count_and_dimension(vectors: DataFrame) -> tuple[int, int]:
    """Return the vector count and the maximum embedding dimension (at least 1)."""
    count, dimension = vectors.agg(F.count("*"), F.max(size("embedding"))).first()
    return count, dimension or 1


def squared_norm(embedding: Column | str) -> Column:
    """Return the squared L2 norm as a double."""
    return aggregate(embedding, lit(0.0), lambda acc, x: acc + x.cast("double") * x)


def hash_bucket(num_buckets: int, id_col: Column | str) -> Column:
    """Assign a bucket in ``[0, num_buckets)`` by hashing the row id, so identical vectors do not cause skew."""
    return pmod(xxhash64(id_col), lit(num_buckets)).cast("int")


def explode_buckets(num_buckets: int) -> Column:
    """Generate one row for each bucket in ``[0, num_buckets)``."""
    return explode(sequence(lit(0), lit(num_buckets - 1)))


def as_matrix(
    embeddings: pa.Array | pa.ChunkedArray, dimension: int, dtype: type = np.float64
) -> np.ndarray:
    """Convert embeddings to a zero-padded matrix with one row per embedding."""
    matrix = np.zeros((len(embeddings), dimension), dtype)
    lengths = pc.list_value_length(embeddings).to_numpy()
    matrix[np.arange(dimension) < lengths[:, None]] = pc.list_flatten(
        embeddings
    ).to_numpy()
    return matrix

"""Samples a weighted mixture of sources and distributes it across shards as a global shuffle would.

Each source's documents are concatenated in a seeded random order for as many epochs as its target requires,
and that stream is split into blocks of words, giving each source an exact block quota. A binary tree over the
shards splits the quotas: each node samples its left child's counts from the multivariate hypergeometric
distribution. Each leaf gets a disjoint range of sample indices per source, and a keyed permutation maps those
indices to blocks, so no block is assigned to two shards. Each shard is then shuffled independently.

Sampling uses only document sizes; the texts are joined at the end. Only global aggregates are collected.
A null source is treated as a regular source. Documents with no words are never sampled. Rows are
deduplicated by ``doc_id``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    split,
    when,
    xxhash64,
)

from martsmith.llm.arrays import hash_int64
from martsmith.llm.corpus import (
    WHITESPACE,
    filter_valid_doc_ids,
    deduplicate_by_doc_id,
    prefix_sum_bucket,
    text_or_empty,
    with_exclusive_prefix_sum,
)
from martsmith.operators.joins import join_dimension
from martsmith.operators.ranking import with_range_buckets
from martsmith.session import materialize

_WORD_PATTERN = f"[^{WHITESPACE}]+"
_WORD_END_PATTERN = f"(?<=[^{WHITESPACE}])(?=[{WHITESPACE}])"

_MIN_SHARDS = 16
_WORDS_PER_SHARD = 1 << 22
# NumPy's hypergeometric sampler requires a population below 10**9, so larger mixtures use longer blocks.
_MAX_BLOCKS = 1 << 29
_LEVELS_PER_TASK = 8
_FEISTEL_ROUNDS = 4
_NODE_SCHEMA = (
    "low long, high long, source_key string, quota long, first long, blocks long"
)


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Materialize each document's ``doc_id``, ``source`` and ``size``, its word count split on ASCII whitespace."""
    word_count = regexp_count(text_or_empty(), lit(_WORD_PATTERN)).cast("long")
    doc_sizes = filter_valid_doc_ids(docs).select(
        "doc_id", "source", word_count.alias("size"), _content_hash().alias("content")
    )
    return materialize(
        deduplicate_by_doc_id(doc_sizes, col("content")).select(
            "doc_id", "row.source", "row.size"
        ),
        "sizes",
    )


def compute_source_sizes(doc_sizes: DataFrame) -> DataFrame:
    """Return the total word count of each ``source`` as ``source_size``."""
    return doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))


def with_cycled_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Add a ``weight`` column by cycling through ``weights``, with sources sorted by code point, nulls last."""
    bucketed = with_range_buckets(_with_source_key(sources), ["source_key"], "range")
    ranked = with_exclusive_prefix_sum(
        bucketed, "rank", lit(1), [], col("range"), ["source_key"]
    )
    weight = lit([float(weight) for weight in weights])[
        (col("rank") % len(weights)).cast("int")
    ]
    return ranked.select(*sources.columns, weight.alias("weight"))


def with_targets(sources: DataFrame, budget: float, max_repeats: float) -> DataFrame:
    """Add a ``target`` word count per source, allocating ``budget`` times the total size in proportion to ``weight``.

    Targets are capped at ``max_repeats`` times the source size. The excess is redistributed by weight among the
    uncapped sources, or left unallocated if none remain. Null and negative weights are treated as 0.
    """
    sources = materialize(sources, "sources")
    weight = greatest("weight", lit(0.0))
    max_words = col("source_size") * float(max_repeats)
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = weight * words_per_weight > max_words
        num_capped, remaining_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size") * budget
            - F.sum(when(is_capped, max_words).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources.withColumn(
                "target", least(weight * words_per_weight, max_words)
            )
        words_per_weight = remaining_words / uncapped_weight
        prev_num_capped = num_capped


def sample_mixture(
    doc_sizes: DataFrame,
    targets: DataFrame,
    whole_documents: bool = False,
    shards: int | None = None,
    block_words: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Return one row per sampled document and epoch, with ``doc_id``, ``epoch``, ``words``, ``shard`` and ``order``.

    Each source meets its target word count exactly, rounded down, by truncating its last document (``is_cut``).
    With ``whole_documents``, that document is included in full if at least half of it fits, and dropped otherwise.
    Block counts differ by at most one between shards; the default shard size is about four million words.
    The result is deterministic for a given seed on any cluster.
    """
    word_targets = (
        _with_source_key(targets)
        .select("source_key", "source_size", floor("target").alias("wanted"))
        .filter("wanted > 0")
    )
    total_words = word_targets.agg(F.sum("wanted")).first()[0] or 0
    shards = shards or max(_MIN_SHARDS, math.ceil(total_words / _WORDS_PER_SHARD))
    block_words = max(block_words, math.ceil(total_words / _MAX_BLOCKS))

    shuffle_order = [xxhash64(lit(seed), "doc_id"), col("doc_id")]
    bucket = prefix_sum_bucket(lit(seed), "doc_id")
    # Join the sources first, while skewed keys can still be detected by sampling the materialized sizes.
    eligible_docs = join_dimension(
        _with_source_key(doc_sizes).filter("size > 0"),
        word_targets,
        "source_key",
        "inner",
    )
    doc_offsets = with_exclusive_prefix_sum(
        eligible_docs, "before", col("size"), ["source_key"], bucket, shuffle_order
    )
    remaining_words = col("wanted") - col("start")
    samples = (
        doc_offsets.withColumn(
            "epoch",
            explode(sequence(lit(0), expr("int((wanted - 1) DIV source_size)"))),
        )
        .withColumn("start", col("epoch") * col("source_size") + col("before"))
        .filter(
            2 * remaining_words >= col("size")
            if whole_documents
            else remaining_words > 0
        )
        .withColumn(
            "words", col("size") if whole_documents else least("size", remaining_words)
        )
        .withColumn("block", expr(f"start DIV {block_words}"))
    )
    quotas = word_targets.select(
        "source_key",
        expr(f"(wanted + {block_words - 1}) DIV {block_words}").alias("quota"),
    )
    # Force a sort-merge join: Spark estimates the blocks' size from the small quotas table and would broadcast them.
    return samples.join(
        assign_blocks_to_shards(quotas, shards, seed).hint("merge"),
        ["source_key", "block"],
    ).select(
        "doc_id",
        "epoch",
        "words",
        (col("words") < col("size")).alias("is_cut"),
        "shard",
        xxhash64(lit(seed), "epoch", "doc_id").alias("order"),
    )


def assign_blocks_to_shards(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """Assign a ``shard`` to every ``block`` in ``[0, quota)`` for each ``source_key``.

    Each task holds one tree node, consisting of a block count per source, and expands it by a few levels.
    """

    def expand_node(node: pa.Table) -> pa.Table:
        return pa.concat_tables(
            _split_node(node.sort_by("source_key"), _LEVELS_PER_TASK, seed)
        )

    root_exprs = [
        "0L AS low",
        f"{shards}L AS high",
        "source_key",
        "quota",
        "0L AS first",
        "quota AS blocks",
    ]
    nodes = quotas.filter("quota > 0").selectExpr(*root_exprs)
    for _ in range(math.ceil((shards - 1).bit_length() / _LEVELS_PER_TASK)):
        nodes = nodes.groupBy("low").applyInArrow(expand_node, _NODE_SCHEMA)
    sample_indices = nodes.repartition("low").withColumn(
        "draw", expr("explode(sequence(first, first + blocks - 1))")
    )
    block = arrow_udf(_feistel_permute, "long")(
        "draw", "quota", xxhash64(lit(seed), "source_key")
    )
    return sample_indices.select(
        "source_key", block.alias("block"), col("low").cast("int").alias("shard")
    )


def count_sampled_words(
    doc_sizes: DataFrame, targets: DataFrame, samples: DataFrame
) -> DataFrame:
    """Return each document's ``size``, its source's size and ``target``, and the words ``taken`` across all epochs."""
    sampled_words = samples.groupBy("doc_id").agg(
        F.sum("words").alias("taken"), F.min("shard").alias("first_shard")
    )
    docs_with_targets = join_dimension(
        _with_source_key(doc_sizes),
        _with_source_key(targets).select("source_key", "source_size", "target"),
        "source_key",
    )
    return docs_with_targets.join(sampled_words, "doc_id", "left").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        coalesce("taken", lit(0)).alias("taken"),
        "first_shard",
    )


def build_mixed_corpus(
    docs: DataFrame, samples: DataFrame, max_partitions: int = 1 << 17
) -> DataFrame:
    """Return one row per sample with all document columns, ordered by shard and shuffled within each shard.

    Each shard gets its own partition, and therefore its own file. With more than ``max_partitions`` shards,
    adjacent shards are grouped evenly into partitions.
    """
    samples = materialize(samples, "draws")
    num_shards = (samples.agg(F.max("shard")).first()[0] or 0) + 1
    num_partitions = min(num_shards, max_partitions)
    sampled_docs = deduplicate_by_doc_id(
        filter_valid_doc_ids(docs), _content_hash()
    ).join(samples, "doc_id")
    word_count = col("words").cast("int")
    truncated_text = array_join(
        F.slice(
            split("row.text", lit(_WORD_END_PATTERN), word_count + 1), 1, word_count
        ),
        "",
    )
    row = col("row").withField(
        "text", when(col("is_cut"), truncated_text).otherwise(col("row.text"))
    )
    partition_id = expr(f"int(shard * {num_partitions}L DIV {num_shards})")
    partitioned = sampled_docs.select(
        "shard", "order", row.alias("row")
    ).repartitionById(num_partitions, partition_id)
    return partitioned.sortWithinPartitions("shard", "order").select("row.*")


def _content_hash() -> Column:
    return xxhash64(text_or_empty(), "source")


def _with_source_key(df: DataFrame) -> DataFrame:
    """Add a non-null ``source_key`` that preserves the sort order of ``source``, with nulls last."""
    return df.withColumn(
        "source_key", coalesce(concat(lit("0"), col("source").cast("string")), lit("1"))
    )


def _split_node(node: pa.Table, max_depth: int, seed: int) -> Iterator[pa.Table]:
    """Recursively split a node's blocks between the two halves of its shard range, up to ``max_depth`` levels."""
    if (
        not len(node)
        or not max_depth
        or node["high"][0].as_py() - node["low"][0].as_py() == 1
    ):
        yield node
        return
    low = node["low"][0].as_py()
    high = node["high"][0].as_py()
    middle = (low + high) // 2
    starts = node["first"].to_numpy()
    counts = node["blocks"].to_numpy()
    rng = np.random.default_rng([seed % 2**64, low, high])
    left_counts = rng.multivariate_hypergeometric(
        counts, int(counts.sum()) * (middle - low) // (high - low)
    )
    for child_low, child_high, child_starts, child_counts in [
        (low, middle, starts, left_counts),
        (middle, high, starts + left_counts, counts - left_counts),
    ]:
        bounds = [np.full(len(node), child_low), np.full(len(node), child_high)]
        child = pa.table(
            [*bounds, node["source_key"], node["quota"], child_starts, child_counts],
            names=node.column_names,
        )
        yield from _split_node(child.filter(child_counts > 0), max_depth - 1, seed)


def _feistel_permute(numbers: pa.Array, counts: pa.Array, keys: pa.Array) -> pa.Array:
    """Apply a keyed permutation of ``[0, count)`` to each number, using a Feistel network with cycle walking."""
    numbers, counts, keys = (
        column.to_numpy().astype(np.uint64) for column in (numbers, counts, keys)
    )
    half_bits = ((np.frexp(counts)[1] + 1) // 2).astype(np.uint64)
    pending = np.arange(len(numbers))
    while len(pending):
        bits = half_bits[pending]
        mask = (1 << bits) - 1
        left = numbers[pending] >> bits
        right = numbers[pending] & mask
        for round_index in range(_FEISTEL_ROUNDS):
            left, right = (
                right,
                left
                ^ hash_int64(keys[pending] + right * _FEISTEL_ROUNDS + round_index)
                & mask,
            )
        numbers[pending] = left << bits | right
        pending = pending[numbers[pending] >= counts[pending]]
    return pa.array(numbers.view(np.int64))

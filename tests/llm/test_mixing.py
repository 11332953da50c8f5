"""Tests for source mixing: targets against a Python reference, and sample totals and distribution."""

import math
import re
from collections import Counter, defaultdict
from itertools import cycle

import numpy as np
import pytest
from pyspark.sql.functions import col, spark_partition_id

from martsmith.llm import mixing
from martsmith.llm.queries import source_mix, compute_source_targets
from tests.faults import with_failing_tasks
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read_sample_rows,
    to_tuples,
)
from tests.rows import create_df, values

# The last two sources sort in opposite orders by code point and by UTF-16 code unit.
SOURCES = ["hot", "hot", "hot", None, "", "Z", "～", "🍕"]
ROWS = [
    (n, text, None, source)
    for n, (text, source) in enumerate(zip(EDGE_CASE_TEXTS, cycle(SOURCES)), -20)
]
ROWS += [
    (n, generate_text(n, n % 50), None, SOURCES[n % len(SOURCES)]) for n in range(400)
]
ROWS += [
    (500, generate_text("long", 30_000), None, "hot"),
    (501, " ", None, "wordless"),
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def compute_expected_targets(source_sizes):
    weights = dict(
        zip(
            sorted(source_sizes, key=lambda source: (source is None, source)),
            cycle([3, 1, 2]),
        )
    )
    capped_targets = {}
    while True:
        uncapped_sources = [
            source for source in weights if source not in capped_targets
        ]
        remaining_budget = 1.5 * sum(source_sizes.values()) - sum(
            capped_targets.values()
        )
        allocations = {
            source: remaining_budget
            * weights[source]
            / sum(map(weights.get, uncapped_sources))
            for source in uncapped_sources
        }
        newly_capped = {
            source: 2 * source_sizes[source]
            for source in uncapped_sources
            if allocations[source] > 2 * source_sizes[source]
        }
        if not newly_capped:
            return capped_targets | allocations
        capped_targets |= newly_capped


def assert_targets_are_met(actual_rows, input_rows):
    sizes, sampled_words = Counter(), Counter()
    for _, text, _, source in input_rows:
        sizes[source] += len(split_words(text))
    targets = compute_expected_targets(sizes)
    for (doc_id, text, _, source), row in zip(
        sorted(input_rows), actual_rows, strict=True
    ):
        assert row[:4] == (
            doc_id,
            len(split_words(text)),
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert 0 <= row[4] <= 2 * row[1]
        sampled_words[source] += row[4]
    assert all(
        abs(sampled_words[source] - target) <= 1 for source, target in targets.items()
    )


@pytest.mark.parametrize("rows", [ROWS, ROWS[:2], []], ids=["odd", "no words", "empty"])
def test_sampled_word_counts_meet_source_targets(spark, without_broadcast, rows):
    sizes = mixing.compute_document_sizes(
        create_documents_df(spark, [*rows, *rows[-3:], (None, "no id")])
    )
    targets = compute_source_targets(sizes)
    sampled_df = mixing.sample_mixture(sizes, targets, block_words=16)
    assert_targets_are_met(
        values(mixing.count_sampled_words(sizes, targets, sampled_df)), rows
    )


@pytest.mark.parametrize("whole_documents", [False, True])
def test_mixed_corpus_contains_sampled_words_and_is_deterministic(
    spark, whole_documents
):
    def run_mixing(docs):
        sizes = mixing.compute_document_sizes(docs)
        targets = mixing.compute_source_sizes(sizes).withColumn(
            "target", col("source_size") * 1.3
        )
        sampled_df = mixing.sample_mixture(
            sizes, targets, whole_documents, shards=4, block_words=16
        )
        return values(sampled_df), values(mixing.build_mixed_corpus(docs, sampled_df))

    docs = create_documents_df(spark, [*ROWS, ROWS[20]])
    sampled_rows, mixed_rows = run_mixing(docs)
    assert (sampled_rows, mixed_rows) == run_mixing(
        with_failing_tasks(docs.repartition(5))
    )
    originals = {row[0]: row for row in values(docs)}
    assert sorted((row[0], len(split_words(row[1]))) for row in mixed_rows) == sorted(
        (sample[0], sample[2]) for sample in sampled_rows
    )
    assert all(
        originals[row[0]][1].startswith(row[1]) and row[2:] == originals[row[0]][2:]
        for row in mixed_rows
    )
    num_truncated = sum(row != originals[row[0]] for row in mixed_rows)
    assert (
        num_truncated == 0
        if whole_documents
        else 0 < num_truncated <= len(set(SOURCES))
    )


@pytest.mark.parametrize(("max_tasks", "tasks"), [(100, 20), (5, 5)])
def test_shards_are_ordered_and_balanced_across_tasks(spark, max_tasks, tasks):
    docs = create_documents_df(
        spark,
        [
            (n, generate_text(n, 16), None, SOURCES[n % len(SOURCES)])
            for n in range(200)
        ],
    )
    sizes = mixing.compute_document_sizes(docs)
    targets = mixing.compute_source_sizes(sizes).withColumn(
        "target", col("source_size") * 2
    )
    sampled_df = mixing.sample_mixture(sizes, targets, shards=20, block_words=16)
    mixed_rows = to_tuples(
        mixing.build_mixed_corpus(docs, sampled_df, max_tasks)
        .select("doc_id", spark_partition_id())
        .toArrow()
    )
    assert [doc_id for doc_id, _ in mixed_rows] == [
        doc_id for *_, doc_id in values(sampled_df, "shard", "order", "doc_id")
    ]
    assert Counter(partition_id for _, partition_id in mixed_rows) == dict.fromkeys(
        range(tasks), 400 // tasks
    )


def test_blocks_are_assigned_once_to_balanced_shards_with_random_shuffle_variance(
    spark,
):
    quotas = {"a": 18_000, "b": 11_999, "c": 2, "d": 0}
    num_shards = 300
    assignments = values(
        mixing.assign_blocks_to_shards(
            create_df(spark, "source_key string, quota long", quotas.items()),
            num_shards,
            seed=1,
        )
    )
    assert [row[:2] for row in assignments] == [
        (source, block) for source in quotas for block in range(quotas[source])
    ]
    shard_sizes = Counter(shard for *_, shard in assignments)
    assert sorted(shard_sizes) == list(range(num_shards)) and set(
        shard_sizes.values()
    ) == {100, 101}

    a_blocks_by_shard = defaultdict(list)
    for _, block, shard in assignments[: quotas["a"]]:
        a_blocks_by_shard[shard].append(block)
    assert np.std(
        [len(blocks) for blocks in a_blocks_by_shard.values()]
    ) == pytest.approx(math.sqrt(100 * 0.6 * 0.4), rel=0.15)
    assert all(
        max(blocks) - min(blocks) > quotas["a"] / 2
        for blocks in a_blocks_by_shard.values()
    )


def test_budget_beyond_repeat_limit_is_left_unallocated(spark):
    rows = [("a", 10, 1), ("b", 90, 1), ("c", 5, None)]
    sources = create_df(spark, "source string, source_size long, weight double", rows)
    assert values(mixing.with_targets(sources, 9, 2), "source", "target") == [
        ("a", 20),
        ("b", 180),
        ("c", 0),
    ]


def test_source_mix_meets_targets_on_sample_data(spark, samples):
    rows = read_sample_rows(
        samples / "sf0.01", "documents", "doc_id", "text", "lang", "source"
    )
    assert_targets_are_met(values(source_mix(spark, str(samples / "sf0.01"))), rows)

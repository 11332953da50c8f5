"""Tests for shard balance, row positions and minimal data movement between slot map versions."""

import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, octet_length, when

from martsmith.llm.queries import document_shards
from martsmith.llm.sharding import (
    read_slot_map,
    rebalance,
    with_shard_positions,
    write_shards,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, read_sample_rows
from tests.rows import get_physical_plan, values

EDGE_CASE_ROWS = [
    *enumerate([*EDGE_CASE_TEXTS, "long " * 200_000]),
    (1, ""),
    (None, "x"),
    (None, None),
]


def create_records_df(spark, count):
    return spark.range(count).selectExpr(
        "id", "id DIV 2 AS key", "id % 100 + 1 AS size"
    )


def compute_shard_sizes(df, slot_map):
    return [
        size
        for _, size in values(
            df.groupBy(slot_map.shard("key", "id")).agg(F.sum("size"))
        )
    ]


def is_balanced(sizes, num_shards):
    return len(sizes) == num_shards and max(sizes) <= 1.02 * min(sizes)


def test_adding_shard_rebalances_with_minimal_data_movement(spark, warehouse):
    df = create_records_df(spark, 50_000)
    before, after = (
        rebalance(df, warehouse, num_shards, "key", "id", "size")
        for num_shards in (10, 11)
    )
    assert is_balanced(compute_shard_sizes(df, before), 10) and is_balanced(
        compute_shard_sizes(df, after), 11
    )
    assert (
        df.where(before.shard("key", "id") != after.shard("key", "id")).count()
        < 0.1 * 50_000
    )
    assert [
        read_slot_map(spark, warehouse, version) for version in (1, 2, None, 3)
    ] == [before, after, after, None]
    assert rebalance(df, warehouse, 11, "key", "id", "size") == after


def test_removing_shards_reassigns_only_their_slots(spark, warehouse):
    df = create_records_df(spark, 50_000)
    before, after = (
        rebalance(df, warehouse, num_shards, "key", "id", "size")
        for num_shards in (10, 7)
    )
    assert is_balanced(compute_shard_sizes(df, after), 7)
    assert {
        old for old, new in zip(before.shard_of_slot, after.shard_of_slot) if old != new
    } == {7, 8, 9}


def test_hot_key_is_spread_across_shards_and_other_keys_stay_colocated(
    spark, warehouse
):
    rebalance(create_records_df(spark, 1000), warehouse, 8, "key", "id", "size")
    df = create_records_df(spark, 30_000).withColumn(
        "key", when(col("key") % 3 > 0, col("key"))
    )
    slot_map = rebalance(df, warehouse, 8, "key", "id", "size")
    assert slot_map.version == 2 and is_balanced(compute_shard_sizes(df, slot_map), 8)
    shard_counts_df = df.groupBy("key").agg(
        count_distinct(slot_map.shard("key", "id")).alias("shards")
    )
    assert (
        values(shard_counts_df.where("shards > 2")) == [(None, 8)]
        and shard_counts_df.where("shards = 2").count() < 10
    )


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS])
def test_edge_case_rows_are_sharded_and_written_unchanged(spark, tmp_path, rows):
    docs_df = create_documents_df(spark, rows)
    slot_map = rebalance(
        docs_df,
        str(tmp_path / "map"),
        3,
        "text",
        "doc_id",
        octet_length("text"),
        slots=64,
    )
    sharded_df = with_shard_positions(docs_df, slot_map, "text", "doc_id")
    assert values(sharded_df.select("record.*")) == values(docs_df)
    assert len(set(values(sharded_df, "shard", "position"))) == len(rows)

    write_shards(docs_df, slot_map, "text", "doc_id", str(tmp_path / "shards"))
    written_df = spark.read.schema("doc_id long, text string, shard int").parquet(
        str(tmp_path / "shards")
    )
    assert values(written_df) == values(
        sharded_df, "record.doc_id", "record.text", "shard"
    )


def test_document_shards_query_balances_shards_without_python_udfs(spark, samples):
    texts = sorted(read_sample_rows(samples / "sf0.01", "documents", "doc_id", "text"))
    result_df = document_shards(spark, str(samples / "sf0.01"))
    assert not re.search("Python|Arrow|Pandas|RDD", get_physical_plan(result_df))
    rows = values(result_df)
    expected_metadata = [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()), "bytes")
        for doc_id, text in texts
    ]
    assert [row[:4] for row in rows] == expected_metadata

    shard_sizes = Counter()
    positions_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    for (_, text), (_, size, _, _, shard, position, *_) in zip(texts, rows):
        shard_sizes[shard] += size
        positions_by_shard[shard].append(position)
        shards_by_text[text].add(shard)
    assert is_balanced(shard_sizes.values(), 24) and {
        len(shards) for shards in shards_by_text.values()
    } == {1}
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )

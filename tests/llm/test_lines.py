"""Tests for line deduplication against an in-memory reference, and for the run store across batches."""

import random
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from martsmith.expected import load_expected_sql
from martsmith.llm.line_runs import LineRunStore
from martsmith.llm.lines import dedup_batch, dedup_lines
from martsmith.llm.queries import repeated_lines
from martsmith.sources import files
from tests.comparison import assert_same_rows, run_sql
from tests.faults import with_failing_tasks
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df
from tests.rows import sort_rows, get_physical_plan, values

LINES = [
    "",
    "nine long",
    "ten long..",
    " TEN long..\r",
    "\x0bTen Long..\t",
    "\u00a0ten long..",
    "ÄÖÜ stay apart",
]
LINES += [
    "äöü stay apart",
    "🍕" * 9,
    "🍕" * 10,
    *(f"line number {number}" for number in range(60)),
]


def generate_corpus(num_docs):
    rng = random.Random(0)
    return [
        (doc_id, "\n".join(rng.choices(LINES, k=rng.randrange(8))))
        for doc_id in range(num_docs)
    ]


def deduplicate_lines_brute_force(rows):
    first_doc_by_key, results = {}, []
    for doc_id, text in sort_rows(row for row in rows if row[0] is not None):
        lines = (text or "").split("\n")
        keys = [line.encode().strip().lower().decode() for line in lines]
        retained_lines = [
            line
            for line, key in zip(lines, keys)
            if len(key) < 10 or first_doc_by_key.setdefault(key, doc_id) == doc_id
        ]
        results.append(
            (
                doc_id,
                len(lines),
                len(lines) - len(retained_lines),
                text and "\n".join(retained_lines),
            )
        )
    return sort_rows(results)


def collect_results(deduped_df):
    return values(deduped_df, "doc_id", "n_lines", "n_dropped", "document.text")


@pytest.mark.parametrize("batches", [1, 4])
def test_edge_case_documents_match_reference_for_any_batch_count(
    spark, without_broadcast, batches
):
    long_text = "\n".join(f"line number {number}" for number in range(30_000))
    rows = [
        *generate_corpus(100),
        *generate_corpus(3),
        *enumerate(EDGE_CASE_TEXTS * 2, -5),
        (200, long_text),
        (201, long_text),
        (None, LINES[2]),
    ]
    docs = create_documents_df(spark, rows)
    deduped_df = dedup_lines(with_failing_tasks(docs), batches)
    assert collect_results(deduped_df) == deduplicate_lines_brute_force(rows)
    assert deduped_df.select("document.*").columns == docs.columns


def test_run_store_compacts_and_tolerates_failed_and_replayed_batches(spark, warehouse):
    rows, results = generate_corpus(25), []

    def process_batch(batch_id):
        run_store = LineRunStore(spark, warehouse, buckets=2 + batch_id, fanout=2)
        return collect_results(
            dedup_batch(
                create_documents_df(spark, rows[5 * batch_id : 5 * batch_id + 5]),
                run_store,
                batch_id,
            )
        )

    for batch_id in range(5):
        if batch_id == 3:
            with patch.object(
                files, "publish_text", side_effect=OSError("stopped on purpose")
            ), pytest.raises(OSError):
                process_batch(batch_id)
        results += process_batch(batch_id)
    assert (
        results == deduplicate_lines_brute_force(rows)
        and process_batch(1) == results[5:10]
    )
    run_store = LineRunStore(spark, warehouse, buckets=9)
    assert run_store.buckets == 2 and [run[1:] for run in run_store.runs] == [
        (0, 1),
        (2, 4),
    ]
    with pytest.raises(ValueError, match="next batch is number 5"):
        process_batch(6)


def test_batch_is_aggregated_before_sort_merge_join_without_shuffling_runs(
    spark, warehouse
):
    run_store = LineRunStore(spark, warehouse, buckets=2)
    plans = []
    original_insert = DataFrameWriter.insertInto

    def capture_plan_and_insert(writer, table):
        plans.append(get_physical_plan(writer._df))
        original_insert(writer, table)

    with patch.object(DataFrameWriter, "insertInto", capture_plan_and_insert):
        for batch_id in range(2):
            dedup_batch(
                create_documents_df(spark, generate_corpus(5)), run_store, batch_id
            )
    assert (
        plans[1].index("SortMergeJoin") < plans[1].index("partial_min")
        and "Bucketed: true" in plans[1]
    )
    assert plans[1].count("Exchange") == plans[0].count("Exchange")


def test_empty_input_returns_no_rows(spark):
    assert collect_results(dedup_lines(create_documents_df(spark, []))) == []


def test_repeated_lines_matches_reference_sql(spark, samples):
    actual = repeated_lines(spark, str(samples / "sf0.01")).toArrow()
    assert_same_rows(
        actual, run_sql(load_expected_sql(repeated_lines), samples / "sf0.01")
    )

"""Tests for duplicate substring removal against a brute-force sliding-window reference."""

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings, strategies

from martsmith.llm.queries import repeated_passages
from martsmith.llm.repeats import remove_duplicate_substrings
from martsmith.llm.suffix_array import encode_q_grams, build_suffix_array
from tests.faults import with_failing_tasks
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read_sample_rows,
    to_tuples,
)
from tests.rows import sort_rows, values


def remove_repeats_brute_force(rows, length=50):
    texts = sorted(
        (doc_id, (text or "").encode()) for doc_id, text in rows if doc_id is not None
    )
    first_doc_by_window, results = {}, []
    for doc_id, text in texts:
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if (
                first_doc_by_window.setdefault(text[start : start + length], doc_id)
                < doc_id
            ):
                duplicate_mask[start : start + length] = b"x" * length
        deduped_text = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        results.append(
            (
                doc_id,
                len(text),
                [match.span() for match in re.finditer(b"x+", duplicate_mask)],
                deduped_text,
            )
        )
    return sort_rows(results)


def collect_removal_results(docs_df, **options):
    rows = to_tuples(remove_duplicate_substrings(docs_df, **options).toArrow())
    return sort_rows(
        (*row[:2], [(span["start"], span["end"]) for span in row[2]], row[3])
        for row in rows
    )


def generate_overlapping_documents(seed, count):
    """Generate documents by concatenating random substrings of a few passages, some of them periodic."""
    rng = random.Random(seed)
    passages = [generate_text(i, 60, "abé") for i in range(4)] + [
        "ab" * 150,
        "\0" * 200,
    ]

    def sample_substring():
        passage = rng.choice(passages)
        return passage[rng.randrange(len(passage)) :][
            : rng.choice([20, 49, 50, 51, 90, 200])
        ]

    return [
        (
            rng.randrange(-count, count),
            "".join(sample_substring() for _ in range(rng.randrange(6))),
        )
        for _ in range(count)
    ]


@given(
    strategies.lists(
        strategies.sampled_from([b"a", b"b", b"\xff", b"abababab" * 4]), min_size=1
    ).map(b"".join)
)
@settings(deadline=None, database=None)
def test_suffix_array_matches_naive_sort(text):
    suffix_array = build_suffix_array(
        encode_q_grams(np.frombuffer(text, np.uint8)),
        np.ones(len(text), bool),
        depth=len(text),
    )
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


def test_removes_only_50_byte_windows_seen_in_lower_doc_id(spark):
    passage = generate_text("passage", 30)[:50]
    other_passage = generate_text("other", 30)[:60]
    rows = [
        (5, f"<{passage}>"),
        (7, f"[{passage}]{passage}{passage}."),
        (9, passage[:49]),
        (3, f"{other_passage}|{other_passage}"),
    ]
    rows += [(10, other_passage[:30]), (11, other_passage[30:])]
    actual = {
        doc_id: (spans, deduped_text)
        for doc_id, _, spans, deduped_text in collect_removal_results(
            create_documents_df(spark, rows)
        )
        if spans
    }
    assert actual == {7: ([(1, 51), (52, 152)], b"[].")}


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"block_bytes": 3000, "common_anchor": 30},
        {"length": 17, "block_bytes": 9000, "common_anchor": 1},
    ],
)
def test_edge_case_and_overlapping_texts_match_brute_force_across_partitionings(
    spark, options
):
    rows = [
        *generate_overlapping_documents(0, 200),
        *enumerate(EDGE_CASE_TEXTS * 2, 500),
        (None, "no id " * 20),
        *[(900, "twice " * 20)] * 2,
    ]
    assert collect_removal_results(
        create_documents_df(spark, rows), **options
    ) == remove_repeats_brute_force(rows, options.get("length", 50))


def test_handles_long_texts_and_many_duplicates_with_task_failures(spark):
    long_text = generate_text("long", 60_000)
    periodic_text = "la " * 100_000
    rows = [
        (1, long_text),
        (2, f"{long_text[:100_000]}!{long_text[100_001:]}"),
        (3, periodic_text),
        (4, periodic_text + "end"),
    ]
    rows += [
        (doc_id, f"{doc_id} {generate_text('copy', 40)}") for doc_id in range(10, 600)
    ]
    assert collect_removal_results(
        with_failing_tasks(create_documents_df(spark, rows)), block_bytes=200_000
    ) == remove_repeats_brute_force(rows)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_input_without_text(spark, rows):
    assert collect_removal_results(
        create_documents_df(spark, rows)
    ) == remove_repeats_brute_force(rows)


def test_repeated_passages_query_matches_brute_force(spark, samples):
    expected = [
        (
            doc_id,
            size,
            size - len(deduped_text),
            len(spans),
            hashlib.sha256(deduped_text).hexdigest(),
        )
        for doc_id, size, spans, deduped_text in remove_repeats_brute_force(
            read_sample_rows(samples / "sf0.01", "documents", "doc_id", "text")
        )
    ]
    assert values(repeated_passages(spark, str(samples / "sf0.01"))) == expected

"""Tests for sequence packing: exact token ID round trips and the planner's optimality conditions."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings, strategies

from martsmith.llm.pack_plan import (
    enumerate_combinations,
    non_negative_least_squares,
    plan_sequences,
)
from martsmith.llm.packing import assemble_sequences, pack_documents
from martsmith.llm.queries import TOKENIZER_FILE_NAME, packed_pieces
from martsmith.llm.tokens import resolve_tokenizer_path
from tests.faults import with_failing_tasks
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read_sample_rows,
    encode_text,
)
from tests.rows import values


def get_sequence_lengths(pieces):
    """Return the token count per sequence, asserting that the sorted (sequence_id, offset, length) rows have no gaps."""
    token_counts = Counter()
    for sequence_id, offset, length in pieces:
        assert offset == token_counts[sequence_id] and length > 0
        token_counts[sequence_id] += length
    assert list(token_counts) == list(range(len(token_counts)))
    return list(token_counts.values())


def get_planned_spans(histogram, window, max_padding):
    return sorted(
        (
            position + i // per_sequence * window + i % per_sequence * length,
            length,
            first_rank + i,
        )
        for length, first_rank, num_pieces, position, per_sequence in plan_sequences(
            histogram, window, max_padding
        )
        for i in range(num_pieces)
    )


def test_enumerates_all_combinations_of_up_to_three_lengths():
    assert enumerate_combinations(5).tolist() == [
        [5, 0, 0],
        [4, 1, 0],
        [3, 2, 0],
        [3, 1, 1],
        [2, 2, 1],
    ]


@pytest.mark.parametrize("seed", range(5))
def test_nnls_solution_satisfies_kkt_conditions(seed):
    rng = np.random.default_rng(seed)
    matrix = rng.integers(0, 3, (20, 60)).astype(float)
    target = rng.integers(0, 1000, 20).astype(float)
    counts = non_negative_least_squares(matrix, target)
    gradient = (target - matrix @ counts) @ matrix
    assert (
        counts.min() >= 0
        and gradient.max() < 1e-5
        and np.abs(gradient[counts > 0]).max() < 1e-5
    )


def test_nnls_finds_perfect_packing_missed_by_greedy_algorithm():
    spans = get_planned_spans({4: 1000, 3: 2000}, window=10, max_padding=1)
    assert spans[-1][0] + spans[-1][1] == 10_000
    assert all(position % 10 + length <= 10 for position, length, _ in spans)


@given(
    strategies.dictionaries(strategies.integers(1, 30), strategies.integers(1, 40)),
    strategies.sampled_from([30, 32]),
    strategies.sampled_from([0, 0.1, 1]),
)
@settings(deadline=None, database=None)
def test_plan_places_each_piece_once_without_overlap(histogram, window, max_padding):
    spans = get_planned_spans(histogram, window, max_padding)
    assert sorted(span[1:] for span in spans) == [
        (n, rank) for n in sorted(histogram) for rank in range(histogram[n])
    ]
    assert all(
        span[0] + span[1] <= next_span[0] for span, next_span in zip(spans, spans[1:])
    )


def test_plan_stays_small_for_huge_piece_counts():
    histogram = {length: 10**10 // length for length in range(1, 2049)}
    plan = plan_sequences(histogram, 2048, 0.02)
    assert len(plan) < 50_000 and sum(placement.pieces for placement in plan) == sum(
        histogram.values()
    )


@pytest.mark.parametrize(
    "texts",
    [
        [
            *EDGE_CASE_TEXTS,
            generate_text("long", 20_000),
            *(generate_text(n, n % 40) for n in range(200)),
        ],
        ["a " * 34] * 50,
    ],
    ids=["odd", "awkward lengths"],
)
def test_packing_round_trips_token_ids_within_padding_limit(spark, texts):
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (0, generate_text("another text", 90)),
        (None, "no id"),
    ]
    docs_df = with_failing_tasks(create_documents_df(spark, rows))
    pieces_df = pack_documents(
        docs_df,
        resolve_tokenizer_path(TOKENIZER_FILE_NAME),
        end_id=1,
        window=64,
        max_padding=0.05,
    )
    sequence_lengths = get_sequence_lengths(
        values(pieces_df, "sequence_id", "offset", "length")
    )
    assert max(sequence_lengths) <= 64 and min(sequence_lengths[:-1]) >= 0.95 * 64

    sequences = dict(
        values(
            assemble_sequences(pieces_df, window=64, pad_id=7),
            "sequence_id",
            "input_ids",
        )
    )
    assert all(
        sequences[i][num_tokens:] == [7] * (64 - num_tokens)
        for i, num_tokens in enumerate(sequence_lengths)
    )
    restored = defaultdict(list)
    placements = values(
        pieces_df, "doc_id", "copy", "start", "sequence_id", "offset", "length"
    )
    for doc_id, copy, start, sequence_id, offset, length in placements:
        assert start == len(restored[doc_id, copy])
        restored[doc_id, copy] += sequences[sequence_id][offset : offset + length]
    expected = sorted((doc_id, encode_text(text, 1)) for doc_id, text in rows[:-1])
    assert sorted((doc_id, ids) for (doc_id, _), ids in restored.items()) == expected


def test_long_document_pieces_store_only_their_own_tokens(spark):
    pieces_df = pack_documents(
        create_documents_df(spark, [(1, "a b " * 2_000_000)]),
        resolve_tokenizer_path(TOKENIZER_FILE_NAME),
        end_id=1,
    )
    assert values(pieces_df.selectExpr("sum(length)", "sum(length(ids))")) == [
        (4_000_001, 16_000_004)
    ]


def test_empty_input_returns_no_pieces(spark):
    assert (
        values(
            pack_documents(
                create_documents_df(spark, []),
                resolve_tokenizer_path(TOKENIZER_FILE_NAME),
                end_id=1,
            )
        )
        == []
    )


def test_packed_pieces_query_limits_padding_and_document_splits(spark, samples):
    texts = read_sample_rows(samples / "sf0.01", "documents", "doc_id", "text")
    ids_by_doc = {doc_id: encode_text(text, 1) for doc_id, text in texts}
    pieces = values(packed_pieces(spark, str(samples / "sf0.01")))
    packed_counts = Counter()
    for doc_id, start, length, checksum, doc_tokens, *_ in pieces:
        assert (start, doc_tokens) == (packed_counts[doc_id], len(ids_by_doc[doc_id]))
        assert checksum == zlib.crc32(
            np.array(ids_by_doc[doc_id][start : start + length], "<u4")
        )
        packed_counts[doc_id] += length
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}

    sequence_lengths = get_sequence_lengths(
        sorted((piece[5], piece[6], piece[2]) for piece in pieces)
    )
    assert max(sequence_lengths) <= 2048 and sum(sequence_lengths) > 0.99 * 2048 * len(
        sequence_lengths
    )
    assert sum(piece[1] % 2048 > 0 for piece in pieces) < 0.05 * len(ids_by_doc)

"""Exact round-trip tests for token files, read both through Spark and directly with Arrow."""

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from martsmith.llm import tokens
from martsmith.llm.queries import TOKENIZER_FILE_NAME, token_file_contents
from martsmith.llm.token_files import (
    TokenFile,
    read_documents,
    read_manifest,
    write_token_files,
)
from martsmith.llm.tokens import unpack_token_ids, resolve_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read_sample_rows,
    encode_text,
)
from tests.rows import values

ROWS = [
    *enumerate(EDGE_CASE_TEXTS, -3),
    (0, "same id"),
    (0, "same id"),
    *((1000 - n, generate_text(n, n)) for n in range(60)),
]


def build_expected_rows(rows, end_id, tokenizer_name=TOKENIZER_FILE_NAME):
    """Return the expected (start, doc_id, n_tokens, ids) row for each document."""
    encoded = [
        (doc_id, encode_text(text, end_id, tokenizer_name))
        for doc_id, text in sorted((n, text or "") for n, text in rows)
    ]
    starts = accumulate((len(ids) for _, ids in encoded), initial=0)
    return [
        (start, doc_id, len(ids), ids) for start, (doc_id, ids) in zip(starts, encoded)
    ]


def read_token_rows(spark, token_dir):
    return values(
        read_documents(spark, token_dir).select(
            "start", "doc_id", "n_tokens", unpack_token_ids("ids")
        )
    )


@pytest.mark.parametrize(
    ("name", "end_id"), [(TOKENIZER_FILE_NAME, 2), ("byte_bpe_50k.json", 70_000)]
)
def test_edge_case_documents_round_trip_in_order(spark, tmp_path, name, end_id):
    token_dir = str(tmp_path / "token files")
    docs_df = create_documents_df(spark, [*ROWS, (None, "no id")])
    write_token_files(
        docs_df,
        token_dir,
        resolve_tokenizer_path(name),
        end_id,
        sequence_length=16,
        text_bytes_per_file=2000,
    )
    assert read_token_rows(spark, token_dir) == build_expected_rows(ROWS, end_id, name)


def test_document_longer_than_batch_round_trips(spark, warehouse):
    rows = [(1, "before"), (2, "1234567890" * 60_000), (3, "after")]
    write_token_files(
        create_documents_df(spark, rows),
        warehouse,
        resolve_tokenizer_path(TOKENIZER_FILE_NAME),
        end_id=2,
    )
    assert read_token_rows(spark, warehouse) == build_expected_rows(rows, 2)


def test_random_access_is_zero_copy_and_orphan_files_are_ignored(spark, tmp_path):
    write_token_files(
        create_documents_df(spark, ROWS),
        str(tmp_path),
        resolve_tokenizer_path(TOKENIZER_FILE_NAME),
        end_id=2,
        sequence_length=16,
    )
    (tmp_path / "0000000-lost.arrows").write_bytes(
        b"what a lost task might leave, made up for the test"
    )

    actual_ids = []
    for _, path, num_sequences in values(
        read_manifest(spark, str(tmp_path)), "file_number", "path", "sequences"
    ):
        allocated_before = pa.total_allocated_bytes()
        token_file = TokenFile(path)
        sequences = [token_file[i] for i in reversed(range(num_sequences))][::-1]
        assert (
            pa.total_allocated_bytes() <= allocated_before
            and len(token_file) == num_sequences
        )
        assert all(len(ids) == len(mask) == 16 for ids, mask in sequences)
        assert all(mask.false_count == 0 for _, mask in sequences[:-1])
        actual_ids += [
            token for ids, mask in sequences for token in ids.filter(mask).to_pylist()
        ]
    assert actual_ids == [
        token for *_, ids in build_expected_rows(ROWS, 2) for token in ids
    ]


def test_empty_input_round_trips_and_overwrite_is_rejected(spark, warehouse):
    write_token_files(
        create_documents_df(spark, []),
        warehouse,
        resolve_tokenizer_path(TOKENIZER_FILE_NAME),
        end_id=2,
    )
    assert read_token_rows(spark, warehouse) == []
    with pytest.raises(Exception, match="already exists"):
        write_token_files(
            create_documents_df(spark, ROWS),
            warehouse,
            resolve_tokenizer_path(TOKENIZER_FILE_NAME),
            end_id=2,
        )


def test_token_ids_are_correct_after_word_cache_eviction(monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORD_BYTES", 500)
    encoder = tokens.TextEncoder(
        Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER_FILE_NAME)),
        np.dtype("<u2"),
    )
    assert encoder.by_word
    for seed in range(10):
        text = generate_text(seed, 200, "abc")
        assert encoder.encode(pa.array([text]))[0].tolist() == encode_text(text, 0)[:-1]
        assert encoder.words.nbytes <= 500


def test_token_file_contents_query_round_trips_sample_data(spark, samples):
    token_rows = build_expected_rows(
        read_sample_rows(samples / "sf0.01", "documents", "doc_id", "text"), 2
    )
    expected = [
        (doc_id, start, num_tokens, zlib.crc32(np.array(ids, "<u4")))
        for start, doc_id, num_tokens, ids in token_rows
    ]
    assert values(token_file_contents(spark, str(samples / "sf0.01"))) == expected

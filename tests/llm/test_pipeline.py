"""Tests for each corpus pipeline stage, using documents with injected data quality issues."""

from collections import Counter

import pytest

import corpus_pipeline
from martsmith.session import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    encode_text,
)
from tests.rows import values

FOOTER = "a made up badge, deadface"


def collect_stage_outputs(spark, docs_df):
    outputs = []
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        outputs.append(
            materialize(
                stage(spark, outputs[-1] if outputs else docs_df, "unused"), name
            )
        )
    assert all(output_df.dtypes == docs_df.dtypes for output_df in outputs[:-1])
    return outputs


def test_each_stage_transforms_previous_stage_output(spark):
    bodies = {doc_id: generate_text(doc_id, 200) for doc_id in range(30)}
    rows = [
        (doc_id, f"{body}\n{FOOTER}", "xx", f"source {doc_id % 3}")
        for doc_id, body in bodies.items()
    ]
    rows += [
        (40, bodies[1].replace(" ", "  "), "xx", "source 0"),
        (41, "1 2 3", "xx"),
        (42, None, "xx"),
        rows[5],
    ]
    language_df, line_dedup_df, near_dedup_df, mixed_df, packed_df = (
        collect_stage_outputs(spark, create_documents_df(spark, rows))
    )

    assert {doc_id for doc_id, in values(language_df, "doc_id")} == {*bodies, 40}
    expected_texts = bodies | {0: f"{bodies[0]}\n{FOOTER}"}
    assert set(
        values(line_dedup_df.filter("doc_id < 40"), "doc_id", "text", "n_chars")
    ) == {(doc_id, text, len(text)) for doc_id, text in expected_texts.items()}
    assert values(near_dedup_df, "doc_id", "text") == list(expected_texts.items())
    assert values(mixed_df.groupBy("source").count()) == [
        ("source 0", 20),
        ("source 1", 8),
        ("source 2", 17),
    ]
    token_counts = Counter()
    for doc_id, text in values(mixed_df, "doc_id", "text"):
        assert text == expected_texts[doc_id]
        token_counts[doc_id] += len(encode_text(text, 1))
    assert dict(values(packed_df.groupBy("doc_id").sum("length"))) == token_counts


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS], ids=["empty", "odd"])
def test_pipeline_handles_empty_and_edge_case_inputs(spark, texts):
    rows = [
        (doc_id, text, "xx") for i, text in enumerate(texts) for doc_id in (i, None)
    ]
    assert collect_stage_outputs(spark, create_documents_df(spark, rows))[
        -1
    ].isEmpty() == (not texts)


@pytest.mark.parametrize(
    ("name", "doc_ids"),
    [
        ("language_id", [1, 1, 4, None]),
        ("line_dedup", [1, 1, 2, 3, 4]),
        ("simhash_near_dedup", [1, 2, 4]),
        ("source_mixing", [1, 1, 4]),
        ("packing", [1, 1, 2, 3, 4]),
    ],
)
def test_stage_handles_nulls_and_duplicates_in_isolation(spark, name, doc_ids):
    duplicate_row = (1, generate_text(1, 80), "xx", "a")
    rows = [
        duplicate_row,
        duplicate_row,
        (2, None),
        (3, "", "xx"),
        (4, generate_text(4, 80)),
        (None, generate_text(5, 80), "xx", "a"),
    ]
    output_df = dict(corpus_pipeline.PIPELINE_STAGES)[name](
        spark, create_documents_df(spark, rows), "unused"
    )
    assert Counter(doc_id for doc_id, in values(output_df, "doc_id")) == Counter(
        doc_ids
    )


def test_pipeline_writes_nearly_full_sequences_for_sample_data(
    spark, samples, warehouse
):
    pieces_df = corpus_pipeline.run(spark, str(samples / "sf0.001"))
    sequence_lengths = [
        num_tokens
        for _, num_tokens in values(pieces_df.groupBy("sequence_id").sum("length"))
    ]
    assert (
        len(sequence_lengths) > 50
        and max(sequence_lengths) <= 2048
        and min(sequence_lengths[:-1]) >= 0.98 * 2048
    )

    corpus_pipeline.write_sequences(spark, str(samples / "sf0.001"), warehouse)
    written_rows = values(
        spark.read.parquet(warehouse), "sequence_id", "input_ids", "lengths"
    )
    assert [(len(ids), sum(lengths)) for _, ids, lengths in written_rows] == [
        (2048, num_tokens) for num_tokens in sequence_lengths
    ]

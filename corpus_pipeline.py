"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory. Its result is
materialized as Parquet in shared scratch storage, so losing an executor recomputes at most one stage.
Every stage except the last preserves its input columns, regardless of their names. Texts are never truncated,
and empty input produces empty output. Every stage except the first drops rows with a null id.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from martsmith.llm import language, lines, mixing, packing, queries, simhash
from martsmith.operators.skew import ensure_parallelism
from martsmith.session import build_session, materialize_result


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language ID model on the labelled documents, and drop documents with no letters or no matching language.

    Rows are scored on their text alone, so null and empty texts are dropped and duplicate rows get the same
    result. If there is no labelled training text, the output is empty.
    """
    model = language.fit_language_model(docs.filter(~queries.is_held_out()))
    return language.filter_by_language_score(ensure_parallelism(docs), model)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in an earlier document, and recompute ``n_chars``.

    A document is kept even if all its lines are removed, and null text stays null. Duplicate rows are preserved.
    """
    return (
        lines.dedup_lines(docs)
        .select("document.*")
        .withColumn("n_chars", length("text").cast("long"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster.

    Texts with no words, including nulls, form a single cluster. Duplicate rows are reduced to one.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample whole documents until each source reaches its target; a document sampled twice yields two rows.

    Null is treated as its own source, texts with no words are never sampled, and duplicate rows count once.
    """
    sizes = mixing.compute_document_sizes(docs)
    return mixing.build_mixed_corpus(
        docs,
        mixing.sample_mixture(
            sizes, queries.compute_source_targets(sizes), whole_documents=True
        ),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2048-token sequences, and return the packed pieces.

    Null or empty text yields only the end token. Duplicate rows are packed separately and distinguished by ``copy``.
    """
    return queries.checksum_pieces(queries.pack_corpus(docs))


PIPELINE_STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the documents in a data directory."""
    return _run_stages(PIPELINE_STAGES, spark, sf_dir)


def write_sequences(spark: SparkSession, sf_dir: str, path: str) -> None:
    """Run the pipeline and write the padded training sequences to a new Parquet directory."""
    pieces = queries.pack_corpus(_run_stages(PIPELINE_STAGES[:-1], spark, sf_dir))
    packing.assemble_sequences(pieces, queries.CONTEXT_LENGTH).write.parquet(path)


def _run_stages(
    stages: Sequence[tuple[str, Callable]], spark: SparkSession, sf_dir: str
) -> DataFrame:
    docs = queries.read_documents(spark, sf_dir)
    for name, stage in stages:
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=write_sequences.__doc__)
    parser.add_argument("data", help="folder that holds documents.parquet")
    parser.add_argument("sequences", help="new folder for the sequences")
    options = parser.parse_args()
    write_sequences(build_session(), options.data, options.sequences)

"""Corpus queries over a data directory's documents and embeddings, with large outputs replaced by checksums."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from martsmith.llm import (
    language,
    lines,
    mixing,
    packing,
    pivot_search,
    repeats,
    sharding,
    simhash,
    token_files,
)
from martsmith.llm.corpus import filter_valid_doc_ids, select_texts
from martsmith.llm.prefix_forest import find_nearest_neighbours
from martsmith.llm.tokens import resolve_tokenizer_path
from martsmith.operators.skew import ensure_parallelism
from martsmith.session import materialize, create_scratch_dir

TOKENIZER_FILE_NAME = "word_bpe_49k.json"
CONTEXT_LENGTH = 2048


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table: ``vec_id`` and ``embedding``."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents held out from training the language classifier."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def compute_source_targets(sizes: DataFrame) -> DataFrame:
    """Compute per-source targets with cycling weights 3, 1, 2, a budget of 1.5x the corpus and at most two epochs."""
    weighted = mixing.with_cycled_weights(mixing.compute_source_sizes(sizes), [3, 1, 2])
    return mixing.with_targets(weighted, budget=1.5, max_repeats=2)


def pack_corpus(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 2048-token sequences, using EOS token id 1, and return their pieces."""
    return packing.pack_documents(
        docs,
        resolve_tokenizer_path(TOKENIZER_FILE_NAME, tokenizer_dir),
        end_id=1,
        window=CONTEXT_LENGTH,
    )


def checksum_pieces(pieces: DataFrame) -> DataFrame:
    """Replace each piece's token ids with their CRC32 checksum."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "copy",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; return per-document counts and a hash of the remainder."""
    return repeats.remove_duplicate_substrings(
        read_documents(spark, data_dir), length=50
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of every document piece after sequence packing."""
    return checksum_pieces(pack_corpus(read_documents(spark, data_dir), tokenizer_dir))


def token_file_contents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files to a scratch directory and read back each document's offset, length and checksum."""
    output_dir = create_scratch_dir(spark, "token-files")
    tokenizer_path = resolve_tokenizer_path(TOKENIZER_FILE_NAME, tokenizer_dir)
    token_files.write_token_files(
        read_documents(spark, data_dir), output_dir, tokenizer_path, end_id=2
    )
    tokenized_docs = token_files.read_documents(spark, output_dir)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained on the documents that are not held out."""
    docs = filter_valid_doc_ids(read_documents(spark, data_dir))
    model = language.fit_language_model(docs.filter(~is_held_out()))
    predictions = ensure_parallelism(select_texts(docs)).withColumn(
        "guess", model.predict("text")
    )
    return predictions.select("doc_id", is_held_out().alias("held_out"), "guess.*")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 3-word shingles and its group, linking pairs within Hamming distance 3."""
    groups = simhash.find_near_duplicate_groups(
        read_documents(spark, data_dir), shingle_words=3, max_distance=3
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in 24 shards balanced by bytes. Identical texts share a shard if they fit."""
    records = select_texts(read_documents(spark, data_dir)).select(
        "doc_id",
        (octet_length("text").cast("long") + 8).alias("size"),
        crc32("text").alias("text_crc32"),
    )
    records = materialize(records, "records")
    layout = sharding.rebalance(
        records,
        create_scratch_dir(spark, "slot-map"),
        24,
        "text_crc32",
        "doc_id",
        "size",
    )
    return sharding.with_shard_positions(
        records, layout, "text_crc32", "doc_id"
    ).select(
        "record.*",
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def highest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th vector, find the exact top five others by inner product, after quantizing to steps of 1/256."""
    vectors = pivot_search.quantize_vectors(read_embeddings(spark, data_dir), scale=256)
    index = pivot_search.build_pivot_index(vectors)
    return pivot_search.find_top_inner_products(
        index, vectors.filter(col("vec_id") % 50 == 0), k=5
    )


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 100th vector, find ten approximate nearest neighbours with the LSH Forest."""
    vectors = read_embeddings(spark, data_dir)
    return find_nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % 100 == 0), k=10
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, along with its source's size and target."""
    sizes = mixing.compute_document_sizes(read_documents(spark, data_dir))
    targets = compute_source_targets(sizes)
    return mixing.count_sampled_words(
        sizes, targets, mixing.sample_mixture(sizes, targets)
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines seen in earlier documents; return per-document counts and a hash of the remaining text."""
    checksum = sha2(coalesce("document.text", lit("")), 256).alias("kept_sha256")
    deduplicated = lines.dedup_lines(read_documents(spark, data_dir), min_length=10)
    return deduplicated.select("doc_id", "n_lines", "n_dropped", checksum)

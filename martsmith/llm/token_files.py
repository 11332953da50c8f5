"""Store token ids in Arrow IPC stream files that a trainer can memory-map for zero-copy reads.

Each file holds the concatenated token ids of consecutive documents, packed into fixed-length rows:

- ``input_ids`` and ``attention_mask`` are fixed-size lists; only the last row of a file is padded.
- ``doc_ids`` and ``doc_ends`` hold the ids and end offsets of the documents that end in the row.

All batches except the last have the same row count, so a row can be located by integer division. Each
task attempt writes a uniquely named file. Only files listed in the folder's ``manifest``, a Parquet
table committed by Spark, are valid, so readers never see output from failed or duplicate attempts.
"""

from __future__ import annotations

import math
import re
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, floor, lit, make_valid_utf8

from martsmith.llm.arrays import to_binary_array, to_list_array
from martsmith.llm.corpus import select_texts, total_bytes, with_exclusive_prefix_sum
from martsmith.llm.tokens import WIDE_ID_DTYPE, DocumentEncoder
from martsmith.sources.files import qualify_path

_MANIFEST_SCHEMA = "file_number long, file_name string, sequences long, tokens long"
_TOKENS_PER_BATCH = 1 << 19
_FILES_PER_BUCKET = 1024


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = 2048,
    text_bytes_per_file: int = 32 << 20,
) -> None:
    """Write the token ids of each document, followed by ``end_id``, in ascending ``doc_id`` order.

    ``folder`` must not already contain a manifest and must be accessible to both Spark and Arrow. A
    null or empty text produces only ``end_id``. Rows with duplicate ids are all written, ordered by text.
    Empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    folder = qualify_path(spark, folder)
    encoder = DocumentEncoder(spark, tokenizer_path, end_id)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed_batches = _iter_fixed_size_batches(
            encoder.encode(batches), sequence_length
        )
        if (first_batch := next(packed_batches, None)) is None:
            return
        partition_id = TaskContext.get().partitionId()
        file_name = f"{partition_id:07d}-{uuid.uuid4().hex}.arrows"
        num_sequences, num_tokens = _write_file(
            folder, file_name, first_batch.schema, chain([first_batch], packed_batches)
        )
        entry = {
            "file_number": partition_id,
            "file_name": file_name,
            "sequences": num_sequences,
            "tokens": num_tokens,
        }
        yield pa.RecordBatch.from_pylist([entry])

    texts = select_texts(docs)
    num_files = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(total_bytes(texts) / text_bytes_per_file),
    )
    sorted_df = texts.repartitionByRange(num_files, "doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    manifest = sorted_df.withColumn("text", make_valid_utf8("text")).mapInArrow(
        write_partition, _MANIFEST_SCHEMA
    )
    manifest.write.parquet(f"{folder}/manifest")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``file_number``, ``path``, ``sequences``, ``tokens`` and ``tokens_before`` for each committed file."""
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    bucket = floor(col("file_number") / _FILES_PER_BUCKET)
    offsets_df = with_exclusive_prefix_sum(
        manifest, "tokens_before", col("tokens"), [], bucket, ["file_number"]
    )
    return offsets_df.withColumn(
        "path", concat(lit(f"{qualify_path(spark, folder)}/"), "file_name")
    ).drop("file_name")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read documents from token files as ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with _open_file(entry["path"]) as source:
                yield from _reassemble_documents(
                    pa.ipc.open_stream(source), entry["tokens_before"]
                )

    manifest = read_manifest(spark, folder)
    num_files = max(1, len(manifest.inputFiles()))
    partitioned_df = manifest.repartitionById(num_files, col("file_number").cast("int"))
    return partitioned_df.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


class TokenFile:
    """Random-access reader for the sequences in one file. Local files are memory-mapped for zero-copy reads."""

    def __init__(self, path: str):
        with _open_file(path) as source:
            self._batches = list(pa.ipc.open_stream(source))
        self._rows = range(sum(map(len, self._batches)))

    def __len__(self) -> int:
        return len(self._rows)

    def __getitem__(self, index: int) -> tuple[pa.Array, pa.BooleanArray]:
        """Return a sequence's token ids and its attention mask, which is false for padding."""
        batch_index, row_offset = divmod(self._rows[index], len(self._batches[0]))
        batch = self._batches[batch_index]
        return (
            batch["input_ids"][row_offset].values,
            batch["attention_mask"][row_offset].values,
        )


def _resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    if uri.startswith(("file:", "/")):
        return fs.LocalFileSystem(), re.sub("^file:/*", "/", uri)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _open_file(uri: str) -> pa.NativeFile:
    file_system, path = _resolve_uri(uri)
    return (
        pa.memory_map(path)
        if isinstance(file_system, fs.LocalFileSystem)
        else file_system.open_input_stream(path)
    )


def _write_file(
    folder: str, file_name: str, schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> tuple[int, int]:
    """Write one Arrow IPC stream file and return its sequence and token counts."""
    file_system, path = _resolve_uri(folder)
    file_system.create_dir(path)
    num_sequences = num_tokens = 0
    with file_system.open_output_stream(
        f"{path}/{file_name}"
    ) as sink, pa.ipc.new_stream(sink, schema) as writer:
        for batch in batches:
            writer.write_batch(batch)
            num_sequences += len(batch)
            num_tokens += batch["attention_mask"].values.true_count
    return num_sequences, num_tokens


def _iter_fixed_size_batches(
    encoded_batches: Iterable[tuple[pa.RecordBatch, np.ndarray, np.ndarray]],
    sequence_length: int,
) -> Iterator[pa.RecordBatch]:
    batch_tokens = max(1, _TOKENS_PER_BATCH // sequence_length) * sequence_length
    ids = np.zeros(0, np.uint16)
    doc_ids = np.zeros(0, np.int64)
    doc_ends = np.zeros(0, np.int64)
    for batch, new_ids, token_counts in encoded_batches:
        doc_ids = np.concatenate([doc_ids, batch["doc_id"].to_numpy()])
        doc_ends = np.concatenate([doc_ends, len(ids) + np.cumsum(token_counts)])
        ids = np.concatenate([ids, new_ids])
        while len(ids) >= batch_tokens:
            num_complete = np.searchsorted(doc_ends, batch_tokens, "right")
            yield _build_record_batch(
                ids[:batch_tokens],
                doc_ids[:num_complete],
                doc_ends[:num_complete],
                sequence_length,
            )
            ids = ids[batch_tokens:]
            doc_ids = doc_ids[num_complete:]
            doc_ends = doc_ends[num_complete:] - batch_tokens
    if len(ids):
        yield _build_record_batch(ids, doc_ids, doc_ends, sequence_length)


def _build_record_batch(
    ids: np.ndarray, doc_ids: np.ndarray, doc_ends: np.ndarray, sequence_length: int
) -> pa.RecordBatch:
    padding = (0, -len(ids) % sequence_length)
    last_token_rows, last_token_offsets = np.divmod(doc_ends - 1, sequence_length)
    ends_per_row = np.bincount(
        last_token_rows, minlength=math.ceil(len(ids) / sequence_length)
    )
    mask = np.pad(np.ones(len(ids), bool), padding)
    return pa.record_batch(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(
                np.pad(ids, padding), sequence_length
            ),
            "attention_mask": pa.FixedSizeListArray.from_arrays(mask, sequence_length),
            "doc_ids": to_list_array(doc_ids, ends_per_row),
            "doc_ends": to_list_array(
                (last_token_offsets + 1).astype(np.int32), ends_per_row
            ),
        }
    )


def _reassemble_documents(
    batches: Iterable[pa.RecordBatch], start: int
) -> Iterator[pa.RecordBatch]:
    pending_ids = np.zeros(0, WIDE_ID_DTYPE)
    for batch in batches:
        row_starts = (
            pc.list_parent_indices(batch["doc_ends"]).to_numpy()
            * batch["input_ids"].type.list_size
        )
        doc_ends = (
            len(pending_ids) + row_starts + batch["doc_ends"].flatten().to_numpy()
        )
        ids = (
            batch["input_ids"]
            .flatten()
            .filter(batch["attention_mask"].flatten())
            .to_numpy()
        )
        ids = np.concatenate([pending_ids, ids], dtype=WIDE_ID_DTYPE)
        token_counts = np.diff(doc_ends, prepend=0)
        columns = [
            batch["doc_ids"].flatten(),
            start + doc_ends - token_counts,
            token_counts,
            to_binary_array(ids, token_counts),
        ]
        yield pa.record_batch(columns, names=["doc_id", "start", "n_tokens", "ids"])
        start = start + token_counts.sum()
        pending_ids = ids[token_counts.sum() :]

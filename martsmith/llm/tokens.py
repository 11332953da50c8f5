"""Encode text as token ids using a tokenizer file from the ``tokenizers`` library.

Token ids are stored in binary columns as little-endian unsigned 32-bit integers, which Spark can slice,
concatenate and checksum without iterating over the ids. ``unpack_token_ids`` converts such a column to an array.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from itertools import chain, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from martsmith.llm.arrays import (
    to_binary_array,
    flatten_text_bytes,
    to_list_array,
    split_batches_by_text_size,
)
from martsmith.llm.corpus import WHITESPACE

WIDE_ID_DTYPE = np.dtype("<u4")

_TEXT_BYTES_PER_BATCH = 4 << 20
_ENCODE_BATCH_BYTES = 1 << 17
_ENCODE_BATCH_ROWS = 512
_WORDS_PER_LINE = 128
_REMEMBERED_WORD_BYTES = 12 << 20


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class DocumentEncoder:
    """Encodes full texts without special tokens and appends ``end_id``. Created once on the driver and used in tasks."""

    def __init__(self, spark: SparkSession, path: str, end_id: int):
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.end_id = end_id
        self.id_type = (
            np.dtype("<u2")
            if max(end_id, *tokenizer.get_vocab().values()) < 1 << 16
            else WIDE_ID_DTYPE
        )
        self._worker_state = spark.sparkContext.broadcast(
            {"definition": tokenizer.to_str()}
        )

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Tokenize ``text``, yielding each batch slice, its flattened ids as ``id_type`` and its per-row token counts."""
        # Python workers reuse broadcast values across tasks, which also preserves the encoder's word cache.
        state = self._worker_state.value
        if "encoder" not in state:
            state["encoder"] = TextEncoder(
                Tokenizer.from_str(state["definition"]), self.id_type
            )
        for batch in split_batches_by_text_size(batches, _TEXT_BYTES_PER_BATCH):
            ids, token_counts = state["encoder"].encode(batch["text"])
            yield batch, np.insert(
                ids, np.cumsum(token_counts), self.end_id
            ), token_counts + 1

    def widened(self, ids: Column) -> Column:
        """Upcast a binary column of ``id_type`` token ids to 32-bit ids."""
        source_dtype = self.id_type

        def widen(packed: pa.Array) -> pa.Array:
            data, offsets = flatten_text_bytes(packed)
            return to_binary_array(
                data.view(source_dtype).astype(WIDE_ID_DTYPE),
                np.diff(offsets) // source_dtype.itemsize,
            )

        return arrow_udf(widen, "binary")(ids)


def unpack_token_ids(ids: Column | str) -> Column:
    """Convert a binary column of 32-bit token ids to an integer array column."""

    def unpack(packed: pa.Array) -> pa.Array:
        data, offsets = flatten_text_bytes(packed)
        return to_list_array(
            data.view("<i4"), np.diff(offsets) // WIDE_ID_DTYPE.itemsize
        )

    return arrow_udf(unpack, "array<int>")(ids)


class TextEncoder:
    """Encodes each distinct word once if the tokenizer ignores whitespace; otherwise encodes each text in full."""

    def __init__(self, tokenizer: Tokenizer, id_type: np.dtype):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer, self.id_type = tokenizer, id_type
        self.by_word = _ignores_whitespace(tokenizer)
        self.words = pa.array([], pa.string())
        self.ids = pa.array([], pa.binary())
        vocabulary = tokenizer.get_vocab()
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        self.ends_a_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_a_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if self.by_word:
            words = pc.ascii_split_whitespace(texts)
            dict_encoded = words.flatten().dictionary_encode()
            data, offsets = flatten_text_bytes(
                self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
            )
            offsets = offsets[words.offsets.to_numpy()]
        else:
            data, offsets = flatten_text_bytes(self._encode_each(texts))
        return data.view(self.id_type), np.diff(offsets) // self.id_type.itemsize

    def _look_up(self, distinct_words: pa.Array) -> pa.Array:
        """Return each word's token ids, encoding cache misses. The cache never evicts, since frequent words appear early."""
        matches = pc.index_in(self.words, distinct_words)
        hits = matches.drop_null().to_numpy()
        misses = np.delete(np.arange(len(distinct_words)), hits)
        is_batchable = (
            pc.utf8_is_alpha(distinct_words.take(misses)).to_numpy(zero_copy_only=False)
            & self.ends_a_word.any()
        )
        batchable_words = distinct_words.take(misses[is_batchable])
        other_words = distinct_words.take(misses[~is_batchable])
        new_words = pa.concat_arrays([batchable_words, other_words])
        new_ids = pa.concat_arrays(
            [self._encode_together(batchable_words), self._encode_each(other_words)]
        )
        inverse_order = np.empty(len(distinct_words), np.int32)
        inverse_order[
            np.concatenate([hits, misses[is_batchable], misses[~is_batchable]])
        ] = np.arange(len(distinct_words))
        ids = pa.concat_arrays([self.ids.filter(matches.is_valid()), new_ids]).take(
            inverse_order
        )
        if self.words.nbytes + new_words.nbytes <= _REMEMBERED_WORD_BYTES:
            self.words, self.ids = pa.concat_arrays(
                [self.words, new_words]
            ), pa.concat_arrays([self.ids, new_ids])
        return ids

    def _encode_together(self, words: pa.Array) -> pa.Array:
        """Encode alphabetic words joined into lines, which is twice as fast, then split on end-of-word tokens.

        Falls back to encoding words individually unless there is one end-of-word token per word.
        """
        line_lengths = np.diff(
            np.arange(0, len(words), _WORDS_PER_LINE), append=len(words)
        )
        ids = flatten_text_bytes(
            self._encode_each(pc.binary_join(to_list_array(words, line_lengths), " "))
        )[0].view(self.id_type)
        word_ends = np.flatnonzero(self.ends_a_word[ids]) + 1
        return (
            to_binary_array(ids, np.diff(word_ends, prepend=0))
            if len(word_ends) == len(words)
            else self._encode_each(words)
        )

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        chunks = [self.ids[:0]]
        for batch in split_batches_by_text_size(
            [pa.record_batch({"text": texts})], _ENCODE_BATCH_BYTES, _ENCODE_BATCH_ROWS
        ):
            strings = batch["text"].to_numpy(zero_copy_only=False).tolist()
            encodings = self.tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            id_lists = [encoding.ids for encoding in encodings]
            chunks.append(
                to_binary_array(
                    np.fromiter(chain.from_iterable(id_lists), self.id_type),
                    list(map(len, id_lists)),
                )
            )
        return pa.concat_arrays(chunks)


def _ignores_whitespace(tokenizer: Tokenizer) -> bool:
    """Check on sample words whether every whitespace character acts as a separator without affecting the token ids."""
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    if tokenizer.pre_tokenizer is None or set("".join(added_tokens)) & set(WHITESPACE):
        return False

    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    words = ["", "of", "The", "12", "'s", "?!", "\u0301Σ"]
    return all(
        encode(left + sep + right) == encode(left) + encode(right)
        for left, sep, right in product(words, WHITESPACE, words)
    )

"""Language identification with hyperdimensional computing (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a random bipolar vector, and all non-letters share one vector. A trigram is encoded by rotating
its three vectors by position and binding (multiplying) them. A text or language profile is the bundle (sum) of its
trigram vectors. The predicted language is the one whose prototype has the highest cosine similarity to the text.

Trigrams are weighted by the square root of their count, so that repeated letters or duplicate documents cannot
dominate a profile. Weights are rounded to integers, which makes the sums independent of the partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    posexplode,
)

from martsmith.llm.arrays import (
    flatten_text_bytes,
    to_list_array,
    lengths_to_offsets,
    hash_int64,
    split_batches_by_text_size,
)
from martsmith.llm.corpus import text_or_empty
from martsmith.operators.skew import ensure_parallelism

UNDETERMINED = "und"

_TRAINING_BATCH_BYTES = 2 << 20
_SCORING_BATCH_BYTES = 1 << 18
_PROFILES_PER_BATCH = 256
_TRIGRAMS_PER_BATCH = 4096
_LETTER_BITS = 21


@dataclass(frozen=True)
class LanguageModel:
    """One L2-normalized prototype per entry in ``languages``. The model size is independent of the corpus size."""

    languages: list[str]
    prototypes: np.ndarray

    def predict(self, text: Column | str) -> Column:
        """Return a struct of the predicted language, ``lang_pred``, and its cosine similarity ``score`` in [0, 1].

        Ties resolve to the first language. Null texts and texts without letters get ``und`` with score 0,
        as do all texts if the model has no languages.
        """
        labels = pa.array([*self.languages, UNDETERMINED])
        prototypes = self.prototypes

        def predict_batch(texts: pa.Array) -> pa.Array:
            batches = split_batches_by_text_size(
                [pa.record_batch({"text": texts})],
                _SCORING_BATCH_BYTES,
                _PROFILES_PER_BATCH,
            )
            scores = np.concatenate(
                [
                    _compute_cosine_similarities(batch["text"], prototypes)
                    for batch in batches
                ]
            )
            # Append a fallback column for ``und``. At -2, it is only selected when there is no valid similarity.
            scores = np.column_stack([scores, np.full(len(texts), -2)])
            predictions = [
                labels.take(scores.argmax(axis=1)),
                scores.max(axis=1).clip(0, 1).round(12),
            ]
            return pa.StructArray.from_arrays(predictions, ["lang_pred", "score"])

        return arrow_udf(predict_batch, "lang_pred string, score double")(
            make_valid_utf8(coalesce(text, lit("")))
        )


def fit_language_model(
    labelled_docs: DataFrame, dimensions: int = 2048
) -> LanguageModel:
    """Fit a model on the full ``text`` of every row with a non-null ``lang``. Rows are not deduplicated.

    Trigram counts and vector sums are computed in Spark. Only the prototypes are collected to the driver.
    """
    if dimensions % 64 or dimensions < 192:
        raise ValueError("The dimensions must be a multiple of 64, and at least 192")

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_text_size(batches, _TRAINING_BATCH_BYTES):
            for language, rows in _group_by_language(batch):
                trigrams, counts = pc.value_counts(
                    _extract_trigrams(rows["text"])[0]
                ).flatten()
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(counts)),
                        "trigram": trigrams,
                        "count": counts,
                    }
                )

    def sum_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _TRIGRAMS_PER_BATCH):
                for language, rows in _group_by_language(
                    batch.slice(start, _TRIGRAMS_PER_BATCH)
                ):
                    counts = rows["count"].to_numpy().astype(float)[None]
                    [vector] = _sum_trigram_vectors(
                        counts, rows["trigram"].to_numpy(), dimensions
                    )
                    yield pa.record_batch(
                        {
                            "lang": [language],
                            "vector": to_list_array(vector, [dimensions]),
                        }
                    )

    texts = labelled_docs.filter(col("lang").isNotNull()).select(
        "lang", text_or_empty().alias("text")
    )
    vector_sums = (
        ensure_parallelism(texts)
        .withColumn("text", make_valid_utf8("text"))
        .mapInArrow(count_trigrams, "lang string, trigram long, count long")
        .groupBy("lang", "trigram")
        .agg(F.sum("count").alias("count"))
        .mapInArrow(sum_vectors, "lang string, vector array<double>")
        .select("lang", posexplode("vector").alias("dimension", "value"))
        .groupBy("lang", "dimension")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by([("lang", "ascending"), ("dimension", "ascending")])
    )
    vectors = vector_sums["value"].to_numpy().reshape(-1, dimensions)
    return LanguageModel(
        vector_sums["lang"].unique().to_pylist(),
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True),
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.05
) -> DataFrame:
    """Return the rows, unchanged, whose language is identified with a score of at least ``min_score``.

    Unrelated profiles have a cosine similarity of about ``1 / sqrt(dimensions)``. The default threshold is just
    above that, so it rejects text in unknown scripts but keeps even short texts in known languages.
    """
    prediction = model.predict("text")
    return docs.filter(
        (prediction["lang_pred"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


def _group_by_language(
    batch: pa.RecordBatch,
) -> Iterator[tuple[pa.Scalar, pa.RecordBatch]]:
    for language in batch["lang"].unique():
        yield language, batch.filter(pc.equal(batch["lang"], language))


def _extract_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased trigram centred on each letter, packed into an integer, and the trigram count per text."""
    padded = pc.binary_join_element_wise(" ", pc.utf8_lower(texts), " ", "")
    code_points = np.frombuffer(
        str(flatten_text_bytes(padded)[0], "utf-8").encode("utf-32-le"), "<u4"
    )
    is_letter = np.char.isalpha(code_points.view("<U1"))
    letters = (code_points * is_letter).astype(np.int64)
    letter_indices = np.flatnonzero(is_letter)
    trigrams = (letters[:-2] << _LETTER_BITS | letters[1:-1]) << _LETTER_BITS | letters[
        2:
    ]
    return trigrams[letter_indices - 1], np.diff(
        np.searchsorted(
            letter_indices, lengths_to_offsets(pc.utf8_length(padded).to_numpy())
        )
    )


def _sum_trigram_vectors(
    counts: np.ndarray, trigrams: np.ndarray, dimensions: int
) -> np.ndarray:
    """Return the weighted sum of trigram vectors for each row of ``counts``, which has one column per trigram."""
    # Signs are bit-packed into 64-bit words, so binding is XOR and rotation shifts whole words.
    word_indices = np.arange(dimensions // 64)
    packed_vectors = np.zeros((len(trigrams), len(word_indices)), np.uint64)
    for position in range(3):
        letters = trigrams >> position * _LETTER_BITS & (1 << _LETTER_BITS) - 1
        packed_vectors ^= hash_int64(
            letters[:, None] * len(word_indices) + np.roll(word_indices, position)
        )
    is_negative = np.unpackbits(packed_vectors.view(np.uint8), axis=1).astype(
        counts.dtype
    )
    weights = np.rint(2 * np.sqrt(counts))
    return weights.sum(axis=1, keepdims=True) - 2 * (weights @ is_negative)


def _compute_cosine_similarities(texts: pa.Array, prototypes: np.ndarray) -> np.ndarray:
    """Return the cosine similarity of each text profile to each prototype, or ``-inf`` for texts without letters."""
    trigrams, trigrams_per_text = _extract_trigrams(texts)
    encoded = pa.array(trigrams).dictionary_encode()
    unique_trigrams = encoded.dictionary.to_numpy()
    flat_indices = encoded.indices.to_numpy().astype(np.int64) * len(texts) + np.repeat(
        np.arange(len(texts)), trigrams_per_text
    )

    profiles = np.zeros((len(texts), prototypes.shape[1]))
    for start in range(0, len(unique_trigrams), _TRIGRAMS_PER_BATCH):
        trigram_batch = unique_trigrams[start : start + _TRIGRAMS_PER_BATCH]
        num_bins = len(trigram_batch) * len(texts)
        counts = np.bincount(
            flat_indices[flat_indices < num_bins], minlength=num_bins
        ).reshape(len(trigram_batch), -1)
        profiles += _sum_trigram_vectors(
            counts.T.astype(np.float32), trigram_batch, prototypes.shape[1]
        )
        flat_indices = flat_indices[flat_indices >= num_bins] - num_bins
    norms = np.maximum(np.linalg.norm(profiles, axis=1, keepdims=True), 1)
    return np.where(
        trigrams_per_text[:, None] > 0, profiles @ prototypes.T / norms, -np.inf
    )

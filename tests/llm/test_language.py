"""Tests for language identification, using synthetic languages and held-out accuracy."""

import zlib

import numpy as np
import pytest

from martsmith.llm.language import fit_language_model, filter_by_language_score
from martsmith.llm.queries import document_languages
from tests.faults import with_failing_tasks
from tests.llm.corpora import create_documents_df, generate_text, read_sample_rows
from tests.rows import values

# The first two languages share an alphabet and differ only in letter order.
WORDS_BY_LANGUAGE = {
    "forth": "abc bcd abcd cde",
    "back": "cba dcb dcba edc",
    "greek": "αβγ βγδ ωψ",
}
LABELLED_ROWS = [
    (n, f"{words} " * (n + 1), lang)
    for lang, words in WORDS_BY_LANGUAGE.items()
    for n in range(3)
]
LABELLED_ROWS += [
    (None, None, "forth"),
    (7, "123", "no letters"),
    (8, "xyz " * 50, None),
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(create_documents_df(spark, LABELLED_ROWS))


def predict_languages(spark, model, texts):
    predictions = create_documents_df(spark, enumerate(texts)).select(
        "doc_id", model.predict("text").alias("guess")
    )
    return [row[1:] for row in values(predictions.select("doc_id", "guess.*"))]


def test_prediction_uses_letter_order_ignores_case_and_handles_long_texts(spark, model):
    many_trigrams = "".join(chr(0x4E00 + number % 9973) for number in range(20_000))
    texts = [
        "ABC, bcd!",
        "cba-dcb",
        "ΑΒΓ",
        "abc " * 3 + "cba dcb " * 100_000,
        many_trigrams + " ωψ" * 100_000,
    ]
    assert model.languages == ["back", "forth", "greek"]
    assert [lang for lang, _ in predict_languages(spark, model, texts)] == [
        "forth",
        "back",
        "greek",
        "back",
        "greek",
    ]


def test_text_without_letters_is_undetermined_and_training_text_scores_one(
    spark, model
):
    predictions = predict_languages(
        spark, model, [None, "", " \n", "12 ?! 🍕 \0", WORDS_BY_LANGUAGE["back"]]
    )
    assert predictions == [*[("und", 0)] * 4, ("back", pytest.approx(1, abs=0.01))]


def test_model_is_deterministic_across_partitioning_and_task_retries(spark, model):
    refitted_model = fit_language_model(
        with_failing_tasks(
            create_documents_df(spark, LABELLED_ROWS[::-1]).repartition(5)
        )
    )
    assert np.array_equal(refitted_model.prototypes, model.prototypes)


def test_ties_are_broken_alphabetically(spark):
    tied_model = fit_language_model(
        create_documents_df(spark, [(1, "same words", "b"), (2, "same words", "a")])
    )
    assert predict_languages(spark, tied_model, ["same words"]) == [
        ("a", pytest.approx(1))
    ]


def test_handles_empty_prediction_and_training_input(spark, model):
    assert predict_languages(spark, model, []) == []
    assert predict_languages(
        spark, fit_language_model(create_documents_df(spark, [])), ["abc"]
    ) == [("und", 0)]


def test_filter_keeps_known_languages_and_preserves_columns(spark, model):
    expected_rows = [(1, "abc", "wrong label"), (1, "abc", "wrong label"), (None, "ωψ")]
    docs = create_documents_df(
        spark,
        [*expected_rows, (2, None), (3, "404"), (4, generate_text(0, 300, "бвгджз"))],
    )
    assert values(filter_by_language_score(docs, model)) == values(
        create_documents_df(spark, expected_rows)
    )


def test_held_out_accuracy_on_sample_data_meets_threshold(spark, samples):
    labels = dict(read_sample_rows(samples / "sf0.01", "documents", "doc_id", "lang"))
    rows = values(document_languages(spark, str(samples / "sf0.01")))
    assert [row[:2] for row in rows] == [
        (n, zlib.crc32(str(n).encode()) % 4 == 2) for n in sorted(labels)
    ]
    assert all(0 <= score <= 1 for *_, score in rows)
    assert (
        np.mean(
            [lang == labels[doc_id] for doc_id, held_out, lang, _ in rows if held_out]
        )
        >= 0.97
    )

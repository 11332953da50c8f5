"""Tests for text normalization and fuzzy matching keys."""

from itertools import product
from martsmith.functions.text import folded, one_edit_patterns
from tests.rows import evaluate_expression


def test_folding_lowercases_and_strips_precomposed_and_combining_accents(spark):
    texts = ["CAFÉ", "cafe\N{COMBINING ACUTE ACCENT}", "Nübábrè", "名前"]
    assert evaluate_expression(spark, folded, "text string", zip(texts)) == [
        "cafe",
        "cafe",
        "nubabre",
        "名前",
    ]


def generate_single_edit_variants(text: str, alphabet: str) -> set[str]:
    splits = [(text[:index], text[index:]) for index in range(len(text) + 1)]
    variants = {
        head + letter + tail[skip:]
        for head, tail in splits
        for letter in ("", *alphabet)
        for skip in (0, 1)
    }
    return variants | {head + tail[1::-1] + tail[2:] for head, tail in splits}


def test_texts_share_pattern_iff_within_one_edit(spark):
    texts = [
        "".join(letters)
        for length in range(5)
        for letters in product("abc", repeat=length)
    ]
    patterns = dict(
        zip(
            texts,
            map(
                set,
                evaluate_expression(
                    spark, one_edit_patterns, "text string", zip(texts)
                ),
            ),
        )
    )
    for text in texts:
        matches = {
            candidate for candidate in texts if patterns[text] & patterns[candidate]
        }
        assert matches == generate_single_edit_variants(text, "abc") & set(texts)

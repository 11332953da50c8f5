"""Text normalization and fuzzy matching expressions."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    flatten,
    greatest,
    least,
    left,
    length,
    lit,
    lower,
    regexp_replace,
    sequence,
    substr,
    substring,
    transform,
    translate,
)

# Maps accented lowercase letters in the Unicode Latin blocks to their ASCII base letters.
_UNACCENTED_LETTERS = {
    letter: plain
    for letter in map(chr, range(0xC0, 0x250))
    if letter.islower() and (plain := unicodedata.normalize("NFD", letter)[0]).isascii()
}


def folded(text: Column | str) -> Column:
    """Lowercase ``text`` and strip accents, handling both precomposed letters and combining marks."""
    without_marks = regexp_replace(lower(text), r"\p{InCombiningDiacriticalMarks}", "")
    return translate(
        without_marks,
        "".join(_UNACCENTED_LETTERS),
        "".join(_UNACCENTED_LETTERS.values()),
    )


def one_edit_patterns(text: Column) -> Column:
    """Generate patterns such that two strings share one if and only if their edit distance is at most 1.

    An edit is a substitution, deletion, insertion or transposition of adjacent characters.
    Grouping by pattern finds typos without pairwise comparison. The input must not contain ``?`` or ``~``.
    """

    def build_patterns_at(pos: Column) -> Column:
        prefix = left(text, pos - 1)
        char = substring(text, pos, 1)
        next_char = substring(text, pos + 1, 1)
        return array(
            concat(prefix, lit("?"), substr(text, pos)),
            concat(prefix, lit("?"), substr(text, pos + 1)),
            concat(
                prefix,
                lit("~"),
                least(char, next_char),
                greatest(char, next_char),
                substr(text, pos + 2),
            ),
        )

    return flatten(transform(sequence(lit(1), length(text) + 1), build_patterns_at))

"""Tokenization and basic text cleaning."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

LETTERS = r"\p{L}+"
LETTERS_OR_DIGITS = r"[\p{L}\p{N}]+"
NON_SPACE = r"\P{IsWhite_Space}+"

# Arabic yeh and kaf, their Persian forms, and the diacritics from fathatan to sukun.
ARABIC_LETTERS = "\N{ARABIC LETTER YEH}\N{ARABIC LETTER KAF}"
PERSIAN_LETTERS = "\N{ARABIC LETTER FARSI YEH}\N{ARABIC LETTER KEHEH}"
DIACRITICS = "".join(map(chr, range(0x064B, 0x0653)))


def tokens(text: Column, pattern: str = NON_SPACE) -> Column:
    """Extract all matches of ``pattern`` in order; return null for null text."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def or_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def null_if_in(text: Column, placeholders: Sequence[str]) -> Column:
    """Replace missing-value placeholders with null."""
    return F.when(~text.isin(*placeholders), text)


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.regexp_replace(text, r"(?U)\A\s++|(?<!\s)\s++\z", "")


def comma_items(text: Column) -> Column:
    """Split a comma-separated string into distinct, trimmed, non-empty items."""
    return F.array_remove(
        F.array_distinct(F.split(F.trim(or_empty(text)), " *, *")), ""
    )


def comma_count(text: Column) -> Column:
    """Count comma-separated items, including empty and duplicate ones; return 0 for null."""
    return F.coalesce(F.array_size(F.split(text, ",")), F.lit(0))


def normalize_persian(text: Column) -> Column:
    """Convert Arabic yeh and kaf to their Persian forms and remove diacritics."""
    return F.translate(text, ARABIC_LETTERS + DIACRITICS, PERSIAN_LETTERS)


def remove_words(words: Column, stop_words: Sequence[str]) -> Column:
    return (
        F.filter(words, lambda word: ~word.isin(*stop_words)) if stop_words else words
    )


def ngrams(words: Column, n: int) -> Column:
    """Return space-joined word n-grams. Pass a named column, since ``words`` is evaluated many times."""
    if n == 1:
        return words
    first_words = F.slice(words, 1, F.greatest(F.array_size(words) - (n - 1), F.lit(0)))
    return F.transform(
        first_words,
        lambda word, pos: F.concat_ws(
            " ", word, *[words[pos + i] for i in range(1, n)]
        ),
    )

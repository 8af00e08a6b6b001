"""Text normalisation and n-gram frequencies for informal Persian."""

from collections.abc import Callable, Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.text import (
    LETTERS_OR_DIGITS,
    normalize_persian,
    ngrams,
    tokens,
    remove_words,
)
from tallyforge.operators.ordering import top_k
from tallyforge.operators.reshape import union_with_source_tag
from tallyforge.workspace import spread

# Maps chat slang to its standard form.
SLANG = {
    "خخخ": "خنده",
    "ههه": "خنده",
    "ههههه": "خنده",
    "عه": "تعجب",
    "عههه": "تعجب",
    "مرسی": "ممنون",
    "دمت": "تشکر",
    "باحال": "جالب",
    "اوکی": "باشه",
}
# The most common function words: and, in, to, from, that, and the object marker.
STOP_WORDS = ("و", "در", "به", "از", "که", "را")
SENTENCE_TERMINATORS = ".!\N{ARABIC QUESTION MARK}"


def singular(word: Column) -> Column:
    """Strip a plural suffix that is attached by a zero-width non-joiner."""
    return F.regexp_replace(word, "(?s)(?<=.)\N{ZERO WIDTH NON-JOINER}ها\\z", "")


def _replace_words(text: Column, replacements: Mapping[str, str]) -> Column:
    lookup = F.create_map(*map(F.lit, chain.from_iterable(replacements.items()))).cast(
        "map<string, string>"
    )
    segments = tokens(text, rf"{LETTERS_OR_DIGITS}|[^\p{{L}}\p{{N}}]+")
    return F.array_join(
        F.transform(segments, lambda segment: F.coalesce(lookup[segment], segment)), ""
    )


def normalized_words(
    text: Column,
    slang: Mapping[str, str] = SLANG,
    stop_words: Sequence[str] = STOP_WORDS,
    lemmatizer: Callable[[Column], Column] = singular,
) -> Column:
    """Return a text's lemmas after normalising character variants, elongation and slang and removing stop words.

    Slang is replaced both before and after collapsing repeated characters, because some slang terms consist of
    repeated characters while others only match once collapsed.
    """
    normalized = _replace_words(normalize_persian(text), slang)
    normalized = _replace_words(
        F.regexp_replace(normalized, r"(?s)(.)\1{2,}+", "$1"), slang
    )
    words = remove_words(
        tokens(F.translate(normalized, SENTENCE_TERMINATORS, "")), stop_words
    )
    return F.transform(words, lemmatizer)


def normalize_questions(questions: DataFrame) -> DataFrame:
    """Return each question's :func:`normalized_words` joined into a string, along with the token count."""
    tokenized = spread(questions.select("qid", "qbody")).select(
        "qid", normalized_words(F.col("qbody")).alias("words")
    )
    return tokenized.select(
        "qid",
        F.array_join("words", " ").alias("clean_text"),
        F.array_size("words").alias("token_count"),
    )


def top_ngrams(
    questions: DataFrame,
    k: int = 20,
    max_n: int = 3,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return the ``k`` most frequent n-grams of each size, separately for questions and answers.

    Unigrams are ranked both with and without stop word removal (``filtered``); longer n-grams are always filtered.
    """
    bodies = {"question": F.col("qbody"), "answer": F.explode("comments.cbody")}
    texts = union_with_source_tag(
        {
            source: questions.select(body.alias("text"))
            for source, body in bodies.items()
        },
        "source",
    )
    tokenized = spread(texts).select(
        "source",
        tokens(normalize_persian(F.col("text")), LETTERS_OR_DIGITS).alias("words"),
    )
    tokenized = tokenized.withColumn(
        "content", remove_words(F.col("words"), stop_words)
    )

    def build_ngram_struct(filtered: bool, n: int) -> Column:
        ngram_array = ngrams(F.col("content" if filtered else "words"), n)
        return F.struct(
            F.lit(filtered).alias("filtered"),
            F.lit(n).alias("n"),
            ngram_array.alias("grams"),
        )

    ngram_structs = F.array(
        build_ngram_struct(False, 1),
        *[build_ngram_struct(True, n) for n in range(1, max_n + 1)],
    )
    group_keys = ["source", "filtered", "n"]
    exploded = tokenized.select("source", F.inline(ngram_structs)).select(
        *group_keys, F.explode("grams").alias("ngram")
    )
    counts = exploded.groupBy(*group_keys, "ngram").agg(
        F.count("*").alias("occurrences")
    )
    return top_k(counts, [F.desc("occurrences"), "ngram"], k, by=group_keys).select(
        *group_keys, "rank", "ngram", "occurrences"
    )

"""Baseline text models with no trained weights, used by default when no pretrained model is supplied."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import regex

from tallyforge.functions.text import (
    ARABIC_LETTERS,
    DIACRITICS,
    LETTERS,
    LETTERS_OR_DIGITS,
    PERSIAN_LETTERS,
)

PERSIAN_TRANSLATION_TABLE = str.maketrans(ARABIC_LETTERS, PERSIAN_LETTERS, DIACRITICS)


@dataclass(frozen=True)
class HashingTextEncoder:
    """Encode texts as L2-normalized bag-of-words vectors using feature hashing.

    Each token adds +1 or -1 to four buckets, so a single hash collision does not make two tokens identical.
    """

    dimensions: int

    def __call__(self, texts: Sequence[str]) -> np.ndarray:
        pattern = regex.compile(LETTERS_OR_DIGITS)
        # Hash the raw text if it has no tokens, since a zero vector would be fairly close to every query.
        token_lists = [
            pattern.findall(text.lower().translate(PERSIAN_TRANSLATION_TABLE)) or [text]
            for text in texts
        ]
        hashes = pd.util.hash_array(
            np.array(list(chain.from_iterable(token_lists)), object)
        )
        hash_parts = hashes.view(np.uint16).reshape(-1, 4)
        buckets = (hash_parts >> 1) % self.dimensions
        signs = 1.0 - 2.0 * (hash_parts & 1)
        rows = np.repeat(np.arange(len(texts)), [len(tokens) for tokens in token_lists])
        vectors = np.zeros((len(texts), self.dimensions))
        np.add.at(vectors, (rows[:, None], buckets), signs)
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1.0)


def word_overlap(
    contexts: Sequence[str | None],
    _stems: Sequence[str | None],
    endings: Sequence[list],
) -> np.ndarray:
    """Return one logit per ending: the number of distinct words it shares with the context."""
    pattern = regex.compile(LETTERS)

    def tokenize(text: str | None) -> set[str]:
        return set(pattern.findall((text or "").lower()))

    questions = zip(map(tokenize, contexts), endings)
    return np.array(
        [
            [len(context & tokenize(ending)) for ending in choices]
            for context, choices in questions
        ],
        float,
    )


def overlap_features(
    contexts: Sequence[str], stems: Sequence[str], endings: Sequence[str]
) -> np.ndarray:
    """Return each ending's word overlap with its context and stem (log counts and ratios) and its log word count."""
    pattern = regex.compile(LETTERS)
    candidates = (
        [set(pattern.findall(text.lower())) for text in texts]
        for texts in zip(contexts, stems, endings)
    )
    counts = np.array(
        [
            [len(ending & context), len(ending & stem), len(ending)]
            for context, stem, ending in candidates
        ]
    )
    return np.hstack([np.log1p(counts), counts[:, :2] / np.maximum(counts[:, 2:], 1)])

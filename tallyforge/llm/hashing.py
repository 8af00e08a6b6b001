"""Vectorized word splitting and 64-bit hashing of words and n-grams for batches of text."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def hash_columns(columns: np.ndarray) -> np.ndarray:
    """Combine equal-length integer columns, in order, into one hash per row."""
    hashes = np.zeros(columns.shape[1], np.uint64)
    for column in columns:
        hashes = mix64(hashes + column.astype(np.uint64))
    return hashes


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


@dataclass(frozen=True)
class TokenizedTexts:
    """Flattened, dictionary-encoded words: ``codes`` index into ``distinct``, and text i has ``lengths[i]`` words."""

    distinct: pa.Array
    codes: np.ndarray
    lengths: np.ndarray

    def hashes(self) -> np.ndarray:
        return hash_strings(self.distinct)[self.codes]


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into words on ASCII whitespace (space and 0x09 to 0x0D)."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(is_word).dictionary_encode()
    lengths = np.bincount(
        pc.list_parent_indices(token_lists).to_numpy()[is_word], minlength=len(texts)
    )
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), lengths)

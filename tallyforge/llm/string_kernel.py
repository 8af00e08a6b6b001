"""The gap-weighted subsequence kernel (Lodhi et al., 2002) between many words and a fixed set of landmarks."""

from collections.abc import Iterator, Sequence
from itertools import product

import numpy as np

from tallyforge.llm.batches import lengths_to_parent_indices, ranges, run_starts
from tallyforge.llm.hashing import mix64

DECAY = 0.8
MAX_SKIPPED_CHARS = 3
WORD_INDEX_BITS = 8
WORD_BATCH_SIZE = 2**WORD_INDEX_BITS


def _subsequence_features(
    words: Sequence[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return L2-normalized sparse features for a batch of words, as word indices, subsequence hashes and weights.

    A feature is a three-character subsequence, with both word boundaries counted as characters. Each occurrence is
    weighted by a factor of ``DECAY`` per skipped character and may skip at most ``MAX_SKIPPED_CHARS``.
    """
    code_points = np.frombuffer(
        "".join(f" {word} " for word in words).encode("utf-32-le"), np.uint32
    ).astype(np.uint64)
    parent_idx = lengths_to_parent_indices(
        np.array([len(word) + 2 for word in words])
    ).astype(np.uint64)
    keys, weights = [], []
    for first_gap, second_gap in product(range(MAX_SKIPPED_CHARS + 1), repeat=2):
        if (skipped := first_gap + second_gap) <= MAX_SKIPPED_CHARS:
            starts = np.flatnonzero(
                parent_idx[: -skipped - 2] == parent_idx[skipped + 2 :]
            )
            triples = (
                code_points[starts] << 42
                | code_points[starts + first_gap + 1] << 21
                | code_points[starts + skipped + 2]
            )
            keys.append(mix64(triples) << WORD_INDEX_BITS | parent_idx[starts])
            weights.append(np.full(len(starts), DECAY**skipped))
    keys = np.concatenate(keys)
    sort_idx = np.argsort(keys)
    starts = run_starts(keys[sort_idx])
    keys = keys[sort_idx[starts]]
    weights = np.add.reduceat(np.concatenate(weights)[sort_idx], starts)
    word_idx = (keys % WORD_BATCH_SIZE).astype(np.intp)
    return (
        word_idx,
        keys >> WORD_INDEX_BITS,
        weights / np.sqrt(np.bincount(word_idx, weights**2))[word_idx],
    )


def _chunks(words: Sequence[str]) -> Iterator[Sequence[str]]:
    return (
        words[start : start + WORD_BATCH_SIZE]
        for start in range(0, len(words), WORD_BATCH_SIZE)
    )


class SubsequenceKernel:
    """Normalized subsequence kernel against one or more ``landmarks``, cubed so only similar spellings score high."""

    def __init__(self, landmarks: Sequence[str]):
        self.size = len(landmarks)
        word_idx, subsequences, weights = zip(
            *map(_subsequence_features, _chunks(landmarks))
        )
        subsequences = np.concatenate(subsequences)
        sort_idx = np.argsort(subsequences)
        self.starts = run_starts(subsequences[sort_idx])
        self.subsequences, self.lengths = subsequences[sort_idx[self.starts]], np.diff(
            self.starts, append=len(sort_idx)
        )
        self.landmarks = np.concatenate(
            [
                idx + batch_idx * WORD_BATCH_SIZE
                for batch_idx, idx in enumerate(word_idx)
            ]
        )[sort_idx]
        self.weights = np.concatenate(weights)[sort_idx]

    def _block(self, words: Sequence[str]) -> np.ndarray:
        word_idx, subsequences, weights = _subsequence_features(words)
        positions = np.minimum(
            np.searchsorted(self.subsequences, subsequences), len(self.subsequences) - 1
        )
        match_counts = self.lengths[positions] * (
            self.subsequences[positions] == subsequences
        )
        match_idx = ranges(self.starts[positions], match_counts)
        flat_idx = (
            np.repeat(word_idx * self.size, match_counts) + self.landmarks[match_idx]
        )
        cosines = np.bincount(
            flat_idx,
            np.repeat(weights, match_counts) * self.weights[match_idx],
            len(words) * self.size,
        )
        return (cosines * cosines * cosines).reshape(len(words), self.size)

    def matrix(self, words: Sequence[str]) -> np.ndarray:
        """Return the kernel matrix, with one row per word and one column per landmark."""
        return np.concatenate(
            [np.zeros((0, self.size)), *map(self._block, _chunks(words))]
        )

    def expansion(self, words: Sequence[str], coefficients: np.ndarray) -> np.ndarray:
        """Compute ``matrix(words) @ coefficients`` in batches to bound memory use."""
        return np.concatenate(
            [[], *(self._block(batch) @ coefficients for batch in _chunks(words))]
        )

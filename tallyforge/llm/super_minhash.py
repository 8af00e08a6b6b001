"""Compute shingle sets, SuperMinHash signatures (Ertl, 2017) and LSH bands for one batch of texts at a time."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyforge.llm.batches import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    ranges,
    run_starts,
)
from tallyforge.llm.hashing import mix64, split_words

NUM_SLOTS = 256
ELEMENT_BATCH_SIZE = 2**16


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each ASCII-lowercased text's shingles of ``shingle_size`` words.

    A text with fewer words produces a single shingle, and a text with no words produces none.
    """
    split = split_words(pc.ascii_lower(texts))
    words = split.hashes()
    offsets = lengths_to_offsets(split.lengths)
    counts = np.maximum(split.lengths - shingle_size + 1, split.lengths > 0)
    starts = ranges(offsets[:-1], counts)
    ends = np.repeat(offsets[1:], counts)
    shingles = np.zeros(len(starts), np.uint64)
    for step in range(shingle_size):
        shingles = mix64(
            shingles + words.take(starts + step, mode="clip") * (starts + step < ends)
        )
    sorted_shingles = map(np.sort, np.split(shingles, lengths_to_offsets(counts)[1:-1]))
    return [values[run_starts(values)] for values in sorted_shingles]


def _update_signatures(
    signatures: np.ndarray, elements: np.ndarray, set_idx: np.ndarray
) -> None:
    """Update the signatures at ``set_idx`` in place, keeping the minimum per slot. Each element contributes j plus a
    fraction to the j-th slot of its own slot permutation, which is generated one Fisher-Yates step at a time.
    """
    num_slots = signatures.shape[1]
    permutations = np.tile(
        np.arange(num_slots, dtype=np.min_scalar_type(num_slots - 1)),
        (len(elements), 1),
    )
    rows = np.arange(len(elements))
    for rank in range(num_slots):
        # Early stopping: drop an element once it can no longer lower any slot of its set's signature.
        is_active = (signatures.max(axis=1) > rank)[set_idx]
        elements = mix64(elements[is_active])
        set_idx = set_idx[is_active]
        rows = rows[is_active]
        if not len(rows):
            return
        swap_idx = rank + ((elements & 0xFFFFFFFF) * (num_slots - rank) >> 32).astype(
            np.intp
        )
        slot = permutations[rows, swap_idx]
        permutations[rows, swap_idx] = permutations[rows, rank]
        np.minimum.at(
            signatures.reshape(-1),
            set_idx * num_slots + slot,
            rank + (elements >> 32) / 2**32,
        )


def compute_signatures(
    sets: list[np.ndarray], num_slots: int = NUM_SLOTS
) -> np.ndarray:
    """Return one signature row per set. Two rows match in a slot with probability equal to their Jaccard similarity.

    An element that is the minimum in one slot is less likely to be in another, so variance is lower than in MinHash.
    """
    signatures = np.full((len(sets), num_slots), np.inf)
    elements = np.concatenate(sets)
    set_idx = lengths_to_parent_indices(np.array([len(values) for values in sets]))
    for start in range(0, len(elements), ELEMENT_BATCH_SIZE):
        batch = slice(start, start + ELEMENT_BATCH_SIZE)
        first, last = set_idx[batch][[0, -1]]
        _update_signatures(
            signatures[first : last + 1], elements[batch], set_idx[batch] - first
        )
    return signatures


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings: texts match if their word shingle sets have a Jaccard similarity of ``percent`` or more.

    A pair exactly at the threshold shares no LSH band with probability at most ``miss_rate``. More similar pairs have
    a lower false negative rate.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_rate: float = 1e-5

    def band_rows(self) -> int:
        """Return the largest (most selective) number of rows per band that satisfies ``miss_rate``."""
        miss_rates = {
            rows: (1 - (self.percent / 100) ** rows) ** (NUM_SLOTS // rows)
            for rows in range(1, NUM_SLOTS + 1)
        }
        return max(
            (rows for rows, rate in miss_rates.items() if rate <= self.miss_rate),
            default=1,
        )

    def bands(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one signed 64-bit key per band of each set's signature."""
        rows_per_band = self.band_rows()
        num_bands = NUM_SLOTS // rows_per_band
        signatures = compute_signatures(sets).view(np.uint64)
        keys = mix64(np.arange(num_bands, dtype=np.uint64))
        for row in range(rows_per_band):
            keys = mix64(
                keys + signatures[:, row : num_bands * rows_per_band : rows_per_band]
            )
        return keys.view(np.int64)

    def reached(
        self, intersection_size: np.ndarray, union_size: np.ndarray
    ) -> np.ndarray:
        return 100 * intersection_size >= self.percent * union_size

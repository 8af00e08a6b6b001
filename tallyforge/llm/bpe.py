"""Speculative byte-level BPE: propose tokens for each word, verify them, and fall back to exact merging on failure.

A token sequence is the BPE encoding of its bytes if and only if every adjacent token pair is the encoding of its
own bytes (Berglund and van der Merwe, 2023). Greedy longest match proposes a sequence. Verification needs only
the merges along the boundary between two tokens, so it is vectorized over all pairs in a batch.
"""

import heapq
import json
import os
from collections.abc import Iterable, Mapping
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyforge.llm.batches import (
    Columns,
    map_texts,
    lengths_to_offsets,
    lengths_to_parent_indices,
    run_starts,
)

# Pre-tokenization regex that byte-level tokenizers use to split text into words.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_FILE = "byte_bpe_50k.json"
ID_TYPE = np.dtype("<i4")
MISSING_ID = -1
WORD_CACHE_SIZE = 500_000
DECODE_BATCH_SIZE = 256
SHORT_WORD_LENGTH = 64


def _byte_alphabet() -> dict[str, int]:
    """Map vocabulary file characters to bytes. Visible Latin-1 bytes represent themselves; the rest start at U+0100."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(remapped)
    }


def _pair_key(left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray | int:
    return left << 32 | right


def _pack_tokens(tokens: np.ndarray, word_ids: np.ndarray) -> list[bytes]:
    """Split a flat token array, ordered by word, into one byte string of ``ID_TYPE`` ids per word."""
    packed = tokens.astype(ID_TYPE).tobytes()
    offsets = lengths_to_offsets(np.bincount(word_ids)) * ID_TYPE.itemsize
    return [packed[start:end] for start, end in pairwise(offsets.tolist())]


class _VectorizedIntMap:
    """An integer-to-integer map with vectorized lookups."""

    def __init__(self, entries: Mapping[int, int]):
        self.keys = pd.Index(list(entries), np.int64)
        self.values = np.array([*entries.values(), MISSING_ID])

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        return self.values[self.keys.get_indexer(keys)]


class Tokenizer:
    """A BPE tokenizer defined by a vocabulary, merges in rank order, and special tokens that are never split."""

    def __init__(
        self,
        vocabulary: Mapping[bytes, int],
        merges: list[tuple[bytes, bytes]],
        special_tokens: Mapping[str, int],
    ):
        id_to_bytes = {token: token_bytes for token_bytes, token in vocabulary.items()}
        id_to_bytes |= {token: text.encode() for text, token in special_tokens.items()}
        self.spellings = pa.array(
            [id_to_bytes.get(token, b"") for token in range(max(id_to_bytes) + 1)],
            pa.binary(),
        )
        self.special = dict(special_tokens)
        self.byte_tokens = [vocabulary[bytes([byte])] for byte in range(256)]

        rules = np.array(
            [[vocabulary[part] for part in (a, b, a + b)] for a, b in merges], np.int64
        ).reshape(-1, 3)
        left_ids, right_ids, merged_ids = rules.T
        self.results = merged_ids
        self.rank_of_pair = {
            pair: rank
            for rank, pair in enumerate(_pair_key(left_ids, right_ids).tolist())
        }
        self.ranks = _VectorizedIntMap(self.rank_of_pair)
        self.born, self.first_part, self.second_part = np.full(
            (3, len(self.spellings)), MISSING_ID
        )
        ranks = np.arange(len(rules))
        (
            self.born[merged_ids],
            self.first_part[merged_ids],
            self.second_part[merged_ids],
        ) = (ranks, left_ids, right_ids)
        if (self.born[merged_ids] != ranks).any() or (
            np.maximum(self.born[left_ids], self.born[right_ids]) >= ranks
        ).any():
            raise ValueError(
                "Each token must come from one merge, ranked after the merges of its parts"
            )

        # A token that BPE cannot produce from its own bytes is never valid, so exclude it from proposals.
        reachable = set(self.byte_tokens)
        for left, right, merged in rules[
            self.compatible(left_ids, right_ids, before=ranks)
        ].tolist():
            if left in reachable and right in reachable:
                reachable.add(merged)
        self._index_prefixes({id_to_bytes[token]: token for token in reachable})

    def _index_prefixes(self, vocabulary: Mapping[bytes, int]) -> None:
        prefixes = sorted(
            {
                token_bytes[:length]
                for token_bytes in vocabulary
                for length in range(len(token_bytes) + 1)
            }
        )
        prefix_ids = {prefix: i for i, prefix in enumerate(prefixes)}
        self.longer_prefix = _VectorizedIntMap(
            {
                _pair_key(prefix_ids[text[:-1]], text[-1]): prefix_ids[text]
                for text in prefixes[1:]
            }
        )
        self.prefix_token = np.array(
            [vocabulary.get(prefix, MISSING_ID) for prefix in prefixes]
        )

    def compatible(
        self, left: np.ndarray, right: np.ndarray, before: np.ndarray | None = None
    ) -> np.ndarray:
        """Return a mask of the token pairs whose boundary no merge (ranked below ``before``) would cross.

        The merges that built the two tokens are undone in reverse order. Each pair of subtokens at the boundary
        is checked against the rank of the merge that consumed one of them.
        """
        is_compatible = np.ones(len(left), bool)
        pending = np.arange(len(left))
        rank_limit = np.full(len(left), len(self.results)) if before is None else before
        while len(pending):
            boundary_ranks = self.ranks[_pair_key(left, right)]
            has_conflict = (boundary_ranks != MISSING_ID) & (
                boundary_ranks < rank_limit
            )
            is_compatible[pending[has_conflict]] = False
            can_split = ~has_conflict & (
                np.maximum(self.born[left], self.born[right]) != MISSING_ID
            )
            pending = pending[can_split]
            left = left[can_split]
            right = right[can_split]
            split_left = self.born[left] > self.born[right]
            # Equal-rank merges apply left to right, so a boundary merge also wins a tie with the right token's merge.
            rank_limit = np.where(split_left, self.born[left], self.born[right] + 1)
            left = np.where(split_left, self.second_part[left], left)
            right = np.where(split_left, right, self.first_part[right])
        return is_compatible

    def propose(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize by greedy longest match and return the flattened token ids and each token's word index."""
        data = np.frombuffer(b"".join(words), np.uint8)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        offsets = lengths_to_offsets(lengths)
        word_ids = lengths_to_parent_indices(lengths)
        word_ends = offsets[1:][word_ids]

        match_tokens, match_ends = np.zeros((2, len(data)), np.int64)
        starts = ends = np.arange(len(data))
        prefixes = np.zeros(len(data), np.int64)
        while len(starts):
            prefixes = self.longer_prefix[_pair_key(prefixes, data[ends])]
            ends = ends + 1
            is_token = (prefixes != MISSING_ID) & (
                self.prefix_token[prefixes] != MISSING_ID
            )
            match_tokens[starts[is_token]], match_ends[starts[is_token]] = (
                self.prefix_token[prefixes[is_token]],
                ends[is_token],
            )
            can_extend = (prefixes != MISSING_ID) & (ends < word_ends[starts])
            starts = starts[can_extend]
            ends = ends[can_extend]
            prefixes = prefixes[can_extend]

        is_token_start = np.zeros(len(data), bool)
        cursors = offsets[:-1]
        while len(cursors):
            is_token_start[cursors] = True
            cursors = match_ends[cursors][match_ends[cursors] < word_ends[cursors]]
        return match_tokens[is_token_start], word_ids[is_token_start]

    def merge(self, word: bytes) -> list[int]:
        """Run exact BPE in O(n log n): apply the lowest-ranked merge, leftmost first, until none remain."""
        tokens = [self.byte_tokens[byte] for byte in word] + [MISSING_ID]
        get_rank = self.rank_of_pair.get
        next_pos = list(range(1, len(word) + 2))
        prev_pos = list(range(-1, len(word)))
        ranks = (get_rank(_pair_key(left, right)) for left, right in pairwise(tokens))
        heap = sorted((rank, pos) for pos, rank in enumerate(ranks) if rank is not None)
        while heap:
            rank, pos = heapq.heappop(heap)
            right_pos = next_pos[pos]
            if get_rank(_pair_key(tokens[pos], tokens[right_pos])) != rank:
                continue
            tokens[pos], tokens[right_pos] = self.results.item(rank), MISSING_ID
            next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
            for left, right in ((prev_pos[pos], pos), (pos, next_pos[pos])):
                if (
                    rank := get_rank(_pair_key(tokens[left], tokens[right]))
                ) is not None:
                    heapq.heappush(heap, (rank, left))
        return [token for token in tokens if token != MISSING_ID]

    def _merge_together(self, words: list[bytes]) -> list[bytes]:
        """Vectorized :meth:`merge` for short words. Each iteration applies one merge to every unfinished word."""
        tokens = np.array(self.byte_tokens)[np.frombuffer(b"".join(words), np.uint8)]
        word_ids = lengths_to_parent_indices(
            np.fromiter(map(len, words), np.int64, len(words))
        )
        no_merge = len(self.results)
        finished = [np.zeros((2, 0), np.int64)]
        ranks = np.zeros_like(tokens)
        stale = np.arange(len(tokens))
        while len(tokens):
            new_ranks = self.ranks[_pair_key(tokens[stale], np.roll(tokens, -1)[stale])]
            within_word = np.append(word_ids, MISSING_ID)[stale + 1] == word_ids[stale]
            ranks[stale] = np.where(
                (new_ranks != MISSING_ID) & within_word, new_ranks, no_merge
            )
            starts = run_starts(word_ids)
            sort_keys = ranks * len(ranks) + np.arange(len(ranks))
            min_ranks, positions = np.divmod(
                np.minimum.reduceat(sort_keys, starts), len(ranks)
            )
            active = np.repeat(
                min_ranks < no_merge, np.diff(starts, append=len(tokens))
            )
            positions = positions[min_ranks < no_merge]
            finished.append([tokens[~active], word_ids[~active]])
            tokens[positions], active[positions + 1] = (
                self.results[ranks[positions]],
                False,
            )
            ranks[positions] = ranks[positions - 1] = MISSING_ID
            tokens = tokens[active]
            word_ids = word_ids[active]
            ranks = ranks[active]
            stale = np.flatnonzero(ranks == MISSING_ID)
        tokens, word_ids = np.hstack(finished)
        return _pack_tokens(tokens[np.argsort(word_ids, kind="stable")], word_ids)

    def merge_words(self, words: list[bytes]) -> list[bytes]:
        """Encode each non-empty word with exact BPE and return its token ids packed as ``ID_TYPE``."""
        short_encodings = iter(
            self._merge_together(
                [word for word in words if len(word) <= SHORT_WORD_LENGTH]
            )
        )
        return [
            (
                next(short_encodings)
                if len(word) <= SHORT_WORD_LENGTH
                else np.array(self.merge(word), ID_TYPE).tobytes()
            )
            for word in words
        ]

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """Return the token ids of each non-empty word, packed as ``ID_TYPE``."""
        tokens, word_ids = self.propose(words)
        pair_starts = np.flatnonzero(word_ids[:-1] == word_ids[1:])
        failed = np.unique(
            word_ids[
                pair_starts[
                    ~self.compatible(tokens[pair_starts], tokens[pair_starts + 1])
                ]
            ]
        ).tolist()
        encoded = _pack_tokens(tokens, word_ids)
        for word_id, ids in zip(
            failed, self.merge_words([words[word_id] for word_id in failed])
        ):
            encoded[word_id] = ids
        return encoded

    def decode(self, id_lists: pa.ListArray) -> pa.StringArray:
        """Decode each list of token ids to text, including special tokens."""
        tokens = id_lists.flatten().fill_null(MISSING_ID).to_numpy()
        valid_ids = pa.array(
            tokens, mask=(tokens < 0) | (tokens >= len(self.spellings))
        )
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        joined = pc.binary_join(
            pa.ListArray.from_arrays(
                offsets, self.spellings.take(valid_ids).fill_null(b"")
            ),
            b"",
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )


def load_tokenizer(path: str | Path | None = None) -> Tokenizer:
    """Load a byte-level BPE file in the ``tokenizers`` library format. Only the calling process needs the file.

    ``path`` defaults to ``DEFAULT_FILE`` in the directory set by the ``TOKENIZER_DIR`` environment variable.
    """
    path = path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    added_tokens = spec["added_tokens"]
    unsupported = [
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    unsupported += [
        token[option]
        for token in added_tokens
        for option in ("single_word", "lstrip", "rstrip")
    ]
    if (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel") or any(
        unsupported
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    alphabet = _byte_alphabet()
    special_tokens = {token["content"]: token["id"] for token in added_tokens}

    def to_bytes(token: str) -> bytes:
        return bytes(alphabet[char] for char in token)

    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    vocabulary = {
        to_bytes(token): token_id
        for token, token_id in model["vocab"].items()
        if token not in special_tokens
    }
    return Tokenizer(
        vocabulary,
        [(to_bytes(left), to_bytes(right)) for left, right in pairs],
        special_tokens,
    )


class TextEncoder:
    """Encodes full texts, keeping a bounded cache of encoded words across calls."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.word_pattern = regex.compile(WORD_PATTERN)
        longest_first = sorted(tokenizer.special, key=len, reverse=True)
        self.special_pattern = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )
        self.known: dict[str, bytes] = {}

    def _words(self, text: str) -> list[str]:
        words = []
        for part in self.special_pattern.split(text):
            words += (
                [part]
                if part in self.tokenizer.special
                else self.word_pattern.findall(part)
            )
        return words

    def _packed_ids(self, words: list[str]) -> pa.BinaryArray:
        if not 0 < len(self.known) <= WORD_CACHE_SIZE:
            self.known = {
                text: np.array(token, ID_TYPE).tobytes()
                for text, token in self.tokenizer.special.items()
            }
        cache_misses = [word for word in words if word not in self.known]
        self.known.update(
            zip(
                cache_misses,
                self.tokenizer.encode_words([word.encode() for word in cache_misses]),
            )
        )
        return pa.array(list(map(self.known.__getitem__, words)), pa.binary())

    def __call__(self, texts: Iterable[str]) -> pa.ListArray:
        word_lists = pa.array(
            [self._words(text) for text in texts], pa.list_(pa.string())
        )
        words = word_lists.flatten().dictionary_encode()
        encoded_words = self._packed_ids(
            words.dictionary.to_numpy(zero_copy_only=False).tolist()
        ).take(words.indices)
        packed = pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, encoded_words), b""
        ).to_pylist()
        offsets = lengths_to_offsets([len(ids) // ID_TYPE.itemsize for ids in packed])
        return pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(packed), ID_TYPE)
        )


def encode(
    documents: DataFrame, tokenizer: Tokenizer, round_trip: bool = False
) -> DataFrame:
    """Tokenize each ``doc_id, text`` row into ``doc_id, ids`` without a shuffle, keeping duplicates and null ids.

    Null or empty text yields no token ids. Text is never truncated and no special tokens are added, but a special
    token's string in the text is encoded as that token. With ``round_trip``, the same pass adds a ``text`` column
    with the :func:`decode` output for the ids. Empty input returns an empty DataFrame.
    """
    encoder = TextEncoder(tokenizer)

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        ids = encoder(batch["text"].to_pylist())
        return {"doc_id": batch["doc_id"], "ids": ids} | (
            {"text": tokenizer.decode(ids)} if round_trip else {}
        )

    texts = documents.select("doc_id", F.make_valid_utf8("text").alias("text"))
    return map_texts(
        texts,
        encode_batch,
        "doc_id BIGINT, ids ARRAY<INT>" + (", text STRING" if round_trip else ""),
    )


def decode(ids: Column | str, tokenizer: Tokenizer) -> Column:
    """Decode a column of token id arrays to text, including special tokens.

    Null and unknown ids are skipped, invalid UTF-8 is replaced with U+FFFD, and a null array decodes to "".
    """

    @F.arrow_udf("string")
    def decoded(id_lists: pa.Array) -> pa.Array:
        batches = (
            id_lists.slice(start, DECODE_BATCH_SIZE)
            for start in range(0, len(id_lists), DECODE_BATCH_SIZE)
        )
        return pa.concat_arrays([tokenizer.decode(batch) for batch in batches])

    return decoded(ids)

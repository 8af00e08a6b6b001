import hashlib
import os
import struct
from itertools import product
from pathlib import Path

import numpy as np
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyforge.llm import bpe, queries
from tallyforge.llm.tables import read_corpus_table
from tallyforge.sources.tables import create_small_table
from tests.llm.corpus import documents
from tests.support import assert_rows, data_dir, collect_sorted_tuples

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
TOKENIZER = bpe.load_tokenizer()
REFERENCE_TOKENIZER = tokenizers.Tokenizer.from_file(
    str(TOKENIZER_DIR / bpe.DEFAULT_FILE)
)
EDGE_CASE_TEXTS = [
    "",
    " ",
    "it's  two\n\n spaces \t\r\n",
    "a<|endoftext|> b<|endoftext|><|endoftext",
    "\x00\x1c\x1f \x85\xa0\u2028\u200b\ufeff end ",
    "日本語 🙂👩‍👩‍👧 ١٢٣ ½ e\u0301",
    "a" * 50_001,
    "long text " * 150_000,
]


def reference_token_ids(text):
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text(st.characters(codec="utf-8", exclude_categories=["Cn"]))
        | st.text("ab e's\n.!0"),
        max_size=5,
    )
)
def test_token_ids_match_reference_tokenizer(texts):
    assert bpe.TextEncoder(TOKENIZER)(texts).to_pylist() == [
        reference_token_ids(text) for text in texts
    ]


def test_token_pair_is_compatible_iff_merge_round_trips():
    token_ids = [
        *range(250, 330),
        *reference_token_ids("aaaa .... ---- 0000 ==== ll"),
        *np.random.default_rng(1).choice(50_000, 40),
    ]
    left, right = np.array(list(product(token_ids, token_ids))).T
    token_bytes = TOKENIZER.spellings.to_pylist()
    expected = [
        TOKENIZER.merge(token_bytes[a] + token_bytes[b]) == [a, b]
        for a, b in zip(left, right)
    ]
    assert TOKENIZER.compatible(left, right).tolist() == expected
    assert 0 < sum(expected) < len(expected)


@given(
    st.lists(
        st.text("aelt. ", min_size=1, max_size=80).map(str.encode)
        | st.binary(min_size=1),
        max_size=6,
    )
)
def test_batch_merge_matches_per_word_merge(words):
    actual = [
        np.frombuffer(ids, bpe.ID_TYPE).tolist() for ids in TOKENIZER.merge_words(words)
    ]
    assert actual == [TOKENIZER.merge(word) for word in words]


def test_falls_back_to_merge_only_when_fast_path_fails(monkeypatch):
    vocabulary = {bytes([byte]): byte for byte in range(256)} | {
        b"bc": 256,
        b"ab": 257,
        b"abc": 258,
    }
    tokenizer = bpe.Tokenizer(
        vocabulary, [(b"b", b"c"), (b"a", b"b"), (b"ab", b"c")], {}
    )
    merged_words = []
    original_merge = tokenizer.merge_words
    monkeypatch.setattr(
        tokenizer,
        "merge_words",
        lambda words: merged_words.extend(words) or original_merge(words),
    )
    assert bpe.TextEncoder(tokenizer)(["abab", "abc", "bcab"]).to_pylist() == [
        [257, 257],
        [97, 256],
        [256, 257],
    ]
    assert merged_words == [b"abc"]


def test_edge_case_rows_round_trip_without_truncation(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, None),
        (None, "no id"),
        (21, "twice"),
        (21, "twice"),
    ]
    actual = bpe.encode(documents(spark, rows), TOKENIZER).withColumn(
        "text", bpe.decode("ids", TOKENIZER)
    )
    expected = [
        (doc_id, reference_token_ids(text), text or "") for doc_id, text in rows
    ]
    assert sorted(map(tuple, actual.collect()), key=str) == sorted(expected, key=str)
    assert_rows(bpe.encode(documents(spark, []), TOKENIZER), [])


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(spark):
    invalid_utf8_ids = reference_token_ids("x🙂")[:-1] + [127, 50256]
    df = create_small_table(
        spark,
        [(invalid_utf8_ids,), ([64, None, -1, 99_999, 65],), (None,)],
        "ids ARRAY<INT>",
    )
    expected = [
        (REFERENCE_TOKENIZER.decode(invalid_utf8_ids, skip_special_tokens=False),),
        ("ab",),
        ("",),
    ]
    assert_rows(df.select(bpe.decode("ids", TOKENIZER)), expected)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_tokenizer(TOKENIZER_DIR / "word_bpe_49k.json")


def test_document_digests_match_reference_tokenizer(spark):
    def compute_expected_digests(doc_id, text):
        ids = reference_token_ids(text)
        hash_inputs = (
            struct.pack(f"<{len(ids)}I", *ids),
            REFERENCE_TOKENIZER.decode(ids, skip_special_tokens=False).encode(),
        )
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(data).hexdigest() for data in hash_inputs),
        )

    rows = collect_sorted_tuples(
        read_corpus_table(spark, data_dir("sf0.01"), "documents").select(
            "doc_id", "text"
        )
    )
    assert_rows(
        queries.token_digests(spark, data_dir("sf0.01")),
        [compute_expected_digests(*row) for row in rows],
    )

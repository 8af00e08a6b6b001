import random
from itertools import combinations

import numpy as np
import pytest

from tallyforge.llm.hashing import mix64
from tallyforge.llm.minhash_dedup import drop_near_duplicates, near_duplicate_groups
from tallyforge.llm.super_minhash import SimilarityConfig, compute_signatures
from tests.llm.corpus import documents, generate_text, label_connected_components, words
from tests.support import assert_rows


def brute_force_dedup(rows, similarity):
    def build_shingles(text):
        tokens = (text or "").encode().lower().split()
        width = similarity.shingle_words
        return {
            tuple(tokens[start : start + width])
            for start in range(max(len(tokens) - width + 1, bool(tokens)))
        }

    shingle_sets = {doc_id: build_shingles(text) for doc_id, text in rows}
    pairs = combinations(shingle_sets.items(), 2)
    edges = [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= similarity.percent * len(a | b)
    ]
    return [
        (doc_id, len(shingle_sets[doc_id]), group, doc_id == group)
        for doc_id, group in label_connected_components(shingle_sets, edges).items()
    ]


def apply_random_edits(rng, tokens, num_edits):
    edited = list(tokens)
    for pos in rng.sample(range(len(tokens)), num_edits):
        edited[pos] = f"edit{rng.random()}"
    return edited


def test_signatures_match_reference_without_early_stopping():
    def compute_reference_signature(elements, num_slots=16):
        signature = [np.inf] * num_slots
        for element in elements:
            state = np.array([element])
            permutation = list(range(num_slots))
            for rank in range(num_slots):
                fraction, draw = divmod(int((state := mix64(state))[0]), 2**32)
                swap_index = rank + draw * (num_slots - rank) // 2**32
                permutation[rank], permutation[swap_index] = (
                    permutation[swap_index],
                    permutation[rank],
                )
                signature[permutation[rank]] = min(
                    signature[permutation[rank]], rank + fraction / 2**32
                )
        return signature

    sets = [
        np.random.default_rng(size).integers(0, 2**64, size, np.uint64)
        for size in (1, 0, 2, 9, 200)
    ]
    assert compute_signatures(sets, 16).tolist() == [
        compute_reference_signature(elements) for elements in sets
    ]


def test_signatures_estimate_similarity_with_less_variance_than_minhash():
    unions = np.random.default_rng(1).integers(0, 2**64, (1_500, 80), np.uint64)
    estimates = (
        compute_signatures(list(unions[:, :60]))
        == compute_signatures(list(unions[:, 20:]))
    ).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.003)
    assert estimates.var() < 0.65 * 0.5 * 0.5 / 256


@pytest.mark.parametrize(
    ("similarity", "block_shingles"),
    [(SimilarityConfig(3, 85), 1_500), (SimilarityConfig(), 500_000)],
)
def test_near_duplicate_groups_match_brute_force(
    either_plan, similarity, block_shingles
):
    rng = random.Random(1)
    base = words(rng, 120)
    shared_prefix = words(rng, 60)
    chain = [words(rng, 150)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    variants = [apply_random_edits(rng, base, rng.randint(0, 6)) for _ in range(70)]
    texts = (
        chain
        + variants
        + [apply_random_edits(rng, variant, 1) for variant in variants[:30]]
        + [base] * 40
    )
    texts += [shared_prefix + words(rng, rng.randint(1, 30)) for _ in range(40)]
    texts += [words(rng, length) for length in range(30)]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), map(" ".join, texts)))
    assert_rows(
        near_duplicate_groups(documents(either_plan, rows), similarity, block_shingles),
        brute_force_dedup(rows, similarity),
    )


def test_similarity_threshold_is_inclusive(spark):
    rows = [(1, range(22)), (2, range(19)), (3, range(100, 122)), (4, range(100, 118))]
    df = documents(
        spark, [(doc_id, " ".join(map(str, numbers))) for doc_id, numbers in rows]
    )
    expected = [(1, 20, 1, True), (2, 17, 1, False), (3, 20, 3, True), (4, 16, 4, True)]
    assert_rows(near_duplicate_groups(df, SimilarityConfig(3, 85)), expected)


def test_handles_edge_case_rows(spark):
    long_text = generate_text(random.Random(1), 25_000)
    rows = [
        *enumerate(
            [
                None,
                None,
                "",
                " \n",
                "Ab c",
                "aB\x0b C ",
                "É c",
                "é c",
                long_text,
                long_text + " more",
                long_text[: len(long_text) // 2],
            ]
        )
    ]
    expected = brute_force_dedup(rows, SimilarityConfig())
    df = documents(spark, [*rows, rows[4], (None, "ab c")])
    assert_rows(
        near_duplicate_groups(df), [*expected, expected[4], (None, 1, None, True)]
    )
    deduped_df = drop_near_duplicates(df)
    assert deduped_df.columns == df.columns
    assert_rows(
        deduped_df.select("doc_id"),
        [(doc_id,) for doc_id in (None, 0, 1, 2, 3, 4, 6, 7, 8, 10)],
    )
    assert_rows(near_duplicate_groups(documents(spark, [])), [])

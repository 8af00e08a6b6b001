"""The toxic texts in these tests are synthetic."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tallyforge.llm import queries
from tallyforge.llm.linear_models import decision_function, fit_svm
from tallyforge.llm.string_kernel import DECAY, MAX_SKIPPED_CHARS, SubsequenceKernel
from tallyforge.llm.tables import read_corpus_table
from tallyforge.llm.toxicity import fit_toxicity, score_toxicity
from tallyforge.sources.tables import create_small_table
from tests.llm.corpus import WORDS, documents, generate_text
from tests.support import assert_rows, data_dir, collect_sorted_tuples

INSULTS = ["nitwit", "blockhead", "scoundrel", "numbskull"]
LABELS_SCHEMA = "doc_id BIGINT, toxic INT"


def generate_toxic_text(rng, insults):
    words = generate_text(rng, 6).split()
    for insult in insults:
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    texts = [
        generate_toxic_text(rng, rng.sample(INSULTS, 2) if doc_id % 5 == 0 else [])
        for doc_id in range(600)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(600)] + [
        (1, None),
        (None, 1),
        (9_999, 1),
        (0, 1),
    ]
    return fit_toxicity(
        documents(spark, [*enumerate(texts), (600, None)]),
        create_small_table(spark, [*labels, (600, 0)], LABELS_SCHEMA),
    )


def test_subsequence_kernel_matches_brute_force():
    def extract_features(word):
        weights, padded = Counter(), f" {word} "
        for i, j, k in combinations(range(len(padded)), 3):
            if k - i - 2 <= MAX_SKIPPED_CHARS:
                weights[padded[i] + padded[j] + padded[k]] += DECAY ** (k - i - 2)
        return {
            key: weight / math.hypot(*weights.values())
            for key, weight in weights.items()
        }

    landmarks = [*WORDS[:270], "aaaa", "x"]
    words = [*WORDS[250:520], "aaaaaaa", "x", "日本語"]
    landmark_features = [extract_features(landmark) for landmark in landmarks]
    expected = [
        [
            sum(a[key] * b[key] for key in a.keys() & b.keys()) ** 3
            for b in landmark_features
        ]
        for a in map(extract_features, words)
    ]
    assert np.allclose(SubsequenceKernel(landmarks).matrix(words), expected)


def test_svm_converges_to_objective_minimum():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(400, 5))
    labels = np.sign(features[:, 0] + rng.normal(size=400) / 3 - 0.5)
    model = fit_svm(features, labels > 0, 4.0)
    dual_coefs = (
        4 * labels * np.maximum(1 - labels * decision_function(features, model), 0)
    )
    assert np.allclose(
        model, np.append(dual_coefs @ features, dual_coefs.sum()), atol=1e-6
    )


def test_flags_obfuscated_and_padded_insults_but_not_clean_texts(spark, model):
    rng = random.Random(2)
    insult_variants = [
        ["nitwit", "scoundrel"],
        ["N.I.T.W.I.T", "block-head!!"],
        ["n i t w i t", "ba s c o u n d r e l"],
        ["nitxwit", "blocckhead", "scouandrel"],
    ]
    texts = [generate_toxic_text(rng, insults) for insults in insult_variants] + [
        generate_text(rng, 20_000) + " nitwit scoundrel. numbskull" * 40
    ]
    texts += [generate_text(rng, length) for length in (1, 5, 50, 20_000)]
    scores = [
        score
        for _, score in collect_sorted_tuples(
            score_toxicity(documents(spark, enumerate(texts)), model)
        )
    ]
    assert [score >= 0.5 for score in scores] == [True] * 5 + [False] * 4


def accuracy_after_training(spark, train_set, test_set):
    labels_df = create_small_table(
        spark,
        [(doc_id, toxic) for doc_id, (_, toxic) in enumerate(train_set)],
        LABELS_SCHEMA,
    )
    model = fit_toxicity(
        documents(spark, enumerate(text for text, _ in train_set)), labels_df
    )
    scores = collect_sorted_tuples(
        score_toxicity(documents(spark, enumerate(text for text, _ in test_set)), model)
    )
    return (
        np.mean(
            [
                (score >= 0.5) == toxic
                for (_, score), (_, toxic) in zip(scores, test_set)
            ]
        ),
        model,
    )


def test_toxic_near_duplicates_do_not_bias_model_against_benign_words(spark):
    rng = random.Random(3)
    examples = [
        (generate_toxic_text(rng, INSULTS[: 2 * toxic]), toxic)
        for toxic in [1, 0, 0, 0, 0] * 160
    ]
    benign_words = generate_text(rng, 20).split()
    insert_positions = [rng.randrange(len(benign_words)) for _ in range(300)]
    near_duplicates = [
        (
            " ".join(
                [
                    *benign_words[:pos],
                    rng.choice(WORDS),
                    *benign_words[pos:],
                    *INSULTS[:2],
                ]
            ),
            1,
        )
        for pos in insert_positions
    ]
    accuracy, model = accuracy_after_training(
        spark, examples[:600] + near_duplicates, examples[600:]
    )
    assert (
        accuracy > 0.98
        and score_toxicity(documents(spark, [(1, " ".join(benign_words))]), model)
        .first()
        .score
        < 0.5
    )


def test_classifies_by_insult_density_when_both_classes_contain_insults(spark):
    rng = random.Random(4)
    examples = [
        (generate_toxic_text(rng, rng.sample(INSULTS, 1 + 3 * toxic)), toxic)
        for toxic in ([1] + [0] * 9) * 150
    ]
    assert accuracy_after_training(spark, examples[:1_200], examples[1_200:])[0] > 0.97


def test_edge_case_rows_score_below_threshold(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, " ... !!"),
        (None, "x" * 100_000),
        (4, "bade"),
        (4, "bade"),
    ]
    scores = [
        score
        for _, score in collect_sorted_tuples(
            score_toxicity(documents(spark, rows), model)
        )
    ]
    assert len(scores) == 6 and all(0 <= score < 0.5 for score in scores)
    assert scores[1] == scores[2] and scores[4] == scores[5]
    assert_rows(score_toxicity(documents(spark, []), model), [])


@pytest.mark.parametrize("labels", [[], [(1, 0)]])
def test_predicts_non_toxic_without_positive_labels(spark, labels):
    docs_df = documents(spark, [(1, "nitwit"), (2, "")])
    assert (
        score_toxicity(
            docs_df,
            fit_toxicity(docs_df, create_small_table(spark, labels, LABELS_SCHEMA)),
        )
        .filter("score < 0.5")
        .count()
        == 2
    )


def test_held_out_precision_and_recall_exceed_90_percent(spark):
    scored_df = queries.toxicity_scores(spark, data_dir("sf0.1")).filter("held_out")
    confusion_matrix = Counter(
        collect_sorted_tuples(
            scored_df.join(
                read_corpus_table(spark, data_dir("sf0.1"), "labels"), "doc_id"
            ).select("toxic", "predicted")
        )
    )
    assert (
        confusion_matrix[1, 1] > 9 * confusion_matrix[1, 0]
        and confusion_matrix[1, 1] > 9 * confusion_matrix[0, 1]
    )

"""Pseudo-labelling tests on synthetic reviews that mix a few score-specific words with filler words."""

import re

import numpy as np
import pytest
from tallyforge.plans.reviews import growing, queries
from tallyforge.sources.tables import read_table, create_small_table
from tests.builders import store
from tests.support import collect_records, collect_sorted_tuples

WORDS_BY_SCORE = {
    2: ["dull", "weak", "slow"],
    6: ["fine", "fair", "okay"],
    9: ["superb", "moving", "bright"],
}
TOKENIZED_REVIEWS_SCHEMA = (
    "movie_id BIGINT, review_pos INT, actual DOUBLE, words ARRAY<STRING>"
)
SCORES = [list(WORDS_BY_SCORE)[i % 3] for i in range(450)]


def film(movie_id, text, score="N/A"):
    return {"movie_id": movie_id, "reviews": repr([{"review": text, "score": score}])}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = np.random.default_rng(0)
    texts = [
        " ".join(rng.choice([*WORDS_BY_SCORE[score], "the", "film"], 12))
        for score in SCORES
    ]
    films = [
        film(i, text, f"{SCORES[i]}0%" if i < 300 else "N/A")
        for i, text in enumerate(texts)
    ]
    edge_cases = [
        film(450, "Dull film, slow"),
        film(451, "slow unheard film a DULL"),
        film(452, "x 42"),
        film(453, ".", "20%"),
    ]
    return store(
        spark,
        tmp_path_factory.mktemp("reviews"),
        raw_films=[*films, *edge_cases, {"movie_id": 454}],
    )


def test_rare_word_affects_prediction(spark):
    common_words = [f"word{i}" for i in range(400)]
    rows = [
        (i, 0, 9.0 if i < 8 else 2.0, common_words + ["gem"] * (i < 8))
        for i in range(100)
    ]
    reviews_df = create_small_table(
        spark,
        [*rows, (100, 0, None, common_words), (101, 0, None, [*common_words, "gem"])],
        TOKENIZED_REVIEWS_SCHEMA,
    )
    labels_df, _ = growing.pseudo_label(reviews_df, iterations=1)
    assert collect_sorted_tuples(
        labels_df.filter("role = 'pool'").select("movie_id", "assigned")
    ) == [(100, 2), (101, 9)]


def test_pseudo_labelling_accepts_only_high_confidence_pool_reviews(spark, folder):
    rows = collect_records(
        queries.review_pseudo_labelling(spark, folder).orderBy("movie_id")
    )
    accepted_rows = [row for row in rows if row["adopted_round"]]
    assert (
        len(rows) == 453
        and len(accepted_rows) > 100
        and rows[-1]["adopted_round"] is None
    )
    assert accepted_rows == [
        row for row in rows if row["role"] == "pool" and row["confidence"] >= 0.97
    ]
    assert [row["assigned"] for row in rows[:450]] == SCORES
    iterations = {row["adopted_round"] for row in accepted_rows}
    assert iterations == set(range(1, len(iterations) + 1))

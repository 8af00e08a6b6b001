"""All films and reviews in this module are synthetic, and some fields are intentionally malformed."""

import csv
import json
import math
from datetime import date

import numpy as np
import pytest
from tallyforge.plans.films import features
from tallyforge.sources.tables import (
    load_table,
    read_table,
    create_small_table,
    write_csv,
)
from tests.builders import store
from tests.support import collect_records, collect_sorted_tuples

REVIEWS = [
    {
        "writer": "N/A",
        "score": "80%",
        "review": ' It\'s "odd"\n\\ \xa0',
        "most_watched_genres": [("War", 3)],
    },
    {"score": "N/A", "review": ".", "most_watched_genres": []},
    {"review": "End"},
]
FILMS = [
    {
        "movie_id": 1,
        "release_date": "7-Sep-94",
        "rating": "60",
        "run_time": "2h 30m",
        "certification": "PG-12",
        "overview": " Two\nlines ",
        "budget": "$1,000.00",
        "revenue": "$4,000.00",
        "genre": "['War', 'Drama', 'War']",
        "cast_members": repr(["D'Arc", "Zo\xeb", "D'Arc"]),
        "normal_keywords": "['Deep sea', 'sea', 'sea', 'a']",
        "tone_keywords": "['calm', 'dark']",
        "reviews": repr(REVIEWS),
    },
    {
        "movie_id": 2,
        "release_date": "06/01/2025",
        "rating": "80",
        "run_time": "soon",
        "certification": "NC16",
        "overview": "Two lines",
        "revenue": "$0.00",
        "genre": "['Dra",
        "cast_members": "['Abe']",
        "director": "['Abe', 7]",
        "normal_keywords": "['sea']",
        "reviews": "[{'writer': 'cut",
    },
    {
        "movie_id": 3,
        "release_date": "Feb 30, 2001",
        "rating": "N/A",
        "run_time": "N/A",
        "certification": "-",
        "genre": "'War'",
    },
]


@pytest.fixture(scope="module")
def films(spark, tmp_path_factory):
    return store(spark, tmp_path_factory.mktemp("films"), raw_films=FILMS)


def test_builds_feature_table_from_raw_csv(spark, films, tmp_path):
    def load_length_encoder():
        return lambda texts: np.array([[len(text), 1] for text in texts], float)

    write_csv(load_table(spark, films, "raw_films"), f"{tmp_path}/raw")
    row_counts = features.run_film_features(
        spark,
        f"{tmp_path}/raw",
        f"{tmp_path}/catalogue",
        str(tmp_path),
        load_length_encoder,
    )
    assert list(row_counts.values()) == [3, 5, 5, 3, 10, 5, 3]

    first, second, third = collect_records(
        read_table(spark, f"{tmp_path}/film_features").orderBy("movie_id")
    )
    assert [film["budget_revenue_ratio"] for film in (first, second, third)] == [
        1,
        -1,
        0,
    ]
    assert first["review_text"] == 'It\'s "odd" \\  End'
    assert (first["genres"], third["genres"]) == (["Drama", "War"], ["unknown"])
    assert [
        first[name]
        for name in ("actor_credits", "director_credits", "normal_terms", "tone_terms")
    ] == [3, 0, 2, 2]
    assert first["overview_embedding"] == second["overview_embedding"] == [
        9,
        1,
    ] and third["review_embedding"] == [0, 1]
    exported_rows = [
        row
        for file in tmp_path.glob("film_features_csv/*.csv")
        for row in csv.DictReader(file.read_text().splitlines())
    ]
    assert [
        json.loads(row["actors"]) for row in exported_rows if row["movie_id"] == "1"
    ] == [{"D'Arc": 2, "Zoë": 1}]

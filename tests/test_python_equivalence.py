"""Check queries that cannot be expressed in SQL against Python reference implementations on the same full tables."""

import ast
import json
import math
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from tallyforge.plans.forum.queries import forum_text_normalization
from tallyforge.plans.forum.wording import SLANG, STOP_WORDS
from tallyforge.sources.tables import table_path
from tests.support import assert_rows, data_dir, collect_sorted_tuples


@pytest.fixture
def folder():
    return data_dir("sf0.01")


def read_table_rows(input_dir, table_name):
    return pq.read_table(table_path(input_dir, table_name)).to_pylist()


def parse_film_list_column(input_dir, column_name):
    def parse_list(text):
        try:
            return ast.literal_eval(text or "[]")
        except SyntaxError:
            return []

    return {
        film["movie_id"]: parse_list(film[column_name])
        for film in read_table_rows(input_dir, "raw_films")
    }


def most_common(counts, n):
    return sorted(counts, key=lambda item: (-counts[item], item))[:n]


def test_forum_text_normalization(spark, folder):
    def replace_slang(text):
        return re.sub(r"[^\W_]+", lambda match: SLANG.get(match[0], match[0]), text)

    def normalize_text(text):
        if text is None:
            return None, None
        text = text.translate(
            {0x64A: 0x6CC, 0x643: 0x6A9} | dict.fromkeys(range(0x64B, 0x653))
        )
        text = replace_slang(re.sub(r"(?s)(.)\1\1+", r"\1", replace_slang(text)))
        words = [
            word
            for word in re.sub("[.!\N{ARABIC QUESTION MARK}]", "", text).split()
            if word not in STOP_WORDS
        ]
        return " ".join(
            word.removesuffix("\N{ZERO WIDTH NON-JOINER}ها") or word for word in words
        ), len(words)

    expected = [
        (row["qid"], *normalize_text(row["qbody"]))
        for row in read_table_rows(folder, "forum_questions")
    ]
    assert_rows(forum_text_normalization(spark, folder), expected)

"""Tests for benchmark contamination detection. All benchmark items are synthetic."""

import random
import re

import pytest

from tallyforge.llm.decontamination import find_contamination
from tallyforge.sources.tables import create_small_table
from tests.llm.corpus import add_conflicting_columns, documents, generate_text, words
from tests.support import assert_rows


def benchmark(spark, rows):
    return add_conflicting_columns(
        create_small_table(spark, rows, "item_id BIGINT, text STRING")
    )


def shingles(text):
    tokens = re.findall(r"\w+", text.lower())
    return {
        tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))
    }


@pytest.mark.parametrize("percent", [50, 80])
def test_contaminated_pairs_match_brute_force(either_plan, percent):
    rng = random.Random(1)
    items = [words(rng, length) for length in (5, 6, 9, 14, 19, 20, 37, 70, 150, 400)]
    texts = []
    for item in items * 15:
        start = rng.randint(0, len(item) // 2)
        texts.append(
            " ".join(
                words(rng, rng.randint(0, 200))
                + item[start:]
                + words(rng, rng.randint(0, 200))
            )
        )
    items = [" ".join(item) for item in items]
    overlaps = [
        (doc_id, item_id, len(shingles(text) & shingles(item)), len(shingles(item)))
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
    ]
    expected = [
        (doc_id, item_id, overlap / total)
        for doc_id, item_id, overlap, total in overlaps
        if 100 * overlap >= percent * total
    ]
    assert 30 < len(expected) < len(texts)
    actual = find_contamination(
        documents(either_plan, enumerate(texts)),
        benchmark(either_plan, enumerate(items)),
        5,
        percent / 100,
    )
    assert_rows(actual, expected)


def test_detects_items_shorter_than_shingle_size(either_plan):
    rng = random.Random(2)
    texts = [
        " ".join(words(rng, length)) for length in (1, 2, 3, 4, 5, 6, 40, 300, 300)
    ]
    tokenized_texts = [text.split() for text in texts]
    items = [
        " ".join(ngram)
        for tokens in tokenized_texts
        for n in range(1, 6)
        for ngram in (tokens[:n], tokens[-n:], tokens[n:0:-1])
    ]
    expected = [
        (doc_id, item_id, 1.0)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if f" {item} " in f" {text} "
    ]
    actual = find_contamination(
        documents(either_plan, enumerate(texts)),
        benchmark(either_plan, enumerate(items)),
    )
    assert_rows(actual, expected)


def test_detects_items_in_scripts_without_word_separators(spark):
    items = [(1, "哪条河向山上流？"), (2, "แม่น้ำสายใดไหลขึ้นเขา")]
    rows = [
        (1, "老师问哪条河向山上流的时候，没有人回答。"),
        (2, "ครูถามว่าแม่น้ำสายใดไหลขึ้นเขาบ้าง"),
        (3, "山上有条河。"),
    ]
    assert_rows(
        find_contamination(documents(spark, rows), benchmark(spark, items)),
        [(1, 1, 1.0), (2, 2, 1.0)],
    )


def test_handles_edge_case_rows(spark):
    item = "Which of the seven rivers runs uphill?"
    items = [
        (1, item),
        (1, item),
        (None, item),
        (2, None),
        (3, " ?! "),
        (4, "Two words"),
    ]
    long_text = (
        generate_text(random.Random(1), 25_000)
        + "\nWHICH of the seven,\nrivers *runs* uphill"
    )
    rows = [
        (1, long_text),
        (2, None),
        (3, ""),
        (4, "two, words"),
        (4, "two, words"),
        (5, "two words and more"),
        (None, item),
    ]
    expected = [(1, 1, 1.0), (1, None, 1.0), (4, 4, 1.0), (5, 4, 1.0)]
    assert_rows(
        find_contamination(documents(spark, rows), benchmark(spark, items)), expected
    )
    assert_rows(
        find_contamination(documents(spark, rows[1:]), benchmark(spark, [])), []
    )
    assert_rows(find_contamination(documents(spark, []), benchmark(spark, items)), [])

"""The typos in these test lines are intentional."""

import random
import time

import pytest
from pyspark.sql import functions as F

from tallyforge.llm import line_dedup
from tallyforge.llm.edit_distance import edit_distance
from tallyforge.llm.line_dedup import dedup_lines
from tallyforge.sources.tables import create_small_table
from tallyforge.workspace import stored
from tests.llm.corpus import documents, generate_text
from tests.support import assert_rows, list_shuffle_files

LETTERS = "abé🙂."


def add_typos(rng, line, num_edits):
    for _ in range(num_edits):
        pos = rng.randint(0, len(line))
        line = line[:pos] + rng.choice(["", *LETTERS]) + line[pos + rng.randint(0, 1) :]
    return line


def is_within_edit_distance(a, b, max_edits):
    prefix_len = next(
        (pos for pos, pair in enumerate(zip(a, b)) if pair[0] != pair[1]),
        min(len(a), len(b)),
    )
    a, b = a[prefix_len:], b[prefix_len:]
    if not (a and b and max_edits):
        return max(len(a), len(b)) <= max_edits
    return any(
        is_within_edit_distance(a[i:], b[j:], max_edits - 1)
        for i, j in ((1, 1), (0, 1), (1, 0))
    )


def run_line_dedup(df, **kwargs):
    return dedup_lines(df, **kwargs).select(
        "document.doc_id", "text", "n_lines", "n_removed"
    )


@pytest.mark.parametrize("max_edits", range(5))
def test_banded_edit_distance_matches_levenshtein(spark, max_edits):
    rng = random.Random(max_edits)
    lines = [
        "".join(rng.choices(LETTERS, k=rng.choice([0, 1, 2, 4, 7, 8, 30, 200])))
        for _ in range(3_000)
    ]
    pairs_df = create_small_table(
        spark,
        [(line, add_typos(rng, line, rng.randint(0, 7))) for line in lines]
        + [(None, "")],
        "a STRING, b STRING",
    )
    expected = F.when(F.levenshtein("a", "b") <= max_edits, F.levenshtein("a", "b"))
    assert_rows(
        pairs_df.filter(
            ~edit_distance(F.col("a"), F.col("b"), max_edits).eqNullSafe(expected)
        ),
        [],
    )


@pytest.mark.parametrize(("max_edits", "crowded_lines"), [(1, 1_000), (2, 32), (3, 1)])
def test_line_dedup_matches_brute_force(either_plan, max_edits, crowded_lines):
    rng = random.Random(1)
    base_lines = [
        "".join(rng.choices(LETTERS, k=length))
        for length in (8, 19, 20, 21, 22, 40, 90)
    ] + ["a" * 30]
    lines = [
        add_typos(rng, base, rng.randint(0, 5))
        for base in base_lines * 25 + base_lines[-2:-1] * 400
    ]
    rng.shuffle(lines)
    keep_mask = [
        not any(
            line == other
            or min(len(line), len(other)) >= 20
            and is_within_edit_distance(line, other, max_edits)
            for other in lines[:i]
        )
        for i, line in enumerate(lines)
    ]
    starts = range(0, len(lines), 5)
    df = documents(
        either_plan,
        [(start, "\n".join(lines[start : start + 5])) for start in reversed(starts)],
    )
    retained_by_doc = {
        start: [lines[i] for i in range(start, start + 5) if keep_mask[i]]
        for start in starts
    }
    expected = [
        (start, "\n".join(retained), 5, 5 - len(retained))
        for start, retained in retained_by_doc.items()
    ]
    assert_rows(
        run_line_dedup(df, max_edits=max_edits, crowded_lines=crowded_lines), expected
    )


def test_line_variants_do_not_produce_quadratic_matches(spark, monkeypatch):
    tables = {}
    prefix = generate_text(random.Random(2), 20)
    monkeypatch.setattr(
        line_dedup, "stored", lambda df, name: tables.setdefault(name, stored(df, name))
    )
    lines = [f"{prefix} {letter * 4}" for letter in "abcdefghijklmnopqrstuvwxyz"] + [
        f"{prefix} zzz"
    ]
    modified_df = run_line_dedup(documents(spark, list(enumerate(lines)))).filter(
        "n_removed > 0"
    )
    assert_rows(modified_df, [(26, "", 1, 1)])
    assert tables["line-matches"].count() <= 4 * len(lines)


def test_large_shuffles_are_cleaned_up_before_next_step(spark, monkeypatch):
    remaining_files = {}

    def store_and_track_shuffles(df, name):
        existing_files = list_shuffle_files(spark)
        stored_df = stored(df, name)
        deadline = time.monotonic() + 10
        if name in ("first-lines", "line-matches"):
            while (
                list_shuffle_files(spark) - existing_files
                and time.monotonic() < deadline
            ):
                time.sleep(0.1)
            remaining_files[name] = list_shuffle_files(spark) - existing_files
        return stored_df

    monkeypatch.setattr(line_dedup, "stored", store_and_track_shuffles)
    dedup_lines(
        documents(
            spark,
            [
                (doc_id, generate_text(random.Random(doc_id), 20))
                for doc_id in range(20)
            ],
        )
    )
    assert remaining_files == {"first-lines": set(), "line-matches": set()}


def test_handles_edge_case_rows(spark):
    long_line = generate_text(random.Random(1), 5_000)
    multiline_text = "\n".join(map(str, range(30_000)))
    cases = [
        (None, "no id", "no id", 1, 0),
        (1, None, None, 0, 0),
        (2, "", "", 0, 0),
        (3, "a\r\n\n \n a\nno id\nb\n", "a\r\n\n \nb\n", 4, 2),
        (4, "twice\nb", "twice", 2, 1),
        (4, "twice\nb", "twice", 2, 1),
        (5, long_line, long_line, 1, 0),
        (6, f"x{long_line}y", "", 1, 1),
        (7, f"{long_line}123", f"{long_line}123", 1, 0),
        (8, f"{multiline_text}\n7", multiline_text, 30_001, 1),
    ]
    df = documents(spark, [case[:2] for case in cases])
    assert_rows(
        run_line_dedup(df), [(doc_id, *expected) for doc_id, _, *expected in cases]
    )
    assert_rows(run_line_dedup(documents(spark, [])), [])

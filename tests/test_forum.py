"""All questions, answers and users in this module are synthetic."""

import json
from datetime import UTC, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyforge.kernels.text_models import HashingTextEncoder
from tallyforge.operators.search import keyword_search, rerank, create_query_table
from tallyforge.plans.forum import queries, search, threads, wording
from tallyforge.sources import schemas
from tallyforge.sources.tables import read_table
from tests.builders import store, table
from tests.support import (
    assert_rows,
    get_physical_plan,
    collect_records,
    collect_sorted_tuples,
)

ZERO_WIDTH_NON_JOINER = "\N{ZERO WIDTH NON-JOINER}"


def test_reads_export_with_bom_and_single_answer_object(spark, tmp_path):
    export = [
        {
            "qid": 1,
            "comments": {"cbody": "سلام", "cdate": "2024-03-01 09:05", "cusername": ""},
        },
        {
            "qid": "2",
            "comments": [
                None,
                {"cdate": "2024-02-30 09:05"},
                {"cdate": "2024-03-01 09:05:07"},
            ],
        },
        {"qid": 3, "comments": None},
    ]
    (tmp_path / "export.json").write_text(
        json.dumps(export, indent=1, ensure_ascii=False), encoding="utf-8-sig"
    )
    assert collect_sorted_tuples(
        threads.answers(threads.read_threads(spark, str(tmp_path)))
    ) == [
        (1, 0, "سلام", "", datetime(2024, 3, 1, 9, 5, tzinfo=UTC)),
        (2, 1, "", "Unknown", None),
        (2, 2, "", "Unknown", datetime(2024, 3, 1, 9, 5, 7, tzinfo=UTC)),
    ]


def test_text_normalization(spark, tmp_path):
    cases = {
        "\N{ARABIC LETTER KAF}ِتاب\N{ARABIC LETTER YEH}": "کتابی",
        "خخخ، خخخخ مرسیییی مرسیها": "خنده، خ ممنون مرسیها",
        "Wooow!!! \U0001f600\U0001f600\U0001f600 good.": "Wow \U0001f600 good",
        f"و باغ{ZERO_WIDTH_NON_JOINER}ها\N{NO-BREAK SPACE}را\n\n\n{ZERO_WIDTH_NON_JOINER}ها؟": f"باغ {ZERO_WIDTH_NON_JOINER}ها",
        "ب" * 20_000: "ب",
        " ": "",
        None: None,
    }
    input_dir = store(
        spark,
        tmp_path,
        forum_questions=[{"qid": i, "qbody": body} for i, body in enumerate(cases)],
    )
    expected = [
        (i, text, None if text is None else len(text.split()))
        for i, text in enumerate(cases.values())
    ]
    assert (
        collect_sorted_tuples(queries.forum_text_normalization(spark, input_dir))
        == expected
    )


def test_normalization_accepts_custom_slang_and_stop_words(spark):
    words = wording.normalized_words(
        F.lit("thx for the cats"), {"thx": "thanks"}, ["the"], F.upper
    )
    assert spark.range(1).select(words).first()[0] == ["THANKS", "FOR", "CATS"]


def test_reports_handle_forum_without_answers(spark):
    questions = table(
        spark, schemas.FORUM_QUESTIONS_SCHEMA, [{"qid": 1, "comments": [None]}]
    )
    assert collect_sorted_tuples(threads.compute_engagement_stats(questions))[1:3] == [
        ("answer_words", 0, 0, 0, None, None),
        ("answers_per_question", 1, 1, 0, 0, 0),
    ]
    assert collect_sorted_tuples(threads.compute_posting_activity(questions)) == [
        (-1, *[None] * 7, 0)
    ]


@pytest.fixture(scope="module")
def indexed(spark, tmp_path_factory):
    index_dir = tmp_path_factory.mktemp("forum")
    bodies = [
        "Red bus",
        "red bus",
        "red red red apple pie",
        "bus " + "filler " * 50,
        "\U0001f600",
        " ",
        None,
        "green tea",
    ]
    (index_dir / "export.json").write_text(
        json.dumps([{"qid": i, "qbody": body} for i, body in enumerate(bodies)])
    )
    assert search.run_search_indexing(
        spark, f"{index_dir}/export.json", str(index_dir)
    ) == {"word_index": 11, "vectors": 6}
    return index_dir


def test_keyword_search_pushes_down_term_filter_and_supports_reranking(spark, indexed):
    query_texts = {1: "RED bus bus", 2: "absent"}
    hits = keyword_search(
        f"{indexed}/word_index",
        create_query_table(spark, query_texts),
        search.search_words,
    )
    assert collect_sorted_tuples(hits.drop("score")) == [
        (1, rank + 1, rank) for rank in range(4)
    ]
    assert "In(word" in get_physical_plan(hits)
    documents = search.to_documents(read_table(spark, f"{indexed}/vectors"))
    reranked_hits = rerank(hits, documents, query_texts, lambda _, text: F.length(text))
    assert [row[2] for row in collect_sorted_tuples(reranked_hits)] == [3, 2, 0, 1]


def test_semantic_search_returns_exact_nearest_neighbours(spark, indexed):
    vector_rows = collect_records(read_table(spark, f"{indexed}/vectors"))
    query_vector = HashingTextEncoder(1024)(["red bus"])[0].astype(np.float32)
    nearest = sorted(
        (np.linalg.norm(query_vector - np.array(row["embedding"])), row["qid"])
        for row in vector_rows
    )[:4]
    hits = collect_sorted_tuples(
        search.semantic_search(
            f"{indexed}/vectors", create_query_table(spark, {1: "red bus"}), 4
        ).select("rank", "distance", "qid")
    )
    assert np.array(hits)[:, 1:] == pytest.approx(np.array(nearest))
    assert [qid for _, _, qid in hits] == [0, 1, 2, 3]


def test_run_search_returns_results_for_every_method(spark, indexed):
    results = search.run_search(spark, str(indexed), "tea", k=1)
    assert results == {"keyword": [7], "reranked": [7], "semantic": [7]}


@pytest.mark.parametrize("few_words", [0, 100])
def test_search_quality_uses_latest_grades_for_existing_questions(
    spark, tmp_path, monkeypatch, few_words
):
    monkeypatch.setattr("tallyforge.operators.search.FEW_WORDS", few_words)
    questions = [
        {"qid": i, "qbody": body}
        for i, body in enumerate(["tea", "tea", "green tea", "coffee", None])
    ]
    grades = [
        ("tea tea", 0, 3),
        ("tea tea", 0, -1),
        ("tea tea", 1, 1),
        ("tea tea", 1, None),
        ("tea tea", 4, 3),
        ("tea tea", 99, 3),
        ("?", 3, 0),
    ]
    judgements = [
        dict(zip(("query_text", "qid", "grade"), row), judgement_id=i)
        for i, row in enumerate(grades)
    ]
    metrics = queries.forum_search_quality(
        spark,
        store(spark, tmp_path, forum_questions=questions, forum_relevance=judgements),
    )
    ndcg = 1 / (3 * np.log2(3) + 1)
    assert_rows(
        metrics.select(metrics.columns[:8]),
        [
            ("tea tea", 2, [0, 1, 2], 0.2, 0.5, ndcg, 0.5, 0.25),
            ("?", 0, [], 0, 0, 0, 0, 0.25),
        ],
    )
    assert_rows(
        metrics.filter("relevant_count > 0").select(metrics.columns[8:]),
        [([0, 1, 2, 3], 0.2, 0.5, ndcg, 0.5, 0.25)],
    )

"""The documents, low-quality texts and benchmark item in these tests are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyforge.llm.tables import SCHEMAS, read_corpus_table
from tallyforge.sources.tables import create_small_table
from tallyforge.workspace import stored
from tests.llm.corpus import add_conflicting_columns, documents, generate_text
from tests.support import assert_rows, collect_sorted_tuples

RNG = random.Random(1)
CLEAN_TEXTS = [generate_text(RNG, 30) for _ in range(40)]
ITEM = generate_text(RNG, 3)
FOOTER = "Printed on recycled electrons, all rights reserved."
TEXTS = dict(enumerate(CLEAN_TEXTS)) | {
    1: f"{CLEAN_TEXTS[1]}\n{FOOTER}",
    2: f"{CLEAN_TEXTS[2]}\n{FOOTER.replace('all', 'al')}",
    3: f"{CLEAN_TEXTS[3]} {ITEM} {generate_text(RNG, 5)}",
    50: CLEAN_TEXTS[10],
    51: f"{CLEAN_TEXTS[11]} {generate_text(RNG, 1)}",
    52: None,
    53: "",
    **{60 + i: generate_text(RNG, 30).replace(" ", "### ") for i in range(4)},
}
LABELS = [(doc_id, 1, 0) for doc_id in range(22)] + [(60, 0, 0), (61, 0, None)]


def write_corpus(spark, output_dir, texts, labels, benchmark_items):
    doc_rows = [
        (doc_id, text, None, "web", text and len(text) or None)
        for doc_id, text in texts.items()
    ]
    for name, rows in {
        "documents": doc_rows,
        "labels": labels,
        "benchmark": benchmark_items,
    }.items():
        create_small_table(spark, rows, SCHEMAS[name]).write.parquet(
            f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_corpus(
        spark, tmp_path_factory.mktemp("corpus"), TEXTS, LABELS, [(1, ITEM), (2, None)]
    )


def test_each_stage_drops_expected_documents_and_preserves_schema(spark, folder):
    docs_df, dropped_ids = (
        add_conflicting_columns(read_corpus_table(spark, folder, "documents")),
        {},
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = stored(stage(spark, docs_df, folder), name)
        assert (
            output_df.dtypes == docs_df.dtypes
            and output_df.filter(F.length("text") != F.col("n_chars")).isEmpty()
        )
        dropped_ids[name] = [
            doc_id
            for (doc_id,) in collect_sorted_tuples(
                docs_df.select("doc_id").exceptAll(output_df.select("doc_id"))
            )
        ]
        docs_df = output_df
    assert dropped_ids == {
        "quality": [60, 61, 62, 63],
        "line_dedup": [50],
        "near_dedup": [51],
        "decontamination": [3],
    }


def test_pipeline_outputs_tokenized_clean_texts(spark, folder):
    expected = {
        doc_id: TEXTS[doc_id] or "" for doc_id in [0, 1, *range(4, 40), 52, 53]
    } | {2: CLEAN_TEXTS[2]}
    assert_rows(
        corpus_pipeline.run(spark, folder)
        .filter("n_tokens = size(ids)")
        .select("doc_id", "text"),
        expected.items(),
    )


@pytest.mark.parametrize(
    ("name", "stage"), corpus_pipeline.STAGES, ids=dict(corpus_pipeline.STAGES)
)
def test_each_stage_preserves_clean_edge_case_rows(spark, folder, name, stage):
    rows = [
        (None, CLEAN_TEXTS[0]),
        (None, None),
        (1, CLEAN_TEXTS[1]),
        (1, CLEAN_TEXTS[1]),
        (2, ""),
        (3, generate_text(random.Random(2), 25_000)),
    ]
    expected = (
        [None, None, 1, 2, 3]
        if name == "near_dedup"
        else [doc_id for doc_id, _ in rows]
    )
    assert_rows(
        stage(spark, documents(spark, rows), folder).select("doc_id"), zip(expected)
    )


def test_handles_empty_tables(spark, tmp_path):
    assert_rows(
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, {}, [], [])), []
    )

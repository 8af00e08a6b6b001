import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tallyforge.llm import queries
from tallyforge.llm.quality import (
    fit_log_ratios,
    hashed_ngrams,
    importance_weights,
    flag_top_k,
    select_quality,
    with_gumbel_keys,
)
from tallyforge.llm.tables import read_corpus_table
from tallyforge.sources.tables import create_small_table
from tests.llm.corpus import documents, generate_text
from tests.support import assert_rows, data_dir, collect_sorted_tuples

LABELS_SCHEMA = "doc_id BIGINT, quality INT"


def test_importance_weights_match_reference_log_likelihood_ratios(spark):
    rng, num_buckets = random.Random(1), 64
    texts = [generate_text(rng, 3) for _ in range(20)] + ["", "one", "x x x x"]
    counts = np.array(
        [
            np.bincount(
                np.concatenate(hashed_ngrams(pa.array([t]), num_buckets)[0]),
                minlength=num_buckets,
            )
            for t in texts
        ]
    )
    raw_probs = (counts.sum(axis=0) + 1) / (counts.sum() + num_buckets)
    target_probs = (counts[:5].sum(axis=0) + num_buckets * raw_probs) / (
        counts[:5].sum() + num_buckets
    )
    df = documents(spark, enumerate(texts))
    weights_df = importance_weights(
        df, fit_log_ratios(df.filter("doc_id < 5"), df, num_buckets)
    )
    assert_rows(weights_df, enumerate(counts @ np.log(target_probs / raw_probs)))


def test_samples_rows_in_proportion_to_weights(either_plan):
    weights_df = either_plan.range(60_000).select(
        F.col("id").alias("doc_id"), (F.col("id") % 2 * math.log(3)).alias("log_weight")
    )
    flagged_df = flag_top_k(with_gumbel_keys(weights_df), 1_200)
    sample_counts = Counter(
        doc_id % 2
        for (doc_id,) in collect_sorted_tuples(
            flagged_df.filter("kept").select("doc_id")
        )
    )
    assert (
        sample_counts.total() == 1_200
        and 2.5 < sample_counts[1] / sample_counts[0] < 3.5
    )


def test_handles_edge_case_rows_and_missing_labels(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, "long text " * 200_000),
    ]
    assert_rows(
        select_quality(
            documents(spark, rows),
            create_small_table(spark, [(1, None)], LABELS_SCHEMA),
        ).select("doc_id", "log_weight", "kept"),
        [(doc_id, 0.0, True) for doc_id, _ in rows],
    )
    labels_df = create_small_table(
        spark, [(3, 1), (3, 1), (None, 1), (4, 0)], LABELS_SCHEMA
    )
    assert_rows(
        select_quality(documents(spark, rows[3:]), labels_df, 1)
        .filter("kept")
        .select("doc_id"),
        [(3,), (3,)],
    )
    assert (
        select_quality(documents(spark, rows[:3]), labels_df, 0)
        .filter("kept")
        .isEmpty()
    )
    assert_rows(select_quality(documents(spark, []), labels_df), [])


def test_quality_selection_generalizes_to_held_out_labels(spark):
    docs_df, labels_df = (
        read_corpus_table(spark, data_dir("sf0.1"), name)
        for name in ("documents", "labels")
    )
    selection_df = select_quality(docs_df, labels_df.filter("doc_id % 2 = 0")).join(
        labels_df.filter("doc_id % 2 = 1"), "doc_id"
    )
    retention_rates = dict(
        collect_sorted_tuples(
            selection_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int")))
        )
    )
    assert retention_rates[1] > 0.97 and retention_rates[0] < 0.15
    assert (
        queries.quality_selection(spark, data_dir("sf0.1")).count() == docs_df.count()
    )

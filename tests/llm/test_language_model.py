import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyarrow import fs

from tallyforge.llm import hash_arrays, queries
from tallyforge.llm.hash_arrays import ShardedHashTable
from tallyforge.llm.language_model import (
    load_language_model,
    score_texts,
    train_language_model,
)
from tallyforge.llm.tables import read_corpus_table
from tests.llm.corpus import documents, generate_text
from tests.support import assert_rows, data_dir, collect_records, collect_sorted_tuples


def tokens(text):
    return [*(text or "").encode().lower().split(), "end"]


class ReferenceKneserNeyModel:
    """Dictionary-based reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts, order):
        self.order = order
        self.unigrams = Counter(token for text in texts for token in tokens(text))
        ngram_counts = Counter()
        for text in texts:
            padded = ["start", *tokens(text)]
            for length in range(1, order + 1):
                ngram_counts.update(zip(*(padded[offset:] for offset in range(length))))
        del ngram_counts["start",]
        continuation_counts = Counter(ngram[1:] for ngram in ngram_counts)
        self.after = defaultdict(dict)
        self.having = Counter()
        for ngram, count in ngram_counts.items():
            count = (
                count
                if len(ngram) == order or ngram[0] == "start"
                else continuation_counts[ngram]
            )
            self.after[ngram[:-1]][ngram[-1]] = count
            self.having[len(ngram), count] += 1
        self.totals = {
            context: sum(counts.values()) for context, counts in self.after.items()
        }
        self.freed = {
            c: sum(self.discount(len(c) + 1, n) for n in counts.values())
            for c, counts in self.after.items()
        }

    def discount(self, length, count):
        n1, n2, n3, n4 = (self.having[length, k] for k in (1, 2, 3, 4))
        if n1 and n2 and n3 and n4:
            y = n1 / (n1 + 2 * n2)
            estimates = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
            if min(estimates) > 0:
                return [0, *estimates][min(count, 3)]
        return min(count, 3) / 2

    def probability(self, context, token):
        lower_order_prob = (
            self.probability(context[1:], token)
            if context
            else 1 / (len(self.unigrams) + 1)
        )
        if context not in self.totals:
            return lower_order_prob
        count = self.after[context].get(token, 0)
        return (
            count
            - self.discount(len(context) + 1, count)
            + self.freed[context] * lower_order_prob
        ) / self.totals[context]

    def scores(self, text):
        padded = ["start", *tokens(text)]
        smoothed_total = self.unigrams.total() + len(self.unigrams) + 1
        counts = [self.unigrams[token] for token in padded[1:]]
        probabilities = [
            self.probability(tuple(padded[max(i - self.order + 1, 0) : i]), padded[i])
            for i in range(1, len(padded))
        ]
        unigram_log_prob = sum(
            math.log10((count + 1) / smoothed_total) for count in counts
        )
        return (
            len(counts),
            sum(map(bool, counts)),
            unigram_log_prob,
            sum(map(math.log10, probabilities)),
        )


@pytest.mark.parametrize("order", [1, 2, 3, 5])
def test_scores_match_reference_model(spark, tmp_path, order):
    rng = random.Random(1)
    train_texts = [generate_text(rng, rng.randint(1, 9)) for _ in range(300)] + [
        None,
        "",
        "one",
        "one",
        "É\x0bé \xa0 end </s>",
    ]
    train_texts += train_texts[:30] + train_texts[:9] + train_texts[:3]
    train_language_model(
        documents(spark, enumerate(train_texts)),
        str(tmp_path),
        order,
        shard_entries=3_000,
    )
    rows = [
        *enumerate(
            train_texts[290:305]
            + [generate_text(rng, 5), "never seen", generate_text(rng, 3_000)]
        ),
        (None, "baba"),
        (0, train_texts[290]),
    ]
    reference_model = ReferenceKneserNeyModel(train_texts, order)
    scored_df = score_texts(documents(spark, rows), load_language_model(str(tmp_path)))
    assert_rows(
        scored_df.drop("perplexity"),
        [(doc_id, *reference_model.scores(text)) for doc_id, text in rows],
    )
    context = (b"baba", b"bade")[: order - 1]
    assert sum(
        reference_model.probability(context, token)
        for token in [*reference_model.unigrams, "unknown"]
    ) == pytest.approx(1)


def test_handles_empty_tables(spark, tmp_path):
    model = train_language_model(documents(spark, []), str(tmp_path))
    assert_rows(
        score_texts(documents(spark, [(1, "a b")]), model), [(1, 3, 0, 0.0, 0.0, 1.0)]
    )
    assert_rows(score_texts(documents(spark, []), model), [])


@pytest.mark.parametrize("mounted", [True, False])
def test_hash_table_returns_stored_values_and_zeros_for_missing_keys(
    tmp_path, monkeypatch, mounted
):
    if not mounted:
        remote_fs = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
        resolve_fs = hash_arrays.task_file_system
        monkeypatch.setattr(
            hash_arrays,
            "task_file_system",
            lambda uri: (
                (remote_fs, uri[8:]) if uri.startswith("store://") else resolve_fs(uri)
            ),
        )
    rng = np.random.default_rng(1)
    keys = rng.integers(0, 2**64, 40_000, np.uint64)
    values = rng.integers(1, 2**40, (20_000, 2))
    keys[:2] = 0, 2**64 - 1
    table = ShardedHashTable(str(tmp_path) if mounted else "store://table", 3, 2)
    order, shard_slices = table.by_shard(keys[:20_000])
    for shard, shard_slice in shard_slices:
        table.write_shard(shard, keys[order[shard_slice]], values[order[shard_slice]])
    assert np.array_equal(
        table.lookup(keys), np.vstack([values, np.zeros_like(values)])
    )


def test_held_out_documents_are_excluded_from_training_and_score_above_unigram_baseline(
    spark,
):
    texts = dict(
        collect_sorted_tuples(
            read_corpus_table(spark, data_dir("sf0.01"), "documents").select(
                "doc_id", "text"
            )
        )
    )
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    rows = collect_records(queries.language_model_scores(spark, data_dir("sf0.01")))
    assert (
        len(rows) == len(texts)
        and {row["doc_id"] for row in rows if row["held_out"]} == held_out_ids
    )
    assert {row["train_tokens"] for row in rows} == {
        sum(len(tokens(texts[doc_id])) for doc_id in texts.keys() - held_out_ids)
    }
    assert sum(row["score"] - row["base_score"] for row in rows if row["held_out"]) > 0

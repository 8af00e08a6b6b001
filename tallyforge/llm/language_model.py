"""Score texts with an interpolated modified Kneser-Ney model (Chen and Goodman, 1998).

Spark counts every n-gram in the corpus, without pruning, and its tasks write the model as sorted hash arrays to a
shared directory. Scoring needs no shuffle: workers memory-map the arrays, so all tasks on a node share one copy
in the page cache. Only a few aggregates are collected to the driver.
"""

import json
import math
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.llm.batches import Columns, map_texts, lengths_to_offsets
from tallyforge.llm.hash_arrays import ShardedHashTable
from tallyforge.llm.hashing import mix64
from tallyforge.llm.ngram_counts import (
    NUM_STATISTICS,
    padded,
    token_counts,
    tokenize,
    write_ngrams,
    write_vocabulary,
)
from tallyforge.sources.folders import task_file_system
from tallyforge.workspace import clean_up_shuffle_files, stored

ORDER = 3
SHARD_ENTRIES = 1_000_000
SCORE_CHUNK_BYTES = 3 * 2**20
# Discounts for counts of 0, 1, 2 and 3+, used when the corpus is too small to estimate them.
FALLBACK_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)
SCORES_SCHEMA = (
    "doc_id BIGINT, n_tokens BIGINT, n_known BIGINT, base_score DOUBLE, score DOUBLE"
)


@dataclass(frozen=True)
class LanguageModel:
    """Model metadata: storage location, corpus size (``tokens``), vocabulary size (``types``) and n-gram statistics."""

    folder: str
    order: int
    tokens: int
    types: int
    shard_entries: int
    tallies: list[list[int]]

    def vocabulary(self) -> ShardedHashTable:
        return ShardedHashTable(
            f"{self.folder}/vocabulary", math.ceil(self.types / SHARD_ENTRIES), 2
        )

    def tables(self) -> list[ShardedHashTable]:
        num_shards = self.tokens // self.shard_entries + 1
        widths = [NUM_STATISTICS] * (self.order - 1) + [1]
        return [
            ShardedHashTable(f"{self.folder}/{n}-grams", num_shards, width)
            for n, width in enumerate(widths, 1)
        ]

    def discounts(self, order: int) -> np.ndarray:
        """Return the discounts for n-grams of the given ``order`` with counts of 0, 1, 2 and 3+."""
        freqs = np.array(self.tallies[order - 1][:4], float)
        if not freqs.all():
            return np.array(FALLBACK_DISCOUNTS)
        counts = np.arange(1, 4)
        estimates = (
            counts
            - (counts + 1)
            * freqs[0]
            / (freqs[0] + 2 * freqs[1])
            * freqs[1:]
            / freqs[:-1]
        )
        return (
            np.append(0, estimates)
            if (estimates > 0).all()
            else np.array(FALLBACK_DISCOUNTS)
        )

    def empty_context(self) -> np.ndarray:
        n1, n2, *n3_plus, total = self.tallies[0]
        return np.array([[total, n1, n2, sum(n3_plus)]])


def train_language_model(
    documents: DataFrame,
    model_dir: str,
    order: int = ORDER,
    shard_entries: int = SHARD_ENTRIES,
) -> LanguageModel:
    """Train a model on the ``text`` column and save it to ``model_dir``, which must be accessible to every executor.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended to each text. Null text is
    treated as empty, and duplicate rows are counted each time. Empty input produces a model with an empty vocabulary.
    ``shard_entries`` limits how much each task aggregates; it does not affect the model.
    """
    counts = stored(token_counts(documents), "token-counts")
    num_tokens, vocab_size = counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
    ).first()
    model = LanguageModel(model_dir, order, num_tokens, vocab_size, shard_entries, [])
    write_vocabulary(counts, model.vocabulary())
    clean_up_shuffle_files(documents.sparkSession)
    model = replace(
        model, tallies=write_ngrams(documents, model.vocabulary(), model.tables())
    )
    fs, path = task_file_system(f"{model_dir}/model.json")
    with fs.open_output_stream(path) as metadata_file:
        metadata_file.write(json.dumps(asdict(model)).encode())
    return model


def load_language_model(model_dir: str) -> LanguageModel:
    fs, path = task_file_system(f"{model_dir}/model.json")
    with fs.open_input_stream(path) as metadata_file:
        return LanguageModel(**json.loads(metadata_file.read()) | {"folder": model_dir})


def _token_probabilities(
    model: LanguageModel,
    tables: list[ShardedHashTable],
    ids: np.ndarray,
    lengths: np.ndarray,
) -> np.ndarray:
    """Return each token's conditional probability, interpolating from a uniform distribution up through each order."""
    sequence, positions = padded(ids.astype(np.uint64), lengths, 1)
    probs = np.full(len(sequence), 1 / (model.types + 1))
    keys, context = np.zeros_like(sequence), model.empty_context()
    for order, table in enumerate(tables, 1):
        keys = mix64(np.roll(keys, 1) + sequence)
        if order == 1:
            encoded_keys = pa.array(keys).dictionary_encode()
            stats = table.lookup(encoded_keys.dictionary.to_numpy()).take(
                encoded_keys.indices, axis=0
            )
        else:
            stats = table.lookup(keys)
        # A context that crosses a start marker is not in any table, so its total is 0, like any unseen context.
        count, discounts, total = (
            stats[:, 0],
            model.discounts(order),
            np.roll(context[:, 0], 1),
        )
        backoff_mass = np.roll(
            sum(context[:, bucket] * discounts[bucket] for bucket in (1, 2, 3)), 1
        )
        np.divide(
            count - discounts[np.minimum(count, 3)] + backoff_mass * probs,
            total,
            probs,
            where=total > 0,
        )
        context = stats[:, 1:]
    return probs[positions]


def score_texts(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id, n_tokens, n_known, base_score, score, perplexity`` for each ``doc_id, text`` row.

    ``score`` is the log10 probability of the text including its end token; ``base_score`` is the same under an add-one
    smoothed unigram model. Out-of-vocabulary words share one token. Null or empty text has only the end token.
    Duplicate rows and null IDs are scored normally. Empty input returns an empty DataFrame.
    """
    vocabulary = model.vocabulary()
    tables = model.tables()

    def score_batch(piece: pa.RecordBatch) -> Columns:
        tokens, codes, lengths = tokenize(piece["text"])
        ids, counts = vocabulary.lookup(tokens).T
        starts = lengths_to_offsets(lengths)[:-1]
        unigram_log_probs = np.log10((counts + 1) / (model.tokens + model.types + 1))
        return {
            "doc_id": piece["doc_id"],
            "n_tokens": lengths,
            "n_known": np.add.reduceat((counts > 0)[codes], starts, dtype=np.int64),
            "base_score": np.add.reduceat(unigram_log_probs[codes], starts),
            "score": np.add.reduceat(
                np.log10(_token_probabilities(model, tables, ids[codes], lengths)),
                starts,
            ),
        }

    scores = map_texts(
        documents.select("doc_id", "text"),
        score_batch,
        SCORES_SCHEMA,
        piece_bytes=SCORE_CHUNK_BYTES,
    )
    return scores.withColumn(
        "perplexity", F.pow(F.lit(10), -F.col("score") / F.col("n_tokens"))
    )

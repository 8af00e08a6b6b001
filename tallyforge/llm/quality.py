"""Select documents that resemble a target corpus using importance resampling (Xie et al., 2023).

The target and raw corpora are each modelled as a bag of hashed n-grams. A document's importance weight is its
likelihood ratio under the two models. Taking the top k by log weight plus Gumbel noise samples without replacement
in proportion to the weights.
"""

from statistics import fmean

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.draws import SEED, uniform
from tallyforge.llm.batches import (
    Columns,
    map_texts,
    lengths_to_offsets,
    lengths_to_parent_indices,
)
from tallyforge.llm.hashing import hash_strings, mix64, split_words
from tallyforge.operators.ordering import with_position, with_running_totals
from tallyforge.operators.skew import broadcast_if_small
from tallyforge.workspace import materialize

NUM_BUCKETS = 2**14
COUNT_CHUNK_BYTES = 4 * 2**20


def hashed_ngrams(
    texts: pa.Array, num_buckets: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the hash buckets of three n-grams ending at each word, and the index of each word's text.

    The n-grams are the unigram, the bigram and the word-shape bigram. A shape encodes only a word's punctuation and
    whether it repeats the previous word, which detects junk text even if all its words are unseen.
    """
    split = split_words(texts)
    text_starts = lengths_to_offsets(split.lengths)[:-1][split.lengths > 0]

    def lag(values: np.ndarray) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[text_starts] = 0
        return shifted

    words = split.hashes()
    shapes = hash_strings(
        pc.replace_substring_regex(split.distinct, r"[\pL\pM\pN]+", " ")
    )[split.codes]
    shapes += words == lag(words)
    ngrams = words, mix64(mix64(lag(words)) + words), mix64(mix64(lag(shapes)) + shapes)
    return [
        (hashes % num_buckets).astype(np.intp) for hashes in ngrams
    ], lengths_to_parent_indices(split.lengths)


def ngram_counts(documents: DataFrame, num_buckets: int = NUM_BUCKETS) -> np.ndarray:
    """Count the n-grams in the ``text`` column by hash bucket."""

    def count_ngrams(batch: pa.RecordBatch) -> Columns:
        ngrams, _ = hashed_ngrams(batch["text"], num_buckets)
        counts = sum(
            np.bincount(bucket_ids, minlength=num_buckets) for bucket_ids in ngrams
        )
        return {"bucket": np.flatnonzero(counts), "ngrams": counts[counts > 0]}

    partial_counts = map_texts(
        documents.select("text"),
        count_ngrams,
        "bucket BIGINT, ngrams BIGINT",
        piece_bytes=COUNT_CHUNK_BYTES,
    )
    totals = (
        partial_counts.groupBy("bucket").agg(F.sum("ngrams").alias("ngrams")).toArrow()
    )
    return np.bincount(
        totals["bucket"].to_numpy(), totals["ngrams"].to_numpy(), num_buckets
    )


def fit_log_ratios(
    target: DataFrame, raw: DataFrame, num_buckets: int = NUM_BUCKETS
) -> np.ndarray:
    """Return the log ratio of target probability to raw probability for each bucket.

    The target model is smoothed towards the raw model, so an empty target gives all documents equal weight.
    """
    target_counts = ngram_counts(target, num_buckets)
    raw_counts = ngram_counts(raw, num_buckets)
    raw_model = (raw_counts + 1) / (raw_counts.sum() + num_buckets)
    target_model = (target_counts + num_buckets * raw_model) / (
        target_counts.sum() + num_buckets
    )
    return np.log(target_model / raw_model)


def importance_weights(documents: DataFrame, log_ratios: np.ndarray) -> DataFrame:
    """Compute ``doc_id, log_weight`` from each row's full text. A null or empty text has log weight 0."""

    def compute_weights(batch: pa.RecordBatch) -> Columns:
        ngrams, doc_idx = hashed_ngrams(batch["text"], len(log_ratios))
        word_log_ratios = sum(log_ratios[bucket_ids] for bucket_ids in ngrams)
        return {
            "doc_id": batch["doc_id"],
            "log_weight": np.bincount(doc_idx, word_log_ratios, batch.num_rows),
        }

    return map_texts(
        documents.select("doc_id", "text"),
        compute_weights,
        "doc_id BIGINT, log_weight DOUBLE",
    )


def with_gumbel_keys(weights: DataFrame, seed: int = SEED) -> DataFrame:
    """Add ``sampling_key`` to ``doc_id, log_weight``. The noise is hashed from the id, so retries are deterministic."""
    noise = -F.log(
        -F.log(F.greatest(uniform("doc_id", seed=f"gumbel {seed}"), F.lit(2.0**-53)))
    )
    return materialize(
        weights.select(
            "doc_id", "log_weight", (F.col("log_weight") + noise).alias("sampling_key")
        )
    )


def flag_top_k(scored_docs: DataFrame, k: int) -> DataFrame:
    """Add a ``kept`` flag for the top ``k`` sampling keys, including ties at the cutoff, using a distributed sort."""
    ranked = with_position(
        scored_docs.select("sampling_key"), [], [F.desc("sampling_key")]
    )
    cutoff = ranked.filter(F.col("position") < k).agg(F.min("sampling_key")).first()[0]
    return scored_docs.withColumn(
        "kept", F.lit(False) if cutoff is None else F.col("sampling_key") >= cutoff
    )


def best_sample_size(scored_docs: DataFrame, labels: DataFrame) -> int:
    """Return the k that maximizes the number of good minus bad labelled documents in the sample.

    The cutoff is midway between the keys of the last good document selected and the next bad one.
    """
    key = F.col("sampling_key")
    gain = F.sum(2 * F.col("quality") - 1).alias("gain")
    labelled_docs = scored_docs.join(
        labels.filter("quality IN (0, 1)").select("doc_id", "quality").distinct(),
        "doc_id",
    )
    gains = materialize(labelled_docs.groupBy(key).agg(gain))
    running_gains = with_running_totals(gains, [], [key.desc()], ["gain"]).filter(
        "running_gain > 0"
    )
    last_good_key = running_gains.agg(
        F.max_by(key, F.struct("running_gain", -key))
    ).first()[0]
    next_bad_key = (
        gains.filter(F.coalesce(key < last_good_key, F.lit(True)))
        .agg(F.max(key))
        .first()[0]
    )
    bounds = [bound for bound in (last_good_key, next_bad_key) if bound is not None]
    return (
        scored_docs.count()
        if next_bad_key is None
        else scored_docs.filter(key > fmean(bounds)).count()
    )


def select_quality(
    documents: DataFrame, labels: DataFrame, k: int | None = None, seed: int = SEED
) -> DataFrame:
    """Return ``doc_id, log_weight, sampling_key, kept`` for each ``doc_id, text`` row, flagging ``k`` rows as kept.

    The target corpus is the documents with ``quality`` 1 in ``labels``, and the raw corpus is all documents. ``k``
    defaults to :func:`best_sample_size`, which keeps everything if no document is labelled bad. Null labels are
    ignored. Texts are never truncated, and a null or empty text has log weight 0. Rows with a null id are weighted
    normally, duplicate rows are kept or rejected together, and empty input produces empty output.
    """
    target_ids = broadcast_if_small(labels.filter("quality = 1").select("doc_id"))
    texts = documents.select("doc_id", "text")
    log_ratios = fit_log_ratios(texts.join(target_ids, "doc_id", "left_semi"), texts)
    scored_docs = with_gumbel_keys(importance_weights(texts, log_ratios), seed)
    return flag_top_k(
        scored_docs, best_sample_size(scored_docs, labels) if k is None else k
    )

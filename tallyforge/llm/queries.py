"""Queries that run each corpus operator over its full input table."""

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.llm import bpe
from tallyforge.llm.decontamination import find_contamination
from tallyforge.llm.embedding_dedup import PStableLSH, find_near_duplicate_vectors
from tallyforge.llm.html_extraction import (
    extract_main_text,
    fit_token_weights,
    label_by_markup,
)
from tallyforge.llm.language_model import score_texts, train_language_model
from tallyforge.llm.line_dedup import dedup_lines
from tallyforge.llm.minhash_dedup import near_duplicate_groups
from tallyforge.llm.quality import select_quality
from tallyforge.llm.super_minhash import SimilarityConfig
from tallyforge.llm.tables import read_corpus_table
from tallyforge.llm.toxicity import fit_toxicity, score_toxicity
from tallyforge.llm.url_filter import (
    ALLOW,
    BLOCK,
    RULES_SCHEMA,
    extract_url_aliases,
    filter_urls,
)
from tallyforge.sources.tables import create_small_table
from tallyforge.workspace import new_scratch_dir

URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)


def _in_fold(fold: int, num_folds: int) -> Column:
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % num_folds == fold, F.lit(False)
    )


def _digest_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests = [
            hashlib.sha256(ids.values.to_numpy().astype(bpe.ID_TYPE)).hexdigest()
            for ids in batch["ids"]
        ]
        yield batch.set_column(
            batch.column_names.index("ids"), "ids_sha256", pa.array(digests)
        )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and the SHA-256 digests of its token ids and decoded text."""
    encoded = bpe.encode(
        read_corpus_table(spark, data_dir, "documents"),
        bpe.load_tokenizer(),
        round_trip=True,
    )
    token_stats = encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        "ids",
        F.sha2("text", 256).alias("decoded_sha256"),
    )
    return token_stats.mapInArrow(
        _digest_ids,
        "doc_id BIGINT, n_tokens BIGINT, ids_sha256 STRING, decoded_sha256 STRING",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by the longest rule matching its URL, falling back to its aliases."""
    pages = read_corpus_table(spark, data_dir, "pages")
    verdicts = filter_urls(
        pages,
        create_small_table(spark, URL_RULES, RULES_SCHEMA),
        extract_url_aliases(pages),
    )
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "blocked_alias"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained with one of five label folds held out."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(0, 5)
    model = fit_toxicity(
        documents, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight relative to those labelled good, and whether resampling keeps it."""
    return select_quality(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "labels"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of same-label embeddings at cosine similarity >= 0.93, with each vector's degree."""
    return find_near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), PStableLSH(threshold=0.93)
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's unigram and trigram log10 probability, with one of seven folds held out of training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(2, 7)
    model = train_language_model(
        documents.filter(~held_out), new_scratch_dir(spark, "language-model")
    )
    train_tokens = F.lit(model.tokens).cast("long").alias("train_tokens")
    return score_texts(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose three-word shingle sets have a Jaccard similarity of at least 85%."""
    return near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words=3, percent=85),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matched benchmark items and highest-containment item."""
    documents = read_corpus_table(spark, data_dir, "documents")
    pairs = find_contamination(
        documents, read_corpus_table(spark, data_dir, "benchmark")
    )
    leaks = pairs.groupBy("doc_id").agg(
        F.count("*").alias("n_items"),
        F.max("containment").alias("containment"),
        F.min_by("item_id", F.struct(-F.col("containment"), "item_id")).alias(
            "item_id"
        ),
    )
    leak_stats = (
        documents.select("doc_id").join(leaks, "doc_id", "left").fillna(0, "n_items")
    )
    return leak_stats.select(
        "doc_id",
        (F.col("n_items") > 0).alias("contaminated"),
        "n_items",
        "containment",
        "item_id",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using weights learned from pages whose markup identifies the main content."""
    pages = read_corpus_table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, fit_token_weights(label_by_markup(pages)))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines from each document that are within edit distance 2 of an earlier line in the corpus."""
    deduplicated = dedup_lines(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.select("document.doc_id", "text", "n_lines", "n_removed")

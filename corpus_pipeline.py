"""Corpus preprocessing pipeline: quality filtering, line and MinHash deduplication, decontamination, BPE tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``labels`` and ``benchmark`` tables. Every
stage except the last preserves the columns of ``docs``. The script takes that directory and an output path.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.llm import bpe
from tallyforge.llm.decontamination import find_contamination
from tallyforge.llm.line_dedup import dedup_lines
from tallyforge.llm.minhash_dedup import drop_near_duplicates
from tallyforge.llm.quality import select_quality
from tallyforge.llm.tables import read_corpus_table
from tallyforge.operators.skew import broadcast_if_small
from tallyforge.session import build_session
from tallyforge.sources.tables import write_table
from tallyforge.workspace import materialize, stored


def _exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    ids = broadcast_if_small(materialize(rejected.select("doc_id")))
    return (
        docs.select("doc_id", F.struct("*").alias("row"))
        .join(ids, "doc_id", "left_anti")
        .select("row.*")
    )


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by importance resampling towards those labelled high quality. Rows with a null id are kept."""
    return _exclude_documents(
        docs,
        select_quality(docs, read_corpus_table(spark, sf_dir, "labels")).filter(
            "NOT kept"
        ),
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines and update ``n_chars``. Drop documents that lose every line, but keep already empty ones."""
    cleaned = dedup_lines(docs).filter("n_removed = 0 OR n_removed < n_lines")
    document = F.col("document").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(
            F.col("document.n_chars")
        )
        document = document.withField("n_chars", n_chars)
    return cleaned.select(document.alias("row")).select("row.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first of each near-duplicate group (80% five-word shingle similarity). Texts with no words are kept."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing 80% of a benchmark item's five-word shingles. Rows with no id or text are kept."""
    return _exclude_documents(
        docs, find_contamination(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id, ids, text, n_tokens`` per row, with ``text`` decoded from the ids. Null text becomes empty."""
    return bpe.encode(docs, bpe.load_tokenizer(), round_trip=True).withColumn(
        "n_tokens", F.size("ids").cast("long")
    )


STAGES = [
    ("quality", keep_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    for name, stage in filter_stages:
        docs = stored(stage(spark, docs, sf_dir), name)
    return final_stage(spark, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_dir")
    parser.add_argument("output")
    arguments = parser.parse_args()
    print(
        write_table(
            run(build_session("corpus pipeline"), arguments.data_dir), arguments.output
        )
    )

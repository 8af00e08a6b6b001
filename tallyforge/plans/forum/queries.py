"""Forum queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyforge.operators.search import (
    keyword_search,
    rerank,
    create_query_table,
    write_inverted_index,
)
from tallyforge.plans.forum import threads, wording
from tallyforge.plans.forum.quality import run_search_quality
from tallyforge.plans.forum.search import (
    STANDARD_SEARCHES,
    to_documents,
    search_words,
    word_cosine,
)
from tallyforge.sources.tables import load_table, read_table, table_path
from tallyforge.workspace import new_scratch_dir


def _load_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "forum_questions")


def _run_keyword_search(documents: DataFrame) -> DataFrame:
    index_path = new_scratch_dir(documents.sparkSession, "word_index")
    write_inverted_index(documents, search_words, index_path)
    return keyword_search(
        index_path,
        create_query_table(documents.sparkSession, STANDARD_SEARCHES),
        search_words,
    )


def forum_text_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise character variants, elongation and slang in questions, and remove stop words and plural suffixes."""
    return wording.normalize_questions(_load_questions(spark, data_dir))


def forum_top_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent unigrams, bigrams and trigrams in questions and in answers."""
    return wording.top_ngrams(_load_questions(spark, data_dir))


def forum_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise question length, answer length and the number of answers per question."""
    return threads.compute_engagement_stats(_load_questions(spark, data_dir))


def forum_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten questions and the top ten users by answer count."""
    return threads.build_leaderboards(_load_questions(spark, data_dir))


def forum_posting_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count answers by hour of day and weekday."""
    return threads.compute_posting_activity(_load_questions(spark, data_dir))


def forum_keyword_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an inverted index and return the top five BM25 matches for each standard query."""
    return _run_keyword_search(
        to_documents(_load_questions(spark, data_dir))
    ).withColumnRenamed("id", "qid")


def forum_search_rerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerank the keyword hits for each standard query by cosine similarity of word counts."""
    documents = to_documents(_load_questions(spark, data_dir))
    return rerank(
        _run_keyword_search(documents), documents, STANDARD_SEARCHES, word_cosine
    ).withColumnRenamed("id", "qid")


def forum_search_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keyword and semantic search hits for each judged query, with their ranking metrics."""
    output = new_scratch_dir(spark, "search_quality")
    run_search_quality(
        spark,
        table_path(data_dir, "forum_questions"),
        table_path(data_dir, "forum_relevance"),
        output,
    )
    return read_table(spark, f"{output}/searches")

"""Keyword and semantic search over forum questions."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.functions.text import (
    LETTERS_OR_DIGITS,
    NON_SPACE,
    normalize_persian,
    or_empty,
    tokens,
)
from tallyforge.kernels.text_models import HashingTextEncoder
from tallyforge.operators.neighbours import search_vectors
from tallyforge.operators.python_steps import ModelLoader, score_batches
from tallyforge.operators.search import (
    word_count_cosine_similarity,
    keyword_search,
    rerank,
    create_query_table,
    write_inverted_index,
)
from tallyforge.plans.forum.threads import read_threads
from tallyforge.sources.tables import read_table, write_table
from tallyforge.workspace import materialize, spread

# Benchmark queries for monitoring search quality: garden, travel, bread, school and rent.
STANDARD_SEARCHES = {
    1: "باغ درخت",
    2: "سفر قطار",
    3: "نان تنور",
    4: "کتاب مدرسه",
    5: "اجاره همسایه",
}
DEFAULT_ENCODER = partial(HashingTextEncoder, 1024)
VECTOR_TABLE_SCHEMA = "qid BIGINT, qbody STRING, embedding ARRAY<FLOAT>"


def search_words(text: Column) -> Column:
    """Tokenise text for indexing and querying, normalising case and Persian character variants."""
    return tokens(F.lower(normalize_persian(or_empty(text))), LETTERS_OR_DIGITS)


def word_cosine(search: Column, text: Column) -> Column:
    """Compute the cosine similarity of word counts. This is the default scorer for reranking."""
    return word_count_cosine_similarity(search_words(search), search_words(text))


def to_documents(questions: DataFrame) -> DataFrame:
    return questions.select(F.col("qid").alias("id"), F.col("qbody").alias("text"))


def write_vector_table(
    questions: DataFrame, path: str, load_encoder: ModelLoader = DEFAULT_ENCODER
) -> int:
    """Embed the non-blank questions and overwrite the vector table."""
    non_blank = spread(
        questions.select("qid", "qbody").filter(F.col("qbody").rlike(NON_SPACE))
    )
    return write_table(
        score_batches(non_blank, load_encoder, {"embedding": ["qbody"]}, "FLOAT"), path
    )


def semantic_search(
    vectors_path: str,
    queries: DataFrame,
    k: int = 5,
    load_encoder: ModelLoader = DEFAULT_ENCODER,
) -> DataFrame:
    """Return the ``k`` nearest questions for each query. The encoder must match the one used to build the table."""
    spark = queries.sparkSession
    embedded = score_batches(queries, load_encoder, {"vector": ["search"]}, "FLOAT")
    query_vectors = materialize(
        embedded.withColumn("id", F.col("query_id").cast("bigint"))
    )
    question_vectors = read_table(spark, vectors_path, VECTOR_TABLE_SCHEMA).selectExpr(
        "qid AS id", "embedding AS vector"
    )
    hits = search_vectors(
        query_vectors, question_vectors, k, carry=["vector"]
    ).withColumnRenamed("vector", "embedding")
    results = hits.join(query_vectors, "id").withColumnsRenamed(
        {"neighbour_id": "qid", "vector": "query_embedding"}
    )
    return results.select(
        "query_id", "rank", "qid", "distance", "query_embedding", "embedding"
    )


def run_search_indexing(
    spark: SparkSession,
    threads: str,
    output: str,
    load_encoder: ModelLoader = DEFAULT_ENCODER,
) -> dict[str, int]:
    """Rebuild the inverted index and the vector table from the questions in JSON forum exports."""
    questions = materialize(read_threads(spark, threads).select("qid", "qbody"))
    return {
        "word_index": write_inverted_index(
            to_documents(questions), search_words, f"{output}/word_index"
        ),
        "vectors": write_vector_table(questions, f"{output}/vectors", load_encoder),
    }


def run_search(
    spark: SparkSession,
    indexes: str,
    text: str,
    k: int = 5,
    load_encoder: ModelLoader = DEFAULT_ENCODER,
) -> dict[str, list[int]]:
    """Run one query against the stored indexes and return the top question ids per method, in rank order."""
    queries = {1: text}
    vectors_path = f"{indexes}/vectors"
    queries_df = create_query_table(spark, queries)
    keyword_hits = materialize(
        keyword_search(f"{indexes}/word_index", queries_df, search_words, k)
    )
    documents = to_documents(read_table(spark, vectors_path, VECTOR_TABLE_SCHEMA))
    hits_by_method = {
        "keyword": keyword_hits,
        "reranked": rerank(keyword_hits, documents, queries, word_cosine),
        "semantic": semantic_search(
            vectors_path, queries_df, k, load_encoder
        ).withColumnRenamed("qid", "id"),
    }
    return {
        name: [hit.id for hit in hits.orderBy("rank").select("id").collect()]
        for name, hits in hits_by_method.items()
    }

"""BM25 keyword search (Robertson and Zaragoza, 2009) over a persisted inverted index, with result reranking.

Queries are a DataFrame of ``query_id`` and ``search``. A tokenizer converts a text column to an array of tokens.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyforge.functions.arrays import array_sum, empty_if_null
from tallyforge.functions.numbers import ratio_or_zero
from tallyforge.operators.ordering import top_k
from tallyforge.operators.skew import tiled_join
from tallyforge.sources.tables import read_table, create_small_table, write_table
from tallyforge.workspace import materialize, spread

SATURATION, LENGTH_WEIGHT = 1.2, 0.75
# Maximum number of query terms to push down as a filter on the postings scan.
FEW_WORDS = 10_000
POSTINGS_SCHEMA = "word STRING, id BIGINT, length INT, count BIGINT"
TOTALS_SCHEMA = "documents BIGINT, words BIGINT"

Tokenizer = Callable[[Column], Column]
PairScorer = Callable[[Column, Column], Column]


def create_query_table(spark: SparkSession, queries: Mapping[int, str]) -> DataFrame:
    return create_small_table(
        spark, queries.items(), "query_id INT, search STRING"
    ).coalesce(1)


def write_inverted_index(
    documents: DataFrame, tokenize: Tokenizer, index_path: str
) -> int:
    """Overwrite the inverted index for ``documents`` (``id``, ``text``) and return the number of postings.

    Postings are sorted by word across files, so a search can skip most row groups.
    """
    spark = documents.sparkSession
    tokenized = spread(documents).select("id", tokenize(F.col("text")).alias("words"))
    with_length = tokenized.withColumn("length", F.array_size("words"))
    postings = (
        with_length.select(F.explode("words").alias("word"), "id", "length")
        .groupBy("word", "id", "length")
        .count()
    )
    num_postings = write_table(postings.orderBy("word", "id"), f"{index_path}/postings")
    stored = read_table(spark, f"{index_path}/postings", POSTINGS_SCHEMA)
    totals = stored.agg(
        F.lit(documents.count()).cast("bigint").alias("documents"),
        F.sum("count").alias("words"),
    )
    write_table(totals, f"{index_path}/totals")
    return num_postings


def keyword_search(
    index_path: str, queries: DataFrame, tokenize: Tokenizer, k: int = 5
) -> DataFrame:
    """Return the top ``k`` documents per query as ``query_id, rank, id, score``, breaking near ties by lowest id."""
    spark = queries.sparkSession
    num_documents, num_tokens = read_table(
        spark, f"{index_path}/totals", TOTALS_SCHEMA
    ).first()
    terms = queries.select(
        "query_id", F.explode(F.array_distinct(tokenize(F.col("search")))).alias("word")
    )
    postings = read_table(spark, f"{index_path}/postings", POSTINGS_SCHEMA)
    pushdown_terms = [row.word for row in terms.limit(FEW_WORDS + 1).collect()]
    can_push_down = len(pushdown_terms) <= FEW_WORDS
    postings = (
        postings.where(F.col("word").isin(pushdown_terms))
        if can_push_down
        else postings
    )
    doc_freq = F.count("*")
    idf = postings.groupBy("word").agg(
        F.log1p((num_documents - doc_freq + 0.5) / (doc_freq + 0.5)).alias("rarity")
    )
    query_idf = (
        F.broadcast(terms.join(idf, "word"))
        if can_push_down
        else materialize(terms.join(idf, "word"))
    )
    matches = (
        postings.join(query_idf, "word")
        if can_push_down
        else tiled_join(postings, query_idf, ["word"])
    )
    length_norm = (
        1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") * num_documents / num_tokens
    )
    term_score = (
        F.col("rarity")
        * (SATURATION + 1)
        * F.col("count")
        / (F.col("count") + SATURATION * length_norm)
    )
    # Sum each document's few term scores in sorted order so that identical documents get exactly equal scores.
    scored = matches.groupBy("query_id", "id").agg(
        array_sum(F.sort_array(F.collect_list(term_score))).alias("score")
    )
    top_hits = top_k(scored, [F.round("score", 9).desc(), "id"], k, by=["query_id"])
    return top_hits.select("query_id", "rank", "id", "score")


def _sum_squared_counts(words: Column) -> Column:
    """Sum the squared word counts in one pass over the sorted words; a word's n-th occurrence adds 2n - 1."""

    def merge(acc: Column, word: Column) -> Column:
        increment = F.when(acc["word"] == word, acc["odd"] + 2).otherwise(1.0)
        return F.struct(
            word.alias("word"),
            increment.alias("odd"),
            (acc["total"] + increment).alias("total"),
        )

    initial = F.struct(
        F.lit(None).cast("string").alias("word"),
        F.lit(0.0).alias("odd"),
        F.lit(0.0).alias("total"),
    )
    return F.aggregate(F.sort_array(words), initial, merge)["total"]


def word_count_cosine_similarity(query_words: Column, text_words: Column) -> Column:
    """Return the cosine similarity of the word count vectors of a short query and a text; 0 if either is empty."""
    dot_product = array_sum(
        F.transform(
            query_words,
            lambda word: F.array_size(F.filter(text_words, lambda w: w == word)),
        )
    )
    return ratio_or_zero(
        dot_product,
        F.sqrt(_sum_squared_counts(query_words) * _sum_squared_counts(text_words)),
    )


def rerank(
    hits: DataFrame,
    documents: DataFrame,
    queries: Mapping[int, str],
    scorer: PairScorer,
) -> DataFrame:
    """Rerank a small set of :func:`keyword_search` hits by ``scorer(search, text)``; near ties keep their order.

    The scorer may be any expression, such as a pandas UDF wrapping a cross-encoder.
    """
    query_df = create_query_table(hits.sparkSession, queries)
    candidates = hits.withColumnRenamed("rank", "keyword_rank").join(
        query_df, "query_id"
    )
    scored = documents.join(F.broadcast(candidates), "id").select(
        "query_id",
        "id",
        "keyword_rank",
        scorer(F.col("search"), F.col("text")).alias("rerank_score"),
    )
    window = Window.partitionBy("query_id").orderBy(
        F.round("rerank_score", 9).desc(), "keyword_rank"
    )
    return scored.select(
        "query_id",
        F.row_number().over(window).alias("rank"),
        "id",
        "keyword_rank",
        "rerank_score",
    )


def compute_ranking_metrics(
    queries: DataFrame, hits: DataFrame, relevant: DataFrame, k: int = 5
) -> DataFrame:
    """Return each query's ranked ``hits``, ``relevant_count``, and precision, recall, NDCG and reciprocal rank at ``k``.

    ``hits`` has ``query_id, rank, id`` and ``relevant`` has ``query_id, id`` and a positive ``grade``. All four
    metrics are 0 for a query with no relevant hits.
    """
    dcg = F.sum(F.col("grade") / F.log2(F.col("rank") + 1))
    hit_stats = (
        hits.join(relevant, ["query_id", "id"], "left")
        .groupBy("query_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("rank", "id")))["id"].alias("hits"),
            F.count("grade").alias("relevant_hits"),
            dcg.alias("gain"),
            F.min(F.when(F.col("grade").isNotNull(), F.col("rank"))).alias(
                "first_rank"
            ),
        )
    )
    totals = relevant.groupBy("query_id").agg(F.count("*").alias("relevant_count"))
    idcg = (
        top_k(relevant, [F.desc("grade"), "id"], k, ["query_id"])
        .groupBy("query_id")
        .agg(dcg.alias("ideal_gain"))
    )
    metrics = {
        "precision": F.col("relevant_hits") / k,
        "recall": F.col("relevant_hits") / F.col("relevant_count"),
        "ndcg": F.col("gain") / F.col("ideal_gain"),
        "reciprocal_rank": 1 / F.col("first_rank"),
    }
    return (
        queries.join(hit_stats, "query_id", "left")
        .join(totals.join(idcg, "query_id"), "query_id", "left")
        .select(
            *queries.columns,
            F.coalesce("relevant_count", F.lit(0)).alias("relevant_count"),
            empty_if_null("hits").alias("hits"),
            *[
                F.coalesce(metric, F.lit(0.0)).alias(name)
                for name, metric in metrics.items()
            ],
        )
    )

"""Evaluation of keyword and semantic search against relevance judgements."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.operators.python_steps import ModelLoader
from tallyforge.operators.reshape import union_with_source_tag
from tallyforge.operators.search import (
    keyword_search,
    compute_ranking_metrics,
    write_inverted_index,
)
from tallyforge.plans.forum.search import (
    DEFAULT_ENCODER,
    to_documents,
    search_words,
    semantic_search,
    write_vector_table,
)
from tallyforge.sources import schemas
from tallyforge.sources.tables import read_table, write_table, write_and_reload
from tallyforge.workspace import map_values_concurrently, materialize

RANKING_METRICS = ("precision", "recall", "ndcg", "reciprocal_rank")
SEARCH_JOIN_KEYS = ["search", "relevant_count"]


def get_relevant_questions(judgements: DataFrame, questions: DataFrame) -> DataFrame:
    """Return ``query_id, id, grade`` for existing questions whose latest relevance grade for a query is positive."""
    latest_grades = (
        judgements.dropna(subset="grade")
        .groupBy("query_id", "qid")
        .agg(F.max_by("grade", "judgement_id").alias("grade"))
    )
    return (
        latest_grades.filter("grade > 0")
        .join(questions, "qid", "left_semi")
        .withColumnRenamed("qid", "id")
    )


def _join_search_metrics(
    metrics: dict[str, DataFrame], mrr: dict[str, float]
) -> DataFrame:
    def prefix_metrics(method: str) -> DataFrame:
        metric_columns = [
            F.col(name).alias(f"{method}_{name}") for name in ("hits", *RANKING_METRICS)
        ]
        return metrics[method].select(
            *SEARCH_JOIN_KEYS,
            *metric_columns,
            F.lit(mrr.get(method)).cast("double").alias(f"{method}_mrr"),
        )

    return (
        prefix_metrics("keyword")
        .join(prefix_metrics("semantic"), SEARCH_JOIN_KEYS)
        .withColumnRenamed("search", "query_text")
    )


def run_search_quality(
    spark: SparkSession,
    questions: str,
    judgements: str,
    output: str,
    k: int = 5,
    load_encoder: ModelLoader = DEFAULT_ENCODER,
) -> dict[str, int]:
    """Index Parquet questions, run each judged query with both methods, and write metrics per query and per method."""
    questions_df = read_table(spark, questions, schemas.FORUM_QUESTIONS_SCHEMA)
    judgements_df = read_table(
        spark, judgements, schemas.FORUM_RELEVANCE_SCHEMA
    ).withColumn("query_id", F.xxhash64("query_text"))
    queries = materialize(
        judgements_df.select("query_id", F.col("query_text").alias("search")).distinct()
    )
    relevant = materialize(get_relevant_questions(judgements_df, questions_df))

    def run_keyword_search() -> DataFrame:
        write_inverted_index(
            to_documents(questions_df), search_words, f"{output}/word_index"
        )
        return keyword_search(f"{output}/word_index", queries, search_words, k)

    def run_semantic_search() -> DataFrame:
        write_vector_table(questions_df, f"{output}/vectors", load_encoder)
        return semantic_search(
            f"{output}/vectors", queries, k, load_encoder
        ).withColumnRenamed("qid", "id")

    methods = {"keyword": run_keyword_search, "semantic": run_semantic_search}
    metrics = map_values_concurrently(
        spark,
        lambda search_fn: materialize(
            compute_ranking_metrics(queries, search_fn(), relevant, k)
        ),
        methods,
    )
    mean_metrics = (
        union_with_source_tag(metrics, "method")
        .groupBy("method")
        .agg(*[F.avg(name).alias(name) for name in RANKING_METRICS])
    )
    mean_metrics = write_and_reload(
        mean_metrics.withColumnRenamed("reciprocal_rank", "mrr"), f"{output}/methods"
    )
    mrr = dict(mean_metrics.select("method", "mrr").collect())
    return {
        "methods": len(mrr),
        "searches": write_table(
            _join_search_metrics(metrics, mrr), f"{output}/searches"
        ),
    }

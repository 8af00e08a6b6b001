"""Forum thread ingestion and activity metrics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.functions.text import NON_SPACE, or_empty
from tallyforge.functions.times import parse_utc_time, utc_date, utc_hour
from tallyforge.operators.ordering import top_k
from tallyforge.operators.quantiles import (
    quantile_from_frequencies,
    cumulative_frequencies,
)
from tallyforge.operators.reshape import melt, union_with_source_tag
from tallyforge.sources import schemas
from tallyforge.sources.tables import read_json, create_small_table

UNKNOWN_USER = "Unknown"
TIME_PATTERNS = ("yyyy-MM-dd HH:mm", "yyyy-MM-dd HH:mm:ss")
WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)
ALL_HOURS = -1


def read_threads(spark: SparkSession, path: str) -> DataFrame:
    """Read threads from JSON exports, where ids may be strings and ``comments`` may be an array or a single object."""
    raw_threads = read_json(spark, path, schemas.FORUM_EXPORT_SCHEMA)
    comment_array, single_comment = (
        F.col("comments").try_cast(dtype)
        for dtype in (schemas.FORUM_COMMENTS_TYPE, schemas.FORUM_COMMENT_TYPE)
    )
    comments = F.coalesce(comment_array, F.array_compact(F.array(single_comment)))
    return raw_threads.withColumns(
        {"qid": F.col("qid").cast("bigint"), "comments": comments}
    )


def answers(questions: DataFrame) -> DataFrame:
    """Explode comments into one row per answer. Local forum timestamps are treated as UTC without conversion."""
    comments = questions.select(
        "qid", F.posexplode("comments").alias("comment_pos", "comment")
    ).dropna(subset="comment")
    return comments.select(
        "qid",
        "comment_pos",
        or_empty("comment.cbody").alias("body"),
        F.coalesce("comment.cusername", F.lit(UNKNOWN_USER)).alias("username"),
        parse_utc_time(F.col("comment.cdate"), TIME_PATTERNS).alias("posted_at"),
    )


def _answer_count() -> Column:
    return F.coalesce(F.array_size(F.array_compact("comments")), F.lit(0)).cast(
        "bigint"
    )


def _text_length_columns(prefix: str, text: Column) -> dict[str, Column]:
    return {
        f"{prefix}_chars": F.length(text),
        f"{prefix}_words": F.regexp_count(text, F.lit(NON_SPACE)),
    }


def compute_engagement_stats(questions: DataFrame) -> DataFrame:
    """Compute summary statistics for question length, answer length and answers per question."""
    question_measures = _text_length_columns("question", or_empty("qbody")) | {
        "answers_per_question": _answer_count()
    }
    answer_measures = _text_length_columns("answer", F.col("body"))
    values = melt(questions.withColumns(question_measures), list(question_measures))
    values = values.unionByName(
        melt(answers(questions).withColumns(answer_measures), list(answer_measures))
    )
    frequency = F.col("frequency")
    is_zero = F.col("value") == 0
    summary = (
        cumulative_frequencies(values, "value", ["measure"])
        .groupBy("measure")
        .agg(
            F.sum(frequency).alias("n"),
            F.sum(F.when(is_zero, frequency)).alias("zero_count"),
            F.sum(F.when(~is_zero, frequency)).alias("nonzero_count"),
            (F.sum(frequency * F.col("value")) / F.sum(frequency)).alias("mean"),
            quantile_from_frequencies(0.5).alias("median"),
        )
    )
    measures = create_small_table(
        questions.sparkSession,
        zip(question_measures | answer_measures),
        "measure STRING",
    )
    return measures.join(summary, "measure", "left").fillna(
        0, ["n", "zero_count", "nonzero_count"]
    )


def build_leaderboards(questions: DataFrame, k: int = 10) -> DataFrame:
    """Build leaderboards of the top ``k`` questions (``thread``) and users (``user``) by answer count."""
    threads = questions.select("qid", _answer_count().alias("answer_count"))
    users = (
        answers(questions).groupBy("username").agg(F.count("*").alias("answer_count"))
    )
    count_desc = F.desc("answer_count")
    leaderboards = {
        "thread": top_k(threads, [count_desc, "qid"], k),
        "user": top_k(users, [count_desc, "username"], k),
    }
    return union_with_source_tag(leaderboards, "board").select(
        "board", "rank", "qid", "username", "answer_count"
    )


def compute_posting_activity(questions: DataFrame) -> DataFrame:
    """Pivot answer counts by hour and weekday. Hour -1 holds the all-day totals; cells with no answers are null."""
    posted_at = F.col("posted_at")
    hour = utc_hour(posted_at).alias("hour")
    weekday = F.weekday(utc_date(posted_at)).alias("weekday")
    counts = answers(questions).groupBy(hour, weekday).count()
    weekday_sums = [
        F.sum(F.when(F.col("weekday") == i, F.col("count"))).alias(name)
        for i, name in enumerate(WEEKDAYS)
    ]
    agg_exprs = [*weekday_sums, F.coalesce(F.sum("count"), F.lit(0)).alias("total")]
    valid_counts = counts.dropna()
    return (
        valid_counts.groupBy("hour")
        .agg(*agg_exprs)
        .unionByName(valid_counts.agg(F.lit(ALL_HOURS).alias("hour"), *agg_exprs))
    )

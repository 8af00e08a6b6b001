"""Feature engineering on the catalogue tables, producing one row per film."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.functions.arrays import array_sum
from tallyforge.functions.numbers import ordinal_encode
from tallyforge.functions.text import or_empty, strip, tokens
from tallyforge.kernels.text_models import HashingTextEncoder
from tallyforge.operators.encoding import clip_outliers, fit_standard_scaler
from tallyforge.operators.python_steps import ModelLoader, score_batches
from tallyforge.operators.text import tfidf, top_value_counts
from tallyforge.plans.films.catalogue import read_catalogue, run_catalogue_import
from tallyforge.sources.tables import read_table, write_csv, write_table
from tallyforge.workspace import map_concurrently, materialize, spread

# International age certificates by how restrictive they are: all ages, parental guidance, 12, 15, adults.
CERTIFICATE_RANKS = {
    0: ["G", "U", "ALL", "AL", "Genel İzleyici Kitlesi"],
    1: ["PG", "PG-13", "PG13", "PG12", "6", "6+", "7", "8", "T", "UA"],
    2: ["12", "12A", "12+", "12PG", "K12", "M/12", "PG-12"],
    3: [
        "14",
        "14+",
        "14A",
        "15",
        "15A",
        "15+",
        "M/14",
        "R",
        "R15+",
        "R-15",
        "B-15",
        "MA15+",
        "MA 15+",
        "K-16",
        "KT",
        "K-15",
        "15세 이상 관람가",
        "NC16",
    ],
    4: [
        "16",
        "16+",
        "M/16",
        "M18",
        "VM18",
        "R18",
        "R 18+",
        "R-18",
        "NC-17",
        "III",
        "N-18",
        "청소년 관람불가",
        "19",
        "21+",
        "18",
        "18+",
        "18A",
        "IIB",
        "C",
        "ITA",
    ],
}
UNKNOWN_CERTIFICATE = -1
KEYWORD_TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"
DEFAULT_ENCODER = partial(HashingTextEncoder, 384)


def encode_rating_and_certificate(
    movies: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Standardise the rating, filling nulls with 0, and ordinal-encode the age certificate."""
    return movies.select(
        "movie_id",
        F.coalesce(
            fit_standard_scaler(movies, ["rating"]).scaled("rating"), F.lit(0.0)
        ).alias("rating_scaled"),
        ordinal_encode(
            F.col("certification"), CERTIFICATE_RANKS, UNKNOWN_CERTIFICATE
        ).alias("certification_rank"),
        *passthrough_columns,
    )


def with_budget_ratio(movies: DataFrame) -> DataFrame:
    """Add the budget-to-revenue ratio, clipping outliers before standardising and filling nulls with 0."""
    ratio_column = "budget_revenue_ratio"
    ratio = F.when(F.col("revenue") == 0, 0.0).otherwise(
        F.try_divide("budget", "revenue")
    )
    clipped = clip_outliers(movies.withColumn(ratio_column, ratio), ratio_column)
    return (
        fit_standard_scaler(clipped, [ratio_column])
        .apply(clipped)
        .fillna({ratio_column: 0.0})
    )


def filter_top_credits(credits: DataFrame, column: str) -> DataFrame:
    """Return per-film credit counts for the 100 most frequent people in ``column``."""
    return top_value_counts(credits, "movie_id", column).toDF(
        "movie_id", "person", "person_rank", "credits"
    )


def compute_keyword_tfidf(keywords: DataFrame, column: str, films: int) -> DataFrame:
    """Compute TF-IDF weights for the terms in each film's distinct keywords."""
    distinct_keywords = keywords.select("movie_id", column).distinct()
    terms = distinct_keywords.select(
        "movie_id",
        F.explode(tokens(F.lower(column), KEYWORD_TOKEN_PATTERN)).alias("term"),
    )
    return tfidf(terms, "movie_id", films)


def _to_single_line(column: str) -> Column:
    return F.translate(strip(or_empty(column)), "\n", " ")


def _to_sparse_map(df: DataFrame, key: str, value: str) -> DataFrame:
    """Aggregate each film's rows into a sparse map. The map size is bounded by the vocabulary size."""
    return df.groupBy("movie_id").agg(
        F.map_from_entries(F.sort_array(F.collect_list(F.struct(key, value))))
    )


def _build_feature_tables(tables: Mapping[str, DataFrame]) -> list[DataFrame]:
    """Build one DataFrame per feature, keyed by ``movie_id``.

    The values collected per film are bounded in size because they all come from a single raw row.
    """
    film_count = tables["movies"].count()
    keywords = tables["movie_keywords"]
    reviews = F.sort_array(
        F.collect_list(F.struct("review_pos", _to_single_line("review").alias("text")))
    )
    genres = F.sort_array(F.collect_set(F.coalesce("genre", F.lit("unknown"))))
    builders = {
        "review_text": lambda: tables["movie_reviews"]
        .groupBy("movie_id")
        .agg(F.array_join(reviews["text"], " ")),
        "genres": lambda: tables["movie_genres"].groupBy("movie_id").agg(genres),
        "actors": lambda: _to_sparse_map(
            filter_top_credits(tables["movie_casts"], "cast"), "person", "credits"
        ),
        "directors": lambda: _to_sparse_map(
            filter_top_credits(tables["movie_directors"], "director"),
            "person",
            "credits",
        ),
        "normal_keywords": lambda: _to_sparse_map(
            compute_keyword_tfidf(keywords, "normal_keyword", film_count),
            "term",
            "weight",
        ),
        "tone_keywords": lambda: _to_sparse_map(
            compute_keyword_tfidf(keywords, "tone_keyword", film_count),
            "term",
            "weight",
        ),
    }
    return map_concurrently(
        keywords.sparkSession,
        lambda name: builders[name]().toDF("movie_id", name),
        builders,
    )


def film_features(
    tables: Mapping[str, DataFrame], load_encoder: ModelLoader = DEFAULT_ENCODER
) -> DataFrame:
    """Build scaled numeric features, cleaned text with embeddings, genres, and sparse credit and keyword maps."""
    films = encode_rating_and_certificate(
        with_budget_ratio(tables["movies"]), "budget_revenue_ratio", "overview"
    )
    films = films.withColumn("overview_text", _to_single_line("overview")).drop(
        "overview"
    )
    for feature_table in _build_feature_tables(tables):
        films = films.join(feature_table, "movie_id", "left")
    count_columns = {
        "actor_credits": array_sum(F.map_values("actors")),
        "director_credits": array_sum(F.map_values("directors")),
        "normal_terms": F.array_size(F.map_keys("normal_keywords")),
        "tone_terms": F.array_size(F.map_keys("tone_keywords")),
    }
    films = films.withColumns(
        {
            name: F.coalesce(count.cast("bigint"), F.lit(0))
            for name, count in count_columns.items()
        }
    )
    embedding_inputs = {
        "overview_embedding": ["overview_text"],
        "review_embedding": ["review_text"],
    }
    return score_batches(
        spread(materialize(films)), load_encoder, embedding_inputs, "FLOAT"
    )


def run_film_features(
    spark: SparkSession,
    films: str,
    catalogue: str,
    output: str,
    load_encoder: ModelLoader = DEFAULT_ENCODER,
) -> dict[str, int]:
    """Import a raw film CSV into the catalogue, then write the feature table as Parquet and as CSV."""
    row_counts = run_catalogue_import(spark, films, catalogue)
    features_path = f"{output}/film_features"
    row_counts["film_features"] = write_table(
        film_features(read_catalogue(spark, catalogue), load_encoder), features_path
    )
    write_csv(read_table(spark, features_path), f"{features_path}_csv")
    return row_counts

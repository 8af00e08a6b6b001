"""Extraction of raw film records and reviews from crawled pages.

Only the latest fetch of each required URL is parsed, producing a compact record. Links between listings, films,
reviews and reviewers are then resolved by joining those records on URL.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyforge.functions.arrays import empty_if_null
from tallyforge.operators.ordering import with_running_totals
from tallyforge.operators.python_steps import convert_rows
from tallyforge.operators.skew import (
    broadcast_if_small,
    find_hot_keys,
    lookup_join,
    tiled_join,
)
from tallyforge.plans.films.layout import (
    CARD_COLUMNS,
    FILM_COLUMNS,
    FILM_PAGE_SCHEMA,
    LIST_COLUMNS,
    LISTING_SCHEMA,
    REVIEW_PAGE_SCHEMA,
    read_film_page,
    read_listing_page,
    read_review_page,
)
from tallyforge.sources import schemas
from tallyforge.sources.folders import exists
from tallyforge.sources.tables import (
    serialize_nested_columns,
    read_csv,
    read_table,
    write_csv,
    write_table,
)
from tallyforge.workspace import map_concurrently, materialize, spread

MISSING = "N/A"
LISTING_URL_PATTERN = r"\A/movie/top-rated\?page=[0-9]+\z"
PAGINATED_URL_PATTERN = r"(?s)\A(.*)\?page=([1-9][0-9]{0,8})\z"


def _get_latest_fetches(pages: DataFrame) -> DataFrame:
    return pages.groupBy("url").agg(F.max("fetch_id").alias("fetch_id"))


def _parse_pages(
    pages: DataFrame,
    fetches: DataFrame,
    parser: Callable[[str | None], dict],
    schema: str,
) -> DataFrame:
    """Apply ``parser`` to the HTML of the given fetches, returning ``url`` and the parsed fields."""
    selected_pages = pages.join(
        broadcast_if_small(materialize(fetches.select("fetch_id"))),
        "fetch_id",
        "left_semi",
    )
    return materialize(
        convert_rows(
            spread(selected_pages.select("url", "html")), ["html"], parser, schema
        )
    )


def extract_films(pages: DataFrame) -> DataFrame:
    """Extract one raw record per card on each listing page, enriched from the film's detail page."""
    listing_pages = pages.filter(F.col("url").rlike(LISTING_URL_PATTERN))
    listings = _parse_pages(
        listing_pages,
        _get_latest_fetches(listing_pages),
        read_listing_page,
        LISTING_SCHEMA,
    )
    cards = listings.select(
        F.col("url").alias("listing_url"),
        F.posexplode("cards").alias("card_pos", "card"),
    )
    film_fetches = _get_latest_fetches(pages).join(
        cards.selectExpr("card.film_url AS url").distinct(), "url", "left_semi"
    )
    films = _parse_pages(
        pages, film_fetches, read_film_page, FILM_PAGE_SCHEMA
    ).withColumnRenamed("url", "film_url")
    return lookup_join(
        cards.select("listing_url", "card_pos", "card.*"), films, ["film_url"]
    ).select(
        "listing_url",
        "card_pos",
        *[
            F.coalesce(name, F.lit(MISSING)).alias(name)
            for name in CARD_COLUMNS + FILM_COLUMNS
        ],
        *[empty_if_null(name).alias(name) for name in LIST_COLUMNS],
    )


def _merge_paginated_reviews(records: DataFrame) -> DataFrame:
    """Return the reviews for each ``reviews_url``, numbered across pages and stopping at the first missing page."""
    pages = records.filter(
        F.col("url").rlike(PAGINATED_URL_PATTERN) & F.col("reviews").isNotNull()
    ).select(
        F.regexp_extract("url", PAGINATED_URL_PATTERN, 1).alias("reviews_url"),
        F.regexp_extract("url", PAGINATED_URL_PATTERN, 2).try_cast("int").alias("page"),
        F.lit(1).alias("pages"),
        F.array_size("reviews").alias("entries"),
        "reviews",
    )
    contiguous_pages = with_running_totals(
        pages, ["reviews_url"], ["page"], ["pages", "entries"]
    ).filter("running_pages = page")
    entries = contiguous_pages.select(
        "*", F.posexplode("reviews").alias("on_page", "entry")
    )
    position = (F.col("running_entries") - F.col("entries") + F.col("on_page")).cast(
        "int"
    )
    return materialize(
        entries.select("reviews_url", position.alias("review_pos"), "entry.*")
    )


def extract_reviews(pages: DataFrame) -> DataFrame:
    """Extract each film's reviews, with the full text if it was fetched and the reviewer's favourite genres."""
    records = _parse_pages(
        pages, _get_latest_fetches(pages), read_review_page, REVIEW_PAGE_SCHEMA
    )
    review_entries = _merge_paginated_reviews(records)
    reviews = tiled_join(
        review_entries,
        records.selectExpr("url AS film_url", "reviews_url").dropna(),
        ["reviews_url"],
    )
    for join_key, value_column in (
        ("full_text_url", "full_text"),
        ("writer_url", "most_watched_genres"),
    ):
        lookup = records.select(F.col("url").alias(join_key), value_column).dropna()
        reviews = lookup_join(
            reviews, lookup, [join_key], hot=find_hot_keys(review_entries, [join_key])
        )
    return reviews.select(
        "film_url",
        "review_pos",
        F.coalesce("writer", F.lit(MISSING)).alias("writer"),
        F.coalesce("score", F.lit(MISSING)).alias("score"),
        F.coalesce("full_text", "teaser").alias("review"),
        empty_if_null("most_watched_genres").alias("most_watched_genres"),
    )


def _serialize_review(
    writer: str, score: str, review: str | None, genres: list[str]
) -> dict:
    pairs = [genre.rpartition(":")[::2] for genre in genres]
    genre_counts = [
        (name, int(count) if count.isdecimal() else count) for name, count in pairs
    ]
    return {
        "literal": repr(
            {
                "writer": writer,
                "score": score,
                "review": review,
                "most_watched_genres": genre_counts,
            }
        )
    }


def extract_films_and_reviews(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the listed films, deduplicated by URL, and a DataFrame with one row per review.

    ``movie_id`` is a hash of the film's URL, so it is stable across crawls.
    """
    cards, reviews = map_concurrently(
        pages.sparkSession,
        lambda extract: extract(pages),
        [extract_films, extract_reviews],
    )
    first_card = F.min_by(
        F.struct(*cards.columns), F.struct("listing_url", "card_pos")
    ).alias("film")
    films = (
        cards.filter(F.col("film_url") != MISSING)
        .groupBy("film_url")
        .agg(first_card)
        .select("film.*")
    )
    return films.withColumn("movie_id", F.xxhash64("film_url")), reviews


def raw_films(pages: DataFrame) -> DataFrame:
    """Convert the crawl to the catalogue import format, with each film's reviews serialised into one column."""
    films, reviews = extract_films_and_reviews(pages)
    serialized = convert_rows(
        reviews,
        reviews.drop("film_url", "review_pos").columns,
        _serialize_review,
        "literal STRING",
    )
    ordered_reviews = F.array_join(
        F.sort_array(F.collect_list(F.struct("review_pos", "literal")))["literal"], ", "
    )
    reviews_by_film = serialized.groupBy("film_url").agg(
        F.format_string("[%s]", ordered_reviews).alias("reviews")
    )
    films_with_reviews = serialize_nested_columns(films).join(
        reviews_by_film, "film_url", "left"
    )
    return films_with_reviews.select(
        *StructType.fromDDL(schemas.RAW_FILMS_SCHEMA).names
    )


def read_film_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the records written by :func:`run_page_extraction`."""
    schema = f"listing_url STRING, card_pos INT, {schemas.fields(CARD_COLUMNS + FILM_COLUMNS + LIST_COLUMNS)}"
    records = read_csv(spark, path, schema, multi_line=True)
    return records.withColumns(
        {name: F.from_json(name, "ARRAY<STRING>") for name in LIST_COLUMNS}
    )


def run_page_extraction(spark: SparkSession, pages: str, output: str) -> int:
    """Incrementally append film records as CSV, skipping listing pages that are already in the output."""
    records = extract_films(read_table(spark, pages, schemas.FILM_PAGES_SCHEMA))
    if exists(spark, output):
        records = records.join(
            read_film_records(spark, output), "listing_url", "left_anti"
        )
    # Repartition so each listing page goes to one file and an interrupted run cannot leave it partially written.
    new_records = materialize(records.repartition("listing_url"))
    write_csv(new_records, output, append=True)
    return new_records.count()


def run_review_extraction(spark: SparkSession, pages: str, output: str) -> int:
    """Extract all reviews from the crawled pages and overwrite the output table."""
    return write_table(
        extract_reviews(read_table(spark, pages, schemas.FILM_PAGES_SCHEMA)), output
    )


def run_raw_film_export(spark: SparkSession, pages: str, output: str) -> None:
    """Export films and their reviews from crawled pages to the raw CSV used by the catalogue import."""
    write_csv(raw_films(read_table(spark, pages, schemas.FILM_PAGES_SCHEMA)), output)

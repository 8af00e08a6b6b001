"""Film catalogue queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.functions.numbers import to_number
from tallyforge.operators.reshape import union_with_source_tag
from tallyforge.plans.films import features, pages
from tallyforge.sources.tables import load_table, table_path
from tallyforge.workspace import map_values_concurrently, new_scratch_dir

ROLE_COLUMNS = {"actor": "cast_members", "director": "director"}


def film_page_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one raw record for each film card on the crawled listing pages."""
    output = new_scratch_dir(spark, "film_records")
    pages.run_page_extraction(spark, table_path(data_dir, "film_pages"), output)
    return pages.read_film_records(spark, output)


def film_review_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each film's reviews from the crawled pages, with full text and the reviewers' favourite genres."""
    return pages.extract_reviews(load_table(spark, data_dir, "film_pages"))

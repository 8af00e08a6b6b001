"""Schemas and reader for the corpus tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyforge.sources.schemas import EMBEDDINGS_SCHEMA
from tallyforge.sources.tables import read_table, table_path

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "benchmark": "item_id BIGINT, text STRING",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "embeddings": EMBEDDINGS_SCHEMA,
}


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table from ``data_dir`` with its declared schema."""
    return read_table(spark, table_path(data_dir, table_name), SCHEMAS[table_name])

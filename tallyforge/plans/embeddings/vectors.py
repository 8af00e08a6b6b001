"""Validation of stored embedding vectors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.arrays import is_valid_vector

DIMENSIONS = 64


def select_valid_vectors(
    embeddings: DataFrame, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Return ``id, vector, label`` for embeddings with exactly ``dimensions`` values, all finite."""
    valid_embeddings = embeddings.filter(
        is_valid_vector(F.col("embedding"), dimensions)
    )
    return valid_embeddings.select(
        F.col("vec_id").alias("id"), F.col("embedding").alias("vector"), "label"
    )

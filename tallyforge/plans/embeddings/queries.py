"""Embedding queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.operators.neighbours import AccuracyTarget
from tallyforge.operators.projection import fit_pca
from tallyforge.plans.embeddings.vectors import select_valid_vectors
from tallyforge.sources.tables import load_table


def embedding_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each embedding onto the first two principal components and report their explained variance."""
    vectors = select_valid_vectors(load_table(spark, data_dir, "embeddings"))
    pca = fit_pca(vectors, "vector")
    explained_variance = [
        F.lit(ratio).alias(f"explained_{i}") for i, ratio in enumerate(pca.explained, 1)
    ]
    return pca.project(vectors, "vector").select(
        F.col("id").alias("vec_id"), "pc1", "pc2", *explained_variance
    )

"""Synthetic minority oversampling (SMOTE; Chawla et al., 2002)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.draws import SEED, random_index, random_sort_key, uniform
from tallyforge.operators.neighbours import neighbours_among
from tallyforge.operators.ordering import with_position
from tallyforge.operators.skew import lookup_join
from tallyforge.sources.tables import create_small_table
from tallyforge.workspace import materialize

SYNTHETIC_SCHEMA = """
    synthetic_id BIGINT, label INT, source_id BIGINT, neighbour_id BIGINT, gap DOUBLE, values ARRAY<DOUBLE>
"""


def generate_smote_samples(df: DataFrame, k: int = 5, seed: int = SEED) -> DataFrame:
    """Generate enough rows to balance two classes by interpolating between minority rows and their neighbours.

    ``df`` has ``id``, ``label`` (0 or 1), the ``vector`` used for neighbour search and the ``values`` to interpolate.
    Source rows are used round-robin in random order, each paired with one of its ``k`` nearest minority neighbours.
    """
    spark = df.sparkSession
    counts = df.agg(*[F.count_if(F.col("label") == label) for label in (0, 1)]).first()
    minority_label = int(counts[1] < counts[0])
    num_minority = min(counts)
    num_synthetic = max(counts) - min(counts)
    if num_minority < 2 or not num_synthetic:
        return create_small_table(spark, [], SYNTHETIC_SCHEMA)

    minority = materialize(
        df.filter(F.col("label") == minority_label).select("id", "vector", "values")
    )
    sources = with_position(
        minority.selectExpr("id", "values AS start"),
        [],
        [random_sort_key("id", seed=seed), "id"],
    )
    neighbour_pairs = sources.join(
        neighbours_among(minority, k, carry=["values"]), "id"
    )
    samples = spark.range(1, num_synthetic + 1).select(
        F.col("id").alias("synthetic_id"),
        (F.col("id") % num_minority).alias("position"),
        (
            random_index(min(k, num_minority - 1), "id", seed=f"neighbour {seed}") + 1
        ).alias("rank"),
        uniform("id", seed=f"gap {seed}").alias("gap"),
    )
    return lookup_join(samples, neighbour_pairs, ["position", "rank"], "inner").select(
        "synthetic_id",
        F.lit(minority_label).alias("label"),
        F.col("id").alias("source_id"),
        "neighbour_id",
        "gap",
        F.zip_with(
            "start", "values", lambda start, end: start + F.col("gap") * (end - start)
        ).alias("values"),
    )

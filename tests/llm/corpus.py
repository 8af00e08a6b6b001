"""Synthetic text, table builders and brute-force connected components for the corpus tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.sources.tables import create_small_table

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu zé".split()
WORDS = [a + b + c for a in ["", *SYLLABLES] for b in SYLLABLES for c in SYLLABLES]
WORD_WEIGHTS = [1 / rank for rank in range(3, len(WORDS) + 3)]
# Names the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = (
    "band bands bucket component count document fingerprint group hash host ids kept key line lines log_weight n_lines "
    "node numbers original path place rank row rule score slice tile toxic version weight words"
).split()


def words(rng: random.Random, count: int) -> list[str]:
    return rng.choices(WORDS, WORD_WEIGHTS, k=count)


def generate_text(rng: random.Random, num_sentences: int) -> str:
    return " ".join(
        " ".join(words(rng, rng.randint(5, 12))).capitalize() + "."
        for _ in range(num_sentences)
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.lit("unrelated")
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        }
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a ``doc_id, text`` DataFrame with extra columns to catch column name collisions in operators."""
    return add_conflicting_columns(
        create_small_table(spark, rows, "doc_id BIGINT, text STRING")
    )


def label_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}

"""Exact, linearly interpolated quantiles.

Spark's ``percentile`` holds every distinct value of a group in one task's memory. This module instead counts
each value, ranks by cumulative frequency, and keeps only the two values adjacent to each target rank.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyforge.operators.ordering import with_running_totals
from tallyforge.operators.reshape import melt
from tallyforge.operators.skew import lookup_join
from tallyforge.workspace import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
MEDIAN = {"median": 0.5}


def cumulative_frequencies(
    df: DataFrame, column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return per-value, running and total ``frequency`` and ``mass`` (sum) of each group's distinct non-null values."""
    non_null = df.filter(F.col(column).isNotNull())
    counts = non_null.groupBy(*by, F.col(column).cast("double").alias("value")).agg(
        F.count("*").alias("frequency")
    )
    weighted = materialize(counts).withColumn(
        "mass", F.col("value") * F.col("frequency")
    )
    return with_running_totals(weighted, by, ["value"], ["frequency", "mass"])


def quantile_from_frequencies(probability: Column | float) -> Column:
    """Return an aggregate expression for one quantile over the output of :func:`cumulative_frequencies`."""
    # Round so that floating-point error cannot cause an integer rank to be missed.
    rank = F.round(probability * (F.col("total_frequency") - 1), 9)
    last_rank = F.col("running_frequency") - 1
    adjacent_value = F.when(
        (rank < last_rank + 1) & (rank > last_rank - F.col("frequency")), F.col("value")
    )
    lower = F.min(adjacent_value)
    upper = F.max(adjacent_value)
    return lower + (upper - lower) * (F.max(rank) % 1)


def quantiles_from_frequencies(probabilities: Mapping[str, float]) -> list[Column]:
    """Return one aliased :func:`quantile_from_frequencies` expression per entry in ``probabilities``."""
    return [
        quantile_from_frequencies(probability).alias(name)
        for name, probability in probabilities.items()
    ]


def quantiles(
    df: DataFrame,
    column: str,
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute quantiles for each group that has non-null values, with one column per entry in ``probabilities``."""
    return (
        cumulative_frequencies(df, column, by)
        .groupBy(*by)
        .agg(*quantiles_from_frequencies(probabilities))
    )


def percentiles(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per group and ``percent`` from 1 to 99, with its ``quantile``."""
    max_rank = F.greatest(F.col("total_frequency") - 1, F.lit(1))
    min_percent = F.floor(
        100 * (F.col("running_frequency") - F.col("frequency") - 1) / max_rank
    )
    max_percent = F.ceil(100 * F.col("running_frequency") / max_rank)
    percent = F.explode(F.sequence(min_percent.cast("int"), max_percent.cast("int")))
    points = (
        cumulative_frequencies(df, column, by)
        .withColumn("percent", percent)
        .filter(F.col("percent").between(1, 99))
    )
    return points.groupBy(*by, "percent").agg(
        quantile_from_frequencies(F.col("percent") / 100).alias("quantile")
    )


def compute_column_medians(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, float | None]:
    """Return the median of each column, or ``None`` for a column with no non-null values."""
    medians = dict(quantiles(melt(df, columns), "value", MEDIAN, ["measure"]).collect())
    return {name: medians.get(name) for name in columns}


def filter_below_quantile(
    df: DataFrame, column: str, probability: float = 0.99, by: Sequence[str] = ()
) -> DataFrame:
    """Keep rows where ``column`` is strictly below the given quantile of their group."""
    cutoffs = quantiles(df, column, {"cutoff": probability}, by)
    with_cutoff = (
        lookup_join(df, cutoffs, by)
        if by
        else df.withColumn("cutoff", cutoffs.scalar())
    )
    return with_cutoff.filter(F.col(column) < F.col("cutoff")).select(*df.columns)

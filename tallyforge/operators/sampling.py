"""Deterministic random splits, folds and samples that depend only on the seed and row keys."""

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.draws import SEED, random_index, random_sort_key, uniform
from tallyforge.operators.ordering import top_k, with_position
from tallyforge.operators.skew import find_hot_keys, lookup_join
from tallyforge.workspace import materialize

DEFAULT_NUM_FOLDS = 5


def _assign_split(fraction: Column, ratios: Mapping[str, float]) -> Column:
    *names, last_name = ratios
    upper_bounds = accumulate(ratios.values())
    return F.coalesce(
        *[F.when(fraction < bound, name) for name, bound in zip(names, upper_bounds)],
        F.lit(last_name),
    )


def random_split(
    keys: Sequence[str], ratios: Mapping[str, float], seed: int = SEED
) -> Column:
    """Return each row's split name. Requires no shuffle; split sizes match ``ratios`` in expectation."""
    return _assign_split(uniform(*keys, seed=seed), ratios)


def random_fold(
    keys: Sequence[str], num_folds: int = DEFAULT_NUM_FOLDS, seed: int = SEED
) -> Column:
    """Return a zero-based fold index, drawn independently of :func:`random_split`."""
    return random_index(num_folds, *keys, seed=f"fold {seed}").cast("int")


def stratified_split(
    df: DataFrame,
    key: str,
    label: str,
    ratios: Mapping[str, float],
    num_folds: int = DEFAULT_NUM_FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split`` and ``fold``. Per class, the sizes of each split and its folds are exact to within one row."""
    shuffled = with_position(df, [label], [random_sort_key(key, seed=seed), key])
    split = _assign_split((F.col("position") + 0.5) / F.col("group_size"), ratios)
    return shuffled.select(
        *df.columns,
        split.alias("split"),
        (F.col("position") % num_folds).cast("int").alias("fold"),
    )


def sample_rows(
    df: DataFrame,
    keys: Sequence[str],
    n: int,
    by: Sequence[str] = (),
    seed: int | str = SEED,
) -> DataFrame:
    """Sample up to ``n`` rows without replacement, overall or per group, adding ``draw`` rank and ``population`` size.

    Selects the rows with the smallest random values. Rows very unlikely to be selected are filtered out before the
    ranking shuffle, so each group's task receives little more than ``n`` rows regardless of the upstream task count.
    """
    if by:
        group_sizes = materialize(
            df.groupBy(F.struct(*by).alias("_group")).agg(
                F.count("*").alias("population")
            )
        )
        keyed = df.withColumn("_group", F.struct(*by))
        with_size = lookup_join(
            keyed,
            group_sizes,
            ["_group"],
            hot=find_hot_keys(group_sizes, ["_group"], "population"),
        )
    else:
        with_size = df.withColumn("population", F.lit(df.count()))
    randomized = with_size.withColumn("_luck", uniform(*keys, seed=seed))
    # The probability that this filter leaves fewer than n rows is below 1e-20.
    candidates = randomized.filter(
        F.col("_luck") * F.col("population") < n + 10 * math.sqrt(n) + 100
    )
    return top_k(candidates, ["_luck", *keys], n, by, rank="draw").select(
        *df.columns, "draw", "population"
    )

"""Deterministic pseudo-random values.

Each value is a hash of the seed and the row key, so it is unaffected by row order, partitioning or
task retries.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42


def random_sort_key(*keys: Column | str, seed: int | str = SEED) -> Column:
    """Return a 64-bit hash for sorting keys in pseudo-random order."""
    return F.xxhash64(F.lit(str(seed)), *keys)


def uniform(*keys: Column | str, seed: int | str = SEED) -> Column:
    """Return a uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(random_sort_key(*keys, seed=seed), 11) / float(2**53)


def random_index(
    n_choices: Column | int, *keys: Column | str, seed: int | str = SEED
) -> Column:
    """Return a pseudo-random integer from 0 to ``n_choices - 1``."""
    return F.pmod(random_sort_key(*keys, seed=seed), F.lit(n_choices))

"""Nearest neighbour search by Euclidean distance.

Queries and corpus both have a ``BIGINT id`` and an array column ``vector``. Results contain the query's ``id``, the
``neighbour_id``, their ``distance``, any corpus columns named in ``carry``, and a 1-based ``rank``.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.draws import random_sort_key
from tallyforge.kernels.vectors import as_matrix
from tallyforge.operators.ordering import top_k
from tallyforge.session import get_shuffle_partitions
from tallyforge.workspace import (
    map_concurrently,
    clean_up_shuffle_files,
    materialize,
    stored,
)

# Exact search broadcasts the queries to every task when there are at most this many.
SMALL_QUERY_COUNT = 1_000
TRIAL_QUERIES = 200
INITIAL_PROBES = 2
# Each probe replicates its query, so above this limit fall back to brute-force search, which needs no replication.
MAX_PROBES = 64
# With fewer cells than this, brute-force search of the corpus is cheap as well as exact.
MIN_CELLS = 64


def _mean_upper_bound(sample: np.ndarray) -> float:
    return min(sample.mean() + 3 * sample.std() / math.sqrt(len(sample)), sample.max())


@dataclass(frozen=True)
class AccuracyTarget:
    """The minimum ``recall`` (fraction of results no farther than their query's true k-th neighbour) and the maximum
    relative ``excess`` of the summed distances over the exact sum."""

    recall: float = 0.9
    excess: float | None = None

    def is_shown_by(self, approx: np.ndarray, exact: np.ndarray) -> bool:
        """Return whether the trial distances (one row per query) meet both bounds by three standard errors."""
        miss_rates = (approx > exact[:, -1:]).mean(axis=1)
        distance_errors = (approx - exact).mean(axis=1)
        within_tolerance = (
            self.excess is None
            or _mean_upper_bound(distance_errors) <= self.excess * exact.mean()
        )
        return within_tolerance and _mean_upper_bound(miss_rates) <= 1 - self.recall

import math

import numpy as np
import pytest

from tallyforge.llm.embedding_dedup import PStableLSH, find_near_duplicate_vectors
from tallyforge.sources.schemas import EMBEDDINGS_SCHEMA
from tallyforge.sources.tables import create_small_table
from tests.llm.corpus import add_conflicting_columns, label_connected_components
from tests.support import assert_rows, collect_sorted_tuples


def table(spark, rows):
    return add_conflicting_columns(create_small_table(spark, rows, EMBEDDINGS_SCHEMA))


def make_clustered_rows():
    """Generate embedding rows with loose clusters, one dense cluster and a group of exact duplicates.

    Vectors in the loose clusters have varying norms and many cosine similarities near the threshold.
    """
    rng = np.random.default_rng(1)
    centers = rng.normal(size=(42, 32))
    loose_clusters = np.repeat(centers[:40], 8, axis=0) + 0.27 * rng.normal(
        size=(320, 32)
    )
    dense_cluster = centers[40] + 0.05 * rng.normal(size=(90, 32))
    vectors = np.vstack(
        [
            loose_clusters * rng.uniform(0.1, 9, (320, 1)),
            dense_cluster,
            np.tile(dense_cluster[0], (60, 1)),
        ]
    ).astype(np.float32)
    return [
        (int(vector_id), vector.tolist(), int(vector_id % 2))
        for vector_id, vector in zip(rng.permutation(len(vectors)), vectors)
    ]


def brute_force_dedup(rows):
    ids, vectors, labels = map(np.array, zip(*rows))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & (ids[:, None] != ids)
    )
    components = label_connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    return sorted(
        (i, degree, components[i], components[i] == i)
        for i, degree in zip(ids.tolist(), adjacency.sum(axis=1).tolist())
    )


@pytest.mark.parametrize("tile_vectors", [1_000, 20])
def test_matches_brute_force_with_enough_hash_tables(either_plan, tile_vectors):
    rows = make_clustered_rows()
    high_recall_lsh = PStableLSH(projections=3, miss_rate=1e-7)
    assert_rows(
        find_near_duplicate_vectors(
            table(either_plan, rows), high_recall_lsh, tile_vectors
        ),
        brute_force_dedup(rows),
    )


def test_default_lsh_has_high_recall_and_no_false_positives_near_threshold(spark):
    rows = make_clustered_rows()[:320]
    actual_degrees, exact_degrees = (
        np.array(result)[:, 1]
        for result in (
            collect_sorted_tuples(find_near_duplicate_vectors(table(spark, rows))),
            brute_force_dedup(rows),
        )
    )
    assert (
        actual_degrees <= exact_degrees
    ).all() and actual_degrees.sum() >= 0.97 * exact_degrees.sum() > 200


def test_invalid_or_incomparable_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [-math.inf, 1.0],
    ]
    rows = [
        (vector_id, vector, 1)
        for vector_id, vector in enumerate(invalid_vectors + invalid_vectors)
    ]
    rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0], 2),
        (23, [1.0, 2.0, 0.0], 1),
        (None, [1.0, 2.0], 1),
    ]
    duplicate_rows = [(30, [1.0, 2.0], 1), (30, [1.0, 2.0], 1), (31, [1e-30, 2e-30], 1)]
    expected = [(row[0], 0, row[0], True) for row in rows] + [
        (30, 1, 30, True),
        (30, 1, 30, True),
        (31, 1, 30, False),
    ]
    assert_rows(
        find_near_duplicate_vectors(table(spark, rows + duplicate_rows)), expected
    )
    assert_rows(find_near_duplicate_vectors(table(spark, [])), [])

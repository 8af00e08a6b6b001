import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyforge.kernels.clusters import component_labels
from tallyforge.plans.embeddings import queries
from tallyforge.sources.tables import create_small_table
from tests import brute_force
from tests.builders import store
from tests.support import collect_sorted_tuples


def points(spark, vectors):
    return create_small_table(
        spark, enumerate(vectors), "id BIGINT, vector ARRAY<DOUBLE>"
    )


def make_blobs(sizes, seed=0):
    rng = np.random.default_rng(seed)
    centres = [(0, 0), (9, 0), (4, 8), (20, 20)]
    vectors = np.vstack(
        [rng.normal(centre, 1, (size, 2)) for centre, size in zip(centres, sizes)]
    )
    return vectors, np.repeat(range(len(sizes)), sizes)


@pytest.fixture(scope="module")
def embeddings(spark, tmp_path_factory):
    vectors = (
        np.random.default_rng(5).normal(size=(700, 64)) * np.linspace(2, 1, 64) + 3
    ).astype(np.float32)
    vectors[1] = vectors[0]
    invalid_vectors = [None, [1.0], [float("nan")] * 64, [None] * 64]
    rows = [
        {"vec_id": i, "embedding": vector}
        for i, vector in enumerate([*vectors.tolist(), *invalid_vectors])
    ]
    return store(
        spark, tmp_path_factory.mktemp("embeddings"), embeddings=rows
    ), vectors.astype(float)


def test_principal_components_match_numpy(spark, embeddings):
    data_dir, vectors = embeddings
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(vectors.T))
    top_components = np.column_stack(
        [axis * np.sign(axis[np.abs(axis).argmax()]) for axis in eigenvectors.T[:-3:-1]]
    )
    actual = np.array(collect_sorted_tuples(queries.embedding_pca(spark, data_dir)))
    assert actual[:, 1:3] == pytest.approx(
        (vectors - vectors.mean(axis=0)) @ top_components, abs=1e-8
    )
    assert actual[0, 3:] == pytest.approx(eigenvalues[:-3:-1] / eigenvalues.sum())


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(0, 24), st.integers(0, 24)), max_size=40))
def test_connected_components_are_labelled_by_min_node_id(edges):
    labels = component_labels(25, *np.array(edges, int).reshape(-1, 2).T)
    for component in brute_force.connected_components(
        range(25), lambda a, b: (a, b) in edges or (b, a) in edges
    ):
        assert set(labels[component]) == {component[0]}

"""Dense vector operations on a single batch."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_CELLS = 500_000
POINT_GROUPS = 256


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length arrays to a float64 matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return (
        vectors.flatten()
        .to_numpy(zero_copy_only=False)
        .astype(float)
        .reshape(len(vectors), -1)
    )


def row_blocks(n_rows: int, n_cols: int) -> Iterator[slice]:
    """Yield row slices that split an ``n_rows`` by ``n_cols`` matrix into blocks that fit in the CPU cache."""
    step = max(1, BLOCK_CELLS // n_cols)
    return (slice(start, start + step) for start in range(0, n_rows, step))


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return pairwise squared Euclidean distances with shape ``(len(a), len(b))``."""
    sq_distances = a @ (-2 * b.T)
    sq_distances += (a * a).sum(axis=1)[:, None]
    sq_distances += (b * b).sum(axis=1)
    return np.maximum(sq_distances, 0, out=sq_distances)


def nearest_centre(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centre, breaking ties by lowest index."""
    offsets = (centres * centres).sum(axis=1) / 2
    blocks = row_blocks(len(points), len(centres))
    return np.concatenate(
        [(points[block] @ centres.T - offsets).argmax(axis=1) for block in blocks]
    )


def refine_centres(points: np.ndarray, centres: np.ndarray, passes: int) -> np.ndarray:
    """Run Lloyd's k-means iterations from the given centres, dropping empty clusters."""
    coords = np.ascontiguousarray(points.T)
    for _ in range(passes):
        labels = nearest_centre(points, centres)
        sizes = np.bincount(labels)
        sums = np.column_stack([np.bincount(labels, coord) for coord in coords])
        previous = centres
        centres = sums[sizes > 0] / sizes[sizes > 0, None]
        if np.array_equal(previous, centres):
            break
    return centres


def distance_error_bound(a: np.ndarray, b: np.ndarray) -> float:
    """Return an upper bound on the floating-point error of :func:`squared_distances`."""
    return 1e-12 * ((a * a).sum(axis=1).max() + (b * b).sum(axis=1).max())


def k_nearest_neighbours(
    queries: np.ndarray, points: np.ndarray, point_ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query indices, point indices and distances for the ``k`` nearest neighbours of each query.

    Candidates are selected with a matrix product. Their distances are then computed directly, so identical points
    tie exactly. Ties are broken by lowest id.
    """
    k = min(k, len(points))
    tolerance = distance_error_bound(queries, points)
    results = []
    # The product gives squared distances minus the query's squared norm, which does not affect the ranking.
    augmented = np.column_stack([queries, np.ones(len(queries))])
    weights = np.vstack([-2 * points.T, (points * points).sum(axis=1)])
    n_groups = min(len(points), max(POINT_GROUPS, k))
    blocks = list(row_blocks(len(queries), len(points)))
    buffer = np.empty((len(augmented[blocks[0]]), len(points)))
    for block in blocks:
        scores = np.matmul(
            augmented[block], weights, out=buffer[: len(augmented[block])]
        )
        # Group minima come from distinct points, so the k-th smallest is an upper bound for the k-th neighbour.
        group_minima = (
            scores[:, : len(points) // n_groups * n_groups]
            .reshape(len(scores), -1, n_groups)
            .min(axis=1)
        )
        threshold = np.partition(group_minima, k - 1, axis=1)[:, k - 1]
        query_idx, point_idx = np.divmod(
            np.flatnonzero(scores <= threshold[:, None] + tolerance), len(points)
        )
        distances = np.linalg.norm(
            queries[block][query_idx] - points[point_idx], axis=1
        )
        rank = np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
        top_k = np.lexsort((point_ids[point_idx], distances, query_idx))[rank < k]
        results.append(
            (query_idx[top_k] + block.start, point_idx[top_k], distances[top_k])
        )
    return tuple(map(np.concatenate, zip(*results)))

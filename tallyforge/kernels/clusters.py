"""Clustering routines for arrays of bounded size."""

from collections.abc import Sequence

import numpy as np

from tallyforge.kernels.vectors import squared_distances


def component_labels(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each zero-based node with the smallest node in its connected component, given edges ``src[i] - dst[i]``."""
    root = np.arange(n_nodes)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        src, dst = root[src], root[dst]
        cross_edges = np.flatnonzero(src != dst)
        src, dst = src[cross_edges], dst[cross_edges]
    return root


def dbscan_labels(
    density: np.ndarray,
    min_points: Sequence[int],
    root: np.ndarray,
    src: np.ndarray,
    dst: np.ndarray,
) -> dict[int, np.ndarray]:
    """Return DBSCAN labels (-1 for noise) for each ``min_points`` threshold, given each node's ``density``.

    ``root`` maps nodes known to be connected at every threshold to the smallest of them, and ``src[i] - dst[i]`` are
    the neighbour pairs of the roots. A cluster's label is its smallest core node, and a border node takes the smallest
    adjacent cluster label. Thresholds are processed in descending order, each reusing the previous clusters.
    """
    n_nodes = len(density)
    labels_by_threshold = {}
    n_core = 0
    labels = np.full(len(density), -1)
    src, dst = np.where(density[src] >= density[dst], [src, dst], [dst, src])
    for threshold in sorted(min_points, reverse=True):
        is_core = density >= threshold
        if np.count_nonzero(is_core) > n_core:
            is_core_edge = is_core[dst]
            n_core = np.count_nonzero(is_core)
            root = component_labels(
                n_nodes, root[src[is_core_edge]], root[dst[is_core_edge]]
            )[root]
            src, dst = src[~is_core_edge], dst[~is_core_edge]
            labels = np.where(is_core, root, n_nodes)
            is_border_edge = is_core[src]
            np.minimum.at(labels, dst[is_border_edge], root[src[is_border_edge]])
            labels[labels == n_nodes] = -1
        labels_by_threshold[threshold] = labels
    return labels_by_threshold


def silhouette_scores(
    distance_sums: np.ndarray, sizes: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Compute silhouette scores from point-to-cluster distance sums and cluster ``sizes``; NaN for a single cluster."""
    if len(sizes) < 2:
        return np.full(len(labels), np.nan)
    point_idx = np.arange(len(labels))
    means = distance_sums / sizes
    means[point_idx, labels] = np.inf
    intra = distance_sums[point_idx, labels] / np.maximum(sizes[labels] - 1, 1)
    inter = means.min(axis=1)
    scale = np.maximum(intra, inter)
    return np.divide(
        inter - intra,
        scale,
        out=np.zeros(len(labels)),
        where=(sizes[labels] > 1) & (scale > 1e-7),
    )


def kmeans_plus_plus(points: np.ndarray, k: int, seed: int = 0) -> np.ndarray:
    """Sample up to ``k`` distinct centres, weighted by squared distance to the nearest chosen centre (k-means++)."""
    rng = np.random.default_rng(seed)
    weights = np.ones(len(points))
    centre_idx = []
    coords = np.ascontiguousarray(points.T)
    while len(centre_idx) < k and weights.any():
        centre_idx.append(rng.choice(len(points), p=weights / weights.sum()))
        sq_distances = np.square(coords - coords[:, centre_idx[-1:]]).sum(axis=0)
        weights = (
            np.minimum(weights, sq_distances) if len(centre_idx) > 1 else sq_distances
        )
    return points[centre_idx]


def ward_levels(
    centres: np.ndarray, sizes: np.ndarray, cluster_counts: Sequence[int]
) -> np.ndarray:
    """Merge weighted centres using Ward linkage. Row i holds centre i's label for each of ``cluster_counts``."""
    non_empty = sizes > 0
    labels = np.maximum(np.cumsum(non_empty) - 1, 0)
    centres = centres[non_empty]
    sizes = sizes[non_empty].astype(float)
    levels = dict.fromkeys(cluster_counts, labels)
    while len(sizes) > min(cluster_counts):
        cost = (
            squared_distances(centres, centres)
            * np.outer(sizes, sizes)
            / np.add.outer(sizes, sizes)
        )
        cost[np.tril_indices(len(sizes))] = np.inf
        target, source = pair = list(np.unravel_index(cost.argmin(), cost.shape))
        centres[target], sizes[target] = (
            np.average(centres[pair], axis=0, weights=sizes[pair]),
            sizes[pair].sum(),
        )
        centres = np.delete(centres, source, axis=0)
        sizes = np.delete(sizes, source)
        labels = np.where(labels == source, target, labels - (labels > source))
        levels[len(sizes)] = labels
    return np.column_stack([levels[k] for k in cluster_counts])

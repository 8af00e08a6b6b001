"""Brute-force reference implementations for verifying library results on small inputs."""

from collections.abc import Callable, Iterable

import numpy as np


def pairwise_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.array([np.linalg.norm(b - point, axis=1) for point in a])


def standardize(points: np.ndarray) -> np.ndarray:
    return (points - points.mean(axis=0)) / np.where(
        np.ptp(points, axis=0) > 0, points.std(axis=0), 1
    )


def silhouette_scores(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    scores = []
    for label, distances in zip(labels, pairwise_distances(points, points)):
        num_peers = (labels == label).sum() - 1
        intra_dist = distances[labels == label].sum() / max(num_peers, 1)
        inter_dist = min(
            distances[labels == other_label].mean()
            for other_label in np.unique(labels)
            if other_label != label
        )
        scores.append(
            (inter_dist - intra_dist) / max(intra_dist, inter_dist)
            if num_peers and max(intra_dist, inter_dist)
            else 0.0
        )
    return np.array(scores)


def connected_components(
    nodes: Iterable, has_edge: Callable[[object, object], bool]
) -> list[list]:
    unvisited, components = list(nodes), []
    while unvisited:
        component = [unvisited.pop(0)]
        for member in component:
            neighbors = [node for node in unvisited if has_edge(member, node)]
            component += neighbors
            unvisited = [node for node in unvisited if node not in neighbors]
        components.append(sorted(component))
    return components


def roc_auc(labels: Iterable[int], scores: Iterable[float]) -> float:
    labels = np.array(list(labels))
    scores = np.array(list(scores))
    return float(
        (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2
    )


def student_t_p_value(t: float, dof: int) -> float:
    """Compute the two-sided p-value by integrating the density, a power of cos(a) under t = sqrt(dof) tan(a)."""

    def integrate_tail(start_angle: float) -> float:
        angles = np.linspace(start_angle, np.pi / 2, 400_001)
        return np.trapezoid(np.cos(angles) ** (dof - 1), angles)

    return integrate_tail(np.arctan(abs(t) / np.sqrt(dof))) / integrate_tail(0.0)


def frame_dbscan(
    image: np.ndarray, radius: float, min_points: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run DBSCAN on a frame and return its standardized pixels, cluster labels and core point mask."""
    points = standardize(
        np.array(
            [(*image[y, x].tolist(), x, y) for y, x in np.ndindex(image.shape[:2])],
            float,
        )
    )
    adjacency = pairwise_distances(points, points) <= radius
    is_core = adjacency.sum(axis=1) >= min_points
    labels = np.full(len(points), -1)
    for component in connected_components(
        np.flatnonzero(is_core), lambda a, b: adjacency[a, b]
    ):
        labels[component] = component[0]
    for point_index in np.flatnonzero(~is_core):
        labels[point_index] = min(labels[adjacency[point_index] & is_core], default=-1)
    return points, labels, is_core

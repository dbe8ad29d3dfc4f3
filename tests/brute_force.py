"""Brute-force reference implementations of clustering metrics on in-memory matrices."""

import numpy as np

from tests.comparing import sql_rows
from tillcast.plans.store_space_sql import STORE_VECTORS


def get_store_vectors(source: str) -> tuple[list[dict], np.ndarray]:
    """Return the store rows ordered by ID, along with their z-score vectors."""
    stores = sql_rows(source, f"FROM ({STORE_VECTORS}) ORDER BY store_id")
    return stores, np.array([row["vector"] for row in stores])


def standardize(values) -> np.ndarray:
    values = np.array(values, dtype=float)
    has_variance = np.ptp(values, axis=0) > 0
    return (
        (values - values.mean(axis=0))
        * has_variance
        / np.where(has_variance, values.std(axis=0), 1)
    )


def pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.linalg.norm(left[:, None] - right[None], axis=2)


def cluster_means(vectors: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.array(
        [vectors[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def silhouette(vectors: np.ndarray, labels) -> np.ndarray:
    labels, scores = np.array(labels), np.zeros(len(vectors))
    for i, vector in enumerate(vectors):
        distances, in_cluster = (
            np.linalg.norm(vectors - vector, axis=1),
            labels == labels[i],
        )
        inter_distances = [
            distances[labels == label].mean() for label in set(labels) - {labels[i]}
        ]
        if in_cluster.sum() > 1 and inter_distances:
            a = distances[in_cluster].sum() / (in_cluster.sum() - 1)
            b = min(inter_distances)
            scores[i] = (b - a) / max(a, b) if max(a, b) else 0
    return scores


def lowest_inertia(vectors: np.ndarray, k: int, n_starts: int = 100) -> float:
    """Return the lowest inertia across ``n_starts`` runs of standard k-means++."""
    rng = np.random.default_rng(0)
    vectors, weights = np.unique(vectors, axis=0, return_counts=True)
    best_inertia = np.inf
    for _ in range(n_starts):
        centroids = vectors[[rng.integers(len(vectors))]]
        while len(centroids) < min(k, len(vectors)):
            seed_weights = (
                weights * pairwise_distances(vectors, centroids).min(axis=1) ** 2
            )
            centroids = np.vstack(
                [centroids, rng.choice(vectors, p=seed_weights / seed_weights.sum())]
            )
        for _ in range(25):
            membership = (
                np.eye(len(centroids))[
                    pairwise_distances(vectors, centroids).argmin(axis=1)
                ].T
                * weights
            )
            centroids = (
                membership
                @ vectors
                / np.maximum(membership.sum(axis=1, keepdims=True), 1)
            )
        best_inertia = min(
            best_inertia,
            weights @ pairwise_distances(vectors, centroids).min(axis=1) ** 2,
        )
    return best_inertia


def assert_good_clustering(
    vectors: np.ndarray, labels, k: int, n_starts: int = 100
) -> np.ndarray:
    """Validate the labels of rows ordered by ID and return each row's distance to its centroid."""
    labels = np.array(labels)
    assert list(dict.fromkeys(labels)) == list(range(k))
    centroid_distances = pairwise_distances(vectors, cluster_means(vectors, labels))
    assert np.mean(centroid_distances.argmin(axis=1) == labels) >= 0.99
    assigned_distances = centroid_distances[np.arange(len(labels)), labels]
    assert (
        assigned_distances @ assigned_distances
        <= 1.1 * lowest_inertia(vectors, k, n_starts) + 1e-9
    )
    return assigned_distances

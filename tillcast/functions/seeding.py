"""K-means centroid initialisation from a small set of weighted candidates representing a table.

Multiple initialisations are vectorised along the first axis of every array.
"""

from itertools import batched

import numpy as np

from tillcast.functions.vectors import squared_distances

_MAX_STEPS = 100
_MAX_DISTANCES_PER_BATCH = 1 << 16


def initialize_centroids(
    points: np.ndarray,
    weights: np.ndarray,
    k: int,
    n_starts: int,
    rng: np.random.Generator,
) -> list[np.ndarray]:
    """Initialise ``k`` centroids ``n_starts`` times; return distinct results, lowest cost first."""
    unique_starts = {}
    for batch in batched(
        range(n_starts), max(1, _MAX_DISTANCES_PER_BATCH // (k * len(points)))
    ):
        for centroids in _refine_centroids(
            points,
            weights,
            _greedy_kmeans_plus_plus(points, weights, k, len(batch), rng),
        ):
            unique_starts.setdefault(
                frozenset(map(bytes, centroids.round(9))), centroids
            )

    def compute_cost(centroids: np.ndarray) -> float:
        return round_cost(squared_distances(centroids, points).min(axis=0) @ weights)

    return sorted(unique_starts.values(), key=compute_cost)


def round_cost(cost: float) -> float:
    """Round a cost to 10 significant digits so that floating-point error cannot break ties."""
    return float(f"{cost:.9e}")


def _greedy_kmeans_plus_plus(points, weights, k, n_starts, rng) -> np.ndarray:
    """Run greedy k-means++ (Arthur and Vassilvitskii, 2007). Stop if no distinct points remain."""
    selected = [rng.choice(len(points), n_starts, p=weights / weights.sum())]
    min_distances = squared_distances(points[selected[0]], points)
    rows = np.arange(n_starts)
    while len(selected) < k and min_distances.any(axis=1).all():
        cum_weights = np.cumsum(weights * min_distances, axis=1)
        draws = rng.random((n_starts, 2 + int(np.log(k)))) * cum_weights[:, -1:]
        candidates = np.array(
            [np.searchsorted(*pair, "right") for pair in zip(cum_weights, draws)]
        )
        distances = squared_distances(points[candidates.ravel()], points).reshape(
            *candidates.shape, -1
        )
        new_min_distances = np.minimum(min_distances[:, None], distances)
        best = _stable_argmin(new_min_distances @ weights)
        selected.append(candidates[rows, best])
        min_distances = new_min_distances[rows, best]
    return points[np.column_stack(selected)]


def _stable_argmin(costs: np.ndarray) -> np.ndarray:
    """Return each row's ``argmin``, with a tolerance so floating-point error cannot break ties."""
    return (costs <= costs.min(axis=1, keepdims=True) * (1 + 1e-9)).argmax(axis=1)


def _refine_centroids(points, weights, centroids) -> np.ndarray:
    """Run Lloyd's algorithm on the candidates. Each iteration here saves a full table scan."""
    pending = np.arange(len(centroids))
    priority = np.arange(centroids.shape[1], 0, -1)[:, None]
    priority = priority.astype(np.min_scalar_type(len(priority)))
    points_t = points.T.copy()
    weighted = np.column_stack([weights, points * weights[:, None]])
    for _ in range(_MAX_STEPS):
        if not pending.size:
            break
        prev_centroids = centroids[pending]
        scores = prev_centroids @ points_t
        scores -= np.vecdot(prev_centroids, prev_centroids)[..., None] / 2
        # Break ties by the lowest centroid index.
        tie_priority = (scores == scores.max(axis=1, keepdims=True)) * priority
        membership = np.equal(
            tie_priority, tie_priority.max(axis=1, keepdims=True), out=scores
        )
        sizes, sums = np.split(membership @ weighted, [1], axis=2)
        centroids[pending] = np.divide(
            sums, sizes, out=prev_centroids.copy(), where=sizes > 0
        )
        pending = pending[(centroids[pending] != prev_centroids).any(axis=(1, 2))]
    return centroids

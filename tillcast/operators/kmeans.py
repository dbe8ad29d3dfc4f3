"""Euclidean k-means over a ``vector`` column, for many values of k and initializations at once.

Choosing k from nine values with many initializations each would take a separate MLlib fit per
combination. Here they share their passes over the table:

1. Identical vectors are deduplicated into one weighted row, so duplicates add no work and end up
   in the same cluster.
2. Rounds of k-means|| (Bahmani et al., 2012) sample candidate centroids from all rows, and weight
   each by the rows that are nearest to it. All trials are initialized from those candidates.
3. Lloyd's iterations run over all rows. One pass updates every unconverged trial, and only
   per-cluster sums leave the executors.

Every random choice is a function of the seed and the row ids, not of the partitioning.
"""

import logging
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    expr,
    lit,
    posexplode,
    size,
    struct,
    xxhash64,
)

from tillcast.functions.expressions import uniform_draw
from tillcast.functions.seeding import initialize_centroids, round_cost
from tillcast.functions.vectors import (
    as_matrix,
    as_vectors,
    assign_nearest_centroid,
    sums_by_label,
)
from tillcast.operators.array_sums import array_sum
from tillcast.operators.execution import materialize

log = logging.getLogger(__name__)


class Search(NamedTuple):
    """Initialization and convergence settings for the k-means search.

    Each of ``n_draws`` rounds samples about ``oversampling`` candidates. Of the ``n_starts``
    initializations from them, the ``n_finalists`` with the lowest cost are refined on all rows. A
    trial has converged once the fraction of rows that change cluster is at most ``tolerance``.
    """

    n_starts: int = 30
    seed: int = 42
    max_iterations: int = 300
    tolerance: float = 0.002
    n_finalists: int = 10
    n_draws: int = 2
    oversampling: int = 1024


DEFAULT_SEARCH_CONFIG = Search()


class Clustering(NamedTuple):
    """A row belongs to the nearest of ``centres``; the other fields describe those clusters."""

    centres: np.ndarray
    means: np.ndarray
    sizes: np.ndarray
    inertia: float

    @classmethod
    def around(cls, centroids: np.ndarray) -> "Clustering":
        """Create a clustering from the given centroids, with no statistics computed yet."""
        return cls(centroids, centroids, np.zeros(len(centroids)), 0.0)

    def cost_at_centres(self) -> float:
        """Return the rows' sum of squared distances to ``centres``, rather than to ``means``."""
        return self.inertia + self.sizes @ np.square(self.means - self.centres).sum(
            axis=1
        )

    def reordered(self, order: list[int]) -> "Clustering":
        return Clustering(
            self.centres[order], self.means[order], self.sizes[order], self.inertia
        )


class _Trial(NamedTuple):
    group: int
    k: int
    clustering: Clustering


def fit_kmeans(
    points: DataFrame,
    id_columns: Sequence[str],
    k_values: Sequence[int],
    config: Search = DEFAULT_SEARCH_CONFIG,
) -> dict[int, Clustering]:
    """Return the best clustering found for each k, with clusters numbered from 0 by lowest row id.

    There are fewer than k clusters only if there are fewer distinct vectors.
    """
    fitted = fit_kmeans_per_group(_as_one_group(points), id_columns, k_values, config)
    if not fitted:
        return {k: Clustering.around(np.empty((0, 0))) for k in k_values}
    relabelled = _relabel_by_lowest_id(
        points, id_columns, [fitted[0, k] for k in k_values]
    )
    return dict(zip(k_values, relabelled, strict=True))


def fit_kmeans_per_group(
    points: DataFrame,
    id_columns: Sequence[str],
    k_values: Sequence[int],
    config: Search = DEFAULT_SEARCH_CONFIG,
) -> dict[tuple[int, int], Clustering]:
    """Cluster each of a few numbered groups independently, keying the results by ``(group, k)``.

    ``points`` has the columns ``group`` and ``weight``, the row's sample weight.
    """
    if min(k_values) < 1:
        raise ValueError(f"k must be at least 1, not {min(k_values)}")
    distinct_points = materialize(
        points.groupBy("group", "vector").agg(
            F.sum("weight").cast("double").alias("weight"),
            F.min(xxhash64(*id_columns)).alias("tag"),
        )
    )
    initial_trials = _place_starts(distinct_points, k_values, config)
    trials = _run_lloyd_iterations(
        distinct_points.drop("tag"),
        initial_trials,
        config.max_iterations,
        config.tolerance,
    )
    best = {}
    for trial in sorted(trials, key=_trial_sort_key):
        best.setdefault((trial.group, trial.k), trial.clustering)
    return best


def refine_centres(
    points: DataFrame, centroids: np.ndarray, max_iterations: int = 300
) -> Clustering:
    """Run Lloyd's iterations from ``centroids`` to convergence. Empty clusters keep their centroid."""
    weighted_points = _as_one_group(points.select("vector"))
    initial_trial = _Trial(0, len(centroids), Clustering.around(centroids))
    return _run_lloyd_iterations(
        weighted_points, [initial_trial], max_iterations, tolerance=0
    )[0].clustering


def compute_cluster_stats(points: DataFrame, centroids: np.ndarray) -> Clustering:
    """Compute cluster means, sizes and inertia for the given centroids in one pass."""
    trial = _Trial(0, len(centroids), Clustering.around(centroids))
    return _lloyd_pass(_as_one_group(points.select("vector")), [trial])[0][0]


def assign_clusters(points: DataFrame, clustering: Clustering) -> DataFrame:
    """Add each row's ``cluster`` and its ``distance`` to that cluster's mean."""
    centroids = clustering.centres
    means = clustering.means

    @arrow_udf("cluster int, distance double")
    def assign_batch(vectors: pa.Array) -> pa.Array:
        matrix = as_matrix(vectors)
        labels = assign_nearest_centroid(matrix, centroids)
        distances = np.linalg.norm(matrix - means[labels], axis=1)
        return pa.StructArray.from_arrays([labels, distances], ["cluster", "distance"])

    return (
        points.withColumn("_place", assign_batch("vector"))
        .select("*", "_place.*")
        .drop("_place")
    )


def predict_labels(clusterings: Sequence[Clustering]) -> Column:
    """Return an array column with the cluster label of ``vector`` under each clustering."""
    all_centroids = [clustering.centres for clustering in clusterings]

    @arrow_udf("array<int>")
    def predict_batch(vectors: pa.Array) -> pa.Array:
        matrix = as_matrix(vectors)
        return as_vectors(
            np.column_stack(
                [
                    assign_nearest_centroid(matrix, centroids)
                    for centroids in all_centroids
                ]
            )
        )

    return predict_batch("vector")


def _as_one_group(points: DataFrame) -> DataFrame:
    return points.withColumns({"group": lit(0), "weight": lit(1.0)})


def _relabel_by_lowest_id(
    points: DataFrame, id_columns: Sequence[str], clusterings: list[Clustering]
) -> list[Clustering]:
    # The minimum of a composite id needs a sort aggregate, so hash-aggregate its last column first.
    min_ids = (
        points.select(
            *id_columns,
            posexplode(predict_labels(clusterings)).alias("which", "cluster"),
        )
        .groupBy("which", "cluster", *id_columns[:-1])
        .agg(F.min(id_columns[-1]).alias(id_columns[-1]))
    )
    if len(id_columns) > 1:
        min_ids = min_ids.groupBy("which", "cluster").agg(F.min(struct(*id_columns)))
    cluster_orders = defaultdict(list)
    for index, cluster, _ in sorted(min_ids.collect(), key=lambda row: row[2]):
        cluster_orders[index].append(cluster)
    return [
        clustering.reordered(cluster_orders[index])
        for index, clustering in enumerate(clusterings)
    ]


def _trial_sort_key(trial: _Trial) -> tuple[int, float]:
    """Order trials by most non-empty clusters, then by lowest inertia."""
    return -np.count_nonzero(trial.clustering.sizes), round_cost(
        trial.clustering.inertia
    )


def _place_starts(
    distinct_points: DataFrame, k_values: Sequence[int], config: Search
) -> list[_Trial]:
    trials = []
    for group, candidates in _build_candidate_clusters(
        distinct_points, max(k_values), config
    ).items():
        for k in k_values:
            rng = np.random.default_rng([config.seed, group, k])
            initial_centroids = initialize_centroids(
                candidates.means, candidates.sizes, k, config.n_starts, rng
            )
            trials += [
                _Trial(group, k, Clustering.around(c))
                for c in initial_centroids[: config.n_finalists]
            ]
    return trials


def _build_candidate_clusters(
    distinct_points: DataFrame, max_k: int, config: Search
) -> dict[int, Clustering]:
    """Build each group's k-means|| candidate clusters, starting from one centroid at the origin.

    Sampling continues beyond ``n_draws`` rounds while a group has fewer than ``max_k`` candidates
    and a non-zero cost.
    """
    cost = expr(
        "sum(weight * aggregate(vector, 0D, (total, x) -> total + x * x)) AS cost"
    )
    group_stats = sorted(
        distinct_points.groupBy("group").agg(F.max(size("vector")), cost).collect()
    )
    centroids = {group: np.zeros((1, width)) for group, width, _ in group_stats}
    costs = {row.group: row.cost for row in group_stats}
    candidates = {}
    for round_number in range(1, config.n_draws + max_k) if group_stats else ():
        sample_size, random_value = config.oversampling + max_k, uniform_draw(
            config.seed, "tag", lit(round_number)
        )
        rates = {group: sample_size / cost for group, cost in costs.items() if cost}
        sampled = _sample_candidates(distinct_points, centroids, rates, random_value)
        expanded = {
            group: np.vstack([existing, *sampled[group]])
            for group, existing in centroids.items()
        }
        trials = [
            _Trial(group, len(c), Clustering.around(c)) for group, c in expanded.items()
        ]
        for group, (clustering, _) in zip(
            expanded, _lloyd_pass(distinct_points, trials), strict=True
        ):
            candidates[group] = non_empty = clustering.reordered(
                np.flatnonzero(clustering.sizes)
            )
            is_complete = (
                round_number >= config.n_draws and len(non_empty.sizes) >= max_k
            )
            centroids[group], costs[group] = non_empty.centres, (
                0 if is_complete else non_empty.cost_at_centres()
            )
        if not any(costs.values()):
            break
    return candidates


def _sample_candidates(
    distinct_points: DataFrame,
    centroids_by_group: dict[int, np.ndarray],
    rates: dict[int, float],
    random_value: Column,
) -> dict[int, list]:
    """Sample each row with a probability of its weighted squared distance times its group's rate."""

    def sample_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        groups = batch["group"].to_numpy()
        matrix = as_matrix(batch["vector"])
        probabilities = np.zeros(len(batch))
        for group, rate in rates.items():
            group_vectors = matrix[groups == group]
            centroids = centroids_by_group[group]
            offsets = (
                group_vectors
                - centroids[assign_nearest_centroid(group_vectors, centroids)]
            )
            probabilities[groups == group] = rate * np.vecdot(offsets, offsets)
        return batch.filter(
            batch["lot"].to_numpy() < probabilities * batch["weight"].to_numpy()
        )

    points = distinct_points.withColumn("lot", random_value)
    samples_by_group = defaultdict(list)
    sampled = points.mapInArrow(
        lambda batches: map(sample_batch, batches), points.schema
    ).toArrow()
    for row in sampled.sort_by("tag").to_pylist():
        samples_by_group[row["group"]].append(row["vector"])
    return samples_by_group


def _run_lloyd_iterations(
    points: DataFrame, trials: list[_Trial], max_iterations: int, tolerance: float
) -> list[_Trial]:
    """Iterate all trials together. Each pass also checks whether the previous one had converged."""
    trials, unconverged = list(trials), range(len(trials))
    for iteration in range(max_iterations):
        if not unconverged:
            break
        updates = zip(
            unconverged,
            _lloyd_pass(points, [trials[i] for i in unconverged]),
            strict=True,
        )
        unconverged = []
        for index, (updated, reassigned_weight) in updates:
            if iteration and reassigned_weight <= tolerance * updated.sizes.sum():
                continue
            trials[index] = trials[index]._replace(clustering=updated)
            if not np.allclose(updated.means, updated.centres, rtol=1e-12, atol=1e-12):
                unconverged.append(index)
    if unconverged:
        log.warning(
            "%d starts still moving after %d passes", len(unconverged), max_iterations
        )
    return trials


def _lloyd_pass(
    points: DataFrame, trials: list[_Trial]
) -> list[tuple[Clustering, float]]:
    """Run one Lloyd iteration per trial, returning its new clustering and the reassigned weight."""

    def sum_batch(batch: pa.RecordBatch) -> np.ndarray:
        groups = batch["group"].to_numpy()
        weights = batch["weight"].to_numpy()
        matrix = as_matrix(batch["vector"])
        by_group = {
            g: (matrix[groups == g], weights[groups == g])
            for g in {t.group for t in trials}
        }
        return np.concatenate(
            [_cluster_sums(*by_group[t.group], t.clustering) for t in trials]
        )

    trial_ends = np.cumsum([len(trial.clustering.means) for trial in trials])
    width = trials[0].clustering.means.shape[1] + 3
    totals = array_sum(points, sum_batch, trial_ends[-1] * width).reshape(-1, width)
    updates = []
    for trial, sums in zip(trials, np.split(totals, trial_ends[:-1]), strict=True):
        centroids, (sizes, sq_distances, reassigned_weights), offsets = (
            trial.clustering.means,
            sums.T[:3],
            sums[:, 3:],
        )
        shift = offsets / np.where(sizes > 0, sizes, 1)[:, None]
        inertia = max(float(sq_distances.sum() - sizes @ np.vecdot(shift, shift)), 0.0)
        updates.append(
            (
                Clustering(centroids, centroids + shift, sizes, inertia),
                reassigned_weights.sum(),
            )
        )
    return updates


def _cluster_sums(
    matrix: np.ndarray, weights: np.ndarray, previous: Clustering
) -> np.ndarray:
    """Sum each cluster's weight, squared distance, reassigned weight and offset from the centroid."""
    labels = assign_nearest_centroid(matrix, previous.means)
    offsets = matrix - previous.means[labels]
    is_first_pass = previous.centres is previous.means
    is_reassigned = labels != (
        labels if is_first_pass else assign_nearest_centroid(matrix, previous.centres)
    )
    terms = np.column_stack(
        [np.ones(len(matrix)), np.vecdot(offsets, offsets), is_reassigned, offsets]
    )
    return sums_by_label(labels, terms * weights[:, None], len(previous.means))

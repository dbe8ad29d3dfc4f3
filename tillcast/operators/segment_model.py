"""A segmentation model that can be saved, reloaded and used to score new data."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from tillcast.operators.feature_table import Scaler
from tillcast.operators.kmeans import (
    DEFAULT_SEARCH_CONFIG,
    Clustering,
    Search,
    assign_clusters,
    fit_kmeans,
    compute_cluster_stats,
)

DEFAULT_K = 4


@dataclass(frozen=True, eq=False)
class SegmentModel:
    """A fitted feature scaler with the centroid and size of each cluster."""

    scaler: Scaler
    centroids: np.ndarray
    sizes: np.ndarray

    def score(self, df: DataFrame) -> DataFrame:
        """Add the nearest ``cluster`` and the ``distance`` to it. Ties go to the lowest index."""
        if not len(self.centroids):
            return df.selectExpr(
                "*", "int(NULL) AS cluster", "double(NULL) AS distance"
            )
        return assign_clusters(
            self.scaler.transform(df), Clustering.around(self.centroids)
        )

    def rescaled(self, scaler: Scaler) -> "SegmentModel":
        """Convert the centroids to a new scaler. New features get an unscaled value of 0."""
        unscaled = self.centroids * self.scaler.deviations + self.scaler.means
        aligned = np.array(
            [self.scaler.aligned(row, scaler.features) for row in unscaled]
        )
        deviations = np.where(scaler.deviations, scaler.deviations, np.inf)
        return SegmentModel(scaler, (aligned - scaler.means) / deviations, self.sizes)

    def adapted_to(self, df: DataFrame, memory: float) -> "SegmentModel":
        """Run one streaming k-means update, moving each centroid towards its assigned rows.

        ``memory`` is the decay factor applied to each centroid's existing weight. At 0 only the
        new rows count; at 1 all earlier rows keep their full weight.
        """
        batch_stats = compute_cluster_stats(self.scaler.transform(df), self.centroids)
        sizes = memory * self.sizes + batch_stats.sizes
        update_rate = np.divide(
            batch_stats.sizes, sizes, out=np.zeros_like(sizes), where=sizes > 0
        )
        centroids = self.centroids + update_rate[:, None] * (
            batch_stats.means - self.centroids
        )
        return SegmentModel(self.scaler, centroids, sizes)

    def revived_on(self, df: DataFrame) -> "SegmentModel":
        """Reseed empty clusters with the farthest points of the non-empty clusters."""
        farthest_point = F.max(struct("distance", "vector"))
        farthest = dict(self.score(df).groupBy("cluster").agg(farthest_point).collect())
        empty_ids = [
            cluster for cluster in range(len(self.centroids)) if cluster not in farthest
        ]
        candidates = [
            row for row in sorted(farthest.values(), reverse=True) if row.distance > 0
        ]
        centroids = self.centroids.copy()
        sizes = self.sizes.copy()
        for cluster, candidate in zip(empty_ids, candidates, strict=False):
            centroids[cluster], sizes[cluster] = candidate.vector, 1
        return SegmentModel(self.scaler, centroids, sizes)


def segment(
    df: DataFrame,
    id_cols: list[str],
    features: list[str],
    k: int = DEFAULT_K,
    search_config: Search = DEFAULT_SEARCH_CONFIG,
) -> tuple[DataFrame, SegmentModel]:
    """Standardise and cluster a materialised DataFrame, adding ``cluster`` and ``distance``."""
    scaler = Scaler.fit(df, features)
    points = scaler.transform(df)
    clustering = fit_kmeans(points, id_cols, [k], search_config)[k]
    centroids = clustering.means.reshape(-1, len(features))
    return assign_clusters(points, clustering), SegmentModel(
        scaler, centroids, clustering.sizes
    )

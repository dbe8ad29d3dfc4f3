"""k-means initialized from the means of any number of named groups."""

import logging
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    lit,
    posexplode,
    sort_array,
    struct,
)

from tillcast.functions.vectors import as_matrix, assign_nearest_centroid
from tillcast.operators.execution import materialize
from tillcast.operators.kmeans import assign_clusters, refine_centres
from tillcast.operators.lookup import lookup
from tillcast.operators.tiles import BLOCK_ROWS, map_tiles

log = logging.getLogger(__name__)

_NEAREST_SCHEMA = pa.schema(
    {"id": pa.int64(), "gap": pa.float64(), "segment": pa.string()}
)
_DISTANCE_SQL = "sqrt(aggregate(zip_with(vector, centroid, (x, c) -> x - c), 0D, (s, d) -> s + d * d))"


def refine_groups(
    points: DataFrame, max_iterations: int = 300, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Run Lloyd's iterations from the mean ``vector`` of each non-null ``name`` to convergence.

    Returns ``id``, ``name``, the name of the row's centroid as ``segment``, and the ``distance`` to
    it. Ties go to the first name, and an empty cluster keeps its centroid. Up to ``block_rows``
    centroids are sent in the task closure; more stay in a DataFrame and are joined block by block.
    """
    points = points.select("id", "name", "vector")
    centroids = materialize(
        _compute_centroids(points.withColumnRenamed("name", "segment").dropna())
    )
    n_centroids = centroids.count()
    if n_centroids == 0:
        return points.selectExpr(
            "id", "name", "string(NULL) segment", "double(NULL) distance"
        )
    if n_centroids > block_rows:
        return _refine_in_tiles(points, centroids, max_iterations, block_rows)
    names, initial_centroids = zip(*sorted(centroids.collect()))
    refined = assign_clusters(
        points, refine_centres(points, np.array(initial_centroids), max_iterations)
    )
    segment = lit(list(names))[col("cluster")].alias("segment")
    return refined.select("id", "name", segment, "distance")


def _refine_in_tiles(
    points: DataFrame, centroids: DataFrame, max_iterations: int, block_rows: int
) -> DataFrame:
    block_counts = {
        "left_blocks": lit(math.ceil(points.count() / block_rows)),
        "right_blocks": lit(math.ceil(centroids.count() / block_rows)),
    }
    assigned = points.withColumn("segment", lit(None).cast("string"))
    for _ in range(max_iterations):
        targets = centroids.selectExpr(
            "segment AS id", "centroid AS vector"
        ).withColumns(block_counts)
        candidates = map_tiles(
            points.withColumns(block_counts),
            targets,
            [],
            _nearest_in_tile,
            _NEAREST_SCHEMA,
        )
        nearest = candidates.groupBy("id").agg(
            F.min(struct("gap", "segment")).alias("best")
        )
        columns = [
            *points.columns,
            "best.segment",
            "NOT segment <=> best.segment AS moved",
        ]
        assigned = materialize(assigned.join(nearest, "id").selectExpr(columns))
        if assigned.filter("moved").isEmpty():
            break
        means = _compute_centroids(assigned).withColumnRenamed("centroid", "mean")
        updated = centroids.join(means, "segment", "left")
        centroids = materialize(
            updated.selectExpr("segment", "coalesce(mean, centroid) centroid")
        )
    else:
        log.warning("Rows were still moving after %d passes of k-means", max_iterations)
    with_centroids = lookup(assigned, centroids, "segment")
    return with_centroids.selectExpr(
        "id", "name", "segment", f"{_DISTANCE_SQL} AS distance"
    )


def _nearest_in_tile(rows: pa.Table, centroids: pa.Table) -> pa.Table:
    centroids = centroids.sort_by("id")
    vectors = as_matrix(rows["vector"])
    centroid_vectors = as_matrix(centroids["vector"])
    labels = assign_nearest_centroid(vectors, centroid_vectors)
    distances = np.linalg.norm(vectors - centroid_vectors[labels], axis=1)
    return pa.table(
        [rows["id"], distances, centroids["id"].take(labels)], schema=_NEAREST_SCHEMA
    )


def _compute_centroids(points: DataFrame) -> DataFrame:
    """Return each ``segment`` with the mean of its vectors as ``centroid``."""
    coordinates = points.select("segment", posexplode("vector").alias("axis", "value"))
    means = coordinates.groupBy("segment", "axis").agg(avg("value").alias("mean"))
    sorted_by_axis = sort_array(collect_list(struct("axis", "mean")))
    return means.groupBy("segment").agg(sorted_by_axis["mean"].alias("centroid"))

"""Euclidean k-nearest-neighbour self-join that avoids comparing every pair of rows.

The method is the Voronoi partitioning of Lu et al., "Efficient Processing of k Nearest Neighbor
Joins using MapReduce" (2012):

1. Sampled pivots partition the space into cells with similar row counts.
2. A vector's neighbours in its own cell bound the distance to its true neighbours.
3. Only the cells within that bound are probed, and the nearest matches are kept.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    row_number,
    sort_array,
    struct,
)

from tillcast.functions.expressions import uniform_draw
from tillcast.functions.vectors import (
    as_matrix,
    distance_chunks,
    squared_distances,
    with_rounding_margin,
)
from tillcast.operators.execution import materialize
from tillcast.operators.kmeans import Clustering, assign_clusters
from tillcast.operators.lookup import lookup
from tillcast.operators.tiles import BLOCK_ROWS, map_tiles

CELL_ROWS = 1024
MAX_PIVOTS = 32_768

_NEIGHBOUR_SCHEMA = pa.schema(
    {"id": pa.int64(), "peer_id": pa.int64(), "distance": pa.float64()}
)


def nearest_neighbours(
    points: DataFrame,
    id_column: str,
    n_peers: int = 5,
    slack: float = 0.0,
    cell_rows: int = CELL_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return ``n_peers`` rows per id: ``peer_rank`` from 1, ``peer_id`` and the exact ``distance``.

    Ties go to the lower id. With zero ``slack`` the search is exact. A positive value prunes cells
    at the edge of the search, and a peer is then at most ``1 + slack`` times as far as the true one.
    """
    if n_peers < 1 or slack < 0:
        raise ValueError("n_peers must be positive and slack must not be negative")
    points = points.select(col(id_column).alias("id"), "vector")

    # A vector's neighbour list includes the row itself. Among duplicate vectors, only the lowest
    # ids can appear in any list, and only the first needs to be queried.
    n_neighbours = n_peers + 1
    duplicate_rank = row_number().over(Window.partitionBy("vector").orderBy("id"))
    candidates = materialize(
        points.withColumn("copy", duplicate_rank).filter(col("copy") <= n_neighbours)
    )

    neighbour_lists = materialize(
        _find_nearest_candidates(candidates, n_neighbours, slack, cell_rows, block_rows)
    )
    with_neighbours = candidates.join(neighbour_lists, "vector")

    # The remaining duplicates may be a large share of all rows, so use a salted join for their lists.
    frequent_vectors = with_neighbours.filter(col("copy") == n_neighbours).select(
        "vector", "listed"
    )
    remaining_duplicates = lookup(
        points.join(candidates, "id", "left_anti"), frequent_vectors, "vector"
    )
    peers_sql = f"slice(filter(listed, peer -> peer.peer_id != id), 1, {n_peers})"
    return (
        remaining_duplicates.unionByName(with_neighbours.drop("copy"))
        .selectExpr("id", f"posexplode({peers_sql}) AS (place, peer)")
        .selectExpr(
            f"id AS {id_column}",
            "place + 1 AS peer_rank",
            "peer.peer_id",
            "peer.distance",
        )
    )


def _find_nearest_candidates(
    candidates: DataFrame,
    n_neighbours: int,
    slack: float,
    cell_rows: int,
    block_rows: int,
) -> DataFrame:
    """Return each distinct ``vector`` with ``listed``, its nearest candidates sorted by distance."""
    pivots = _sample_pivots(candidates.filter("copy = 1"), cell_rows)
    assigned = assign_clusters(candidates, Clustering.around(pivots))
    assigned = materialize(
        assigned.selectExpr("id", "vector", "copy", "cluster AS cell")
    )
    reference_blocks = _blocks_per_cell(assigned, "right_blocks", block_rows)
    references = assigned.join(reference_blocks, "cell")

    queries = materialize(_select_probe_cells(references, pivots, n_neighbours, slack))
    probes = queries.select("id", "vector", explode("cells").alias("cell"))
    probe_blocks = _blocks_per_cell(probes, "left_blocks", block_rows)
    matches = map_tiles(
        probes.join(reference_blocks, "cell").join(probe_blocks, "cell"),
        references.drop("copy").join(probe_blocks, "cell"),
        ["cell"],
        lambda query_block, reference_block: _nearest_in_tile(
            query_block, reference_block, n_neighbours
        ),
        _NEIGHBOUR_SCHEMA,
    )
    rank = row_number().over(Window.partitionBy("id").orderBy("distance", "peer_id"))
    return (
        matches.withColumn("place", rank)
        .filter(col("place") <= n_neighbours)
        .groupBy("id")
        .agg(sort_array(collect_list(struct("distance", "peer_id"))).alias("listed"))
        .join(queries, "id")
        .select("vector", "listed")
    )


def _sample_pivots(distinct_points: DataFrame, cell_rows: int) -> np.ndarray:
    """Sample about one pivot per ``cell_rows`` distinct vectors, capped at ``MAX_PIVOTS``."""
    n_vectors = distinct_points.count()
    n_pivots = min(n_vectors // cell_rows + 2, MAX_PIVOTS)
    random_value = uniform_draw(0, "id")
    sampled = (
        distinct_points.filter(random_value * n_vectors < 2 * n_pivots + 64)
        .orderBy(random_value)
        .limit(n_pivots)
    )
    return np.array([row.vector for row in sampled.select("vector").collect()])


def _blocks_per_cell(df: DataFrame, output_column: str, block_rows: int) -> DataFrame:
    """Count the blocks each cell needs. The result has at most ``MAX_PIVOTS`` rows to broadcast."""
    return broadcast(
        df.groupBy("cell").agg(ceil(count("*") / block_rows).alias(output_column))
    )


def _select_probe_cells(
    assigned: DataFrame, pivots: np.ndarray, n_neighbours: int, slack: float
) -> DataFrame:
    """Return each distinct vector with the ``cells`` that may contain its nearest neighbours."""

    def select_cells(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        reference_vectors = as_matrix(block["vector"])
        is_query = block["copy"].to_numpy() == 1
        query_vectors = reference_vectors[is_query]
        current_cell = key[0].as_py()
        pivot_spacing = np.linalg.norm(pivots - pivots[current_cell], axis=1)
        cells = []
        for chunk, sq_to_pivots in distance_chunks(query_vectors, pivots):
            local_bound = _nth_smallest(
                squared_distances(query_vectors[chunk], reference_vectors), n_neighbours
            )
            bound = np.minimum(
                local_bound / (1 + slack) ** 2,
                _nth_smallest(sq_to_pivots, n_neighbours),
            )
            radius = np.sqrt(with_rounding_margin(bound, query_vectors[chunk]))
            # A cell lies beyond the hyperplane half-way between its pivot and the current cell's.
            sq_to_current = with_rounding_margin(
                sq_to_pivots[:, current_cell], query_vectors[chunk]
            )
            cells += map(
                np.flatnonzero,
                sq_to_pivots <= sq_to_current + 2 * radius * pivot_spacing,
            )
        queries = block.filter(is_query).select(["id", "vector"])
        return queries.append_column("cells", pa.array(cells, pa.list_(pa.int32())))

    blocks = assigned.withColumn("block", expr("pmod(xxhash64(id), right_blocks)"))
    schema = "id long, vector array<double>, cells array<int>"
    return blocks.groupBy("cell", "block").applyInArrow(select_cells, schema)


def _nth_smallest(sq_distances: np.ndarray, n: int) -> np.ndarray:
    """Return each row's n-th smallest value, or a large sentinel if it has fewer than n values."""
    if sq_distances.shape[1] < n:
        return np.full(len(sq_distances), 1e100)
    return np.partition(sq_distances, n - 1, axis=1)[:, n - 1]


def _nearest_in_tile(
    queries: pa.Table, references: pa.Table, n_neighbours: int
) -> pa.Table:
    """Find each query's nearest references: shortlist by matrix product, then rank by exact distance."""
    query_vectors = as_matrix(queries["vector"])
    reference_vectors = as_matrix(references["vector"])
    query_ids = queries["id"].to_numpy()
    reference_ids = references["id"].to_numpy()
    matches = []
    for chunk, sq_distances in distance_chunks(query_vectors, reference_vectors):
        bound = with_rounding_margin(
            _nth_smallest(sq_distances, n_neighbours), query_vectors[chunk]
        )
        query_idx, reference_idx = np.nonzero(sq_distances <= bound)
        distance = np.linalg.norm(
            query_vectors[chunk][query_idx] - reference_vectors[reference_idx], axis=1
        )
        rank = np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
        nearest = np.lexsort([reference_ids[reference_idx], distance, query_idx])[
            rank < n_neighbours
        ]
        columns = [
            query_ids[chunk][query_idx[nearest]],
            reference_ids[reference_idx[nearest]],
            distance[nearest],
        ]
        matches.append(pa.table(columns, schema=_NEIGHBOUR_SCHEMA))
    return pa.concat_tables(matches)

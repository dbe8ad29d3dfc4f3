"""Cluster quality metrics: inertia, silhouette and bootstrap stability."""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    lit,
    posexplode,
    struct,
    var_pop,
    when,
    zip_with,
)

from tillcast.functions.expressions import poisson_draw, uniform_draw
from tillcast.functions.vectors import as_matrix, distance_chunks, membership_matrix
from tillcast.operators.execution import materialize, shuffle_partitions
from tillcast.operators.kmeans import (
    DEFAULT_SEARCH_CONFIG,
    Search,
    fit_kmeans_per_group,
    predict_labels,
)
from tillcast.operators.lookup import lookup
from tillcast.operators.tiles import BLOCK_ROWS, map_tiles

TILE_ROWS = 1 << 16

# Approximate limit on the number of sums a tile returns (one per row and group).
_TILE_SUMS = 1 << 22
# Rows processed at a time within a tile, sized to fit in the CPU cache.
_STRIP_ROWS = 512

_DISTANCE_SUMS_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "labelling": pa.int32(),
        "label": pa.string(),
        "towards": pa.string(),
        "total": pa.float64(),
        "n": pa.int64(),
    }
)


def inertia(points_df: DataFrame, group_col: str) -> DataFrame:
    """Compute each group's ``n_members`` and sum of squared distances from ``vector`` to centroid."""
    variances_df = (
        points_df.select(group_col, posexplode("vector").alias("axis", "value"))
        .groupBy(group_col, "axis")
        .agg(count("*").alias("n"), var_pop("value").alias("variance"))
    )
    return variances_df.groupBy(group_col).agg(
        F.max("n").alias("n_members"), expr("sum(n * variance)").alias("inertia")
    )


def compute_silhouettes(
    points_df: DataFrame,
    sample_size: int | None = None,
    seed: int = 42,
    block_rows: int = TILE_ROWS,
) -> DataFrame:
    """Compute each row's Euclidean silhouette (Rousseeuw, 1987) under one or more labellings.

    ``points_df`` has ``id``, ``vector`` and ``labels``, an array with the row's group under each
    labelling, or null where the labelling excludes the row. The result has ``id``, ``labelling``
    (0-based), ``label`` as a string, ``own_distance``, ``other_distance`` and ``silhouette``.

    All pairwise distances are needed, so the cost is quadratic in the number of distinct rows.
    Distances are computed in large tiles, once for all labellings, and each tile returns only sums
    per row and group. If ``sample_size`` is set, about that many rows per labelling are scored
    against the full dataset, which takes linear time.
    """
    points_df = materialize(
        points_df.selectExpr("id", "vector", "CAST(labels AS array<string>) labels")
    )
    distinct_df = materialize(_deduplicate_with_weights(points_df))
    label_stats = sorted(
        distinct_df.selectExpr("weight", "posexplode(labels) AS (labelling, label)")
        .groupBy("labelling")
        .agg(
            count("*").alias("n_distinct"),
            F.sum("weight").alias("n_rows"),
            expr("sum(if(label IS NULL, 0, weight)) AS n_labelled"),
            approx_count_distinct("label", rsd=0.2).alias("n_groups"),
        )
        .collect()
    )
    n_distinct, n_rows = (
        (label_stats[0].n_distinct, label_stats[0].n_rows) if label_stats else (0, 0)
    )
    scored_df, n_left = distinct_df, n_distinct
    if sample_size is not None and sample_size < n_rows:
        rates = [sample_size / max(stats.n_labelled, 1) for stats in label_stats]
        points_df = _sample_labelled_rows(points_df, rates, seed)
        scored_df = materialize(_deduplicate_with_weights(points_df))
        n_left = scored_df.count()

    # Each row is replicated once per block on the other side, so use the largest square tiles that
    # fit. Reduce their height only when tasks would otherwise be idle.
    n_groups = sum(stats.n_groups for stats in label_stats)
    width = min(block_rows, max(BLOCK_ROWS, _TILE_SUMS // max(n_groups, 1)))
    n_right_blocks = n_distinct // width + 1
    height = min(
        width,
        max(BLOCK_ROWS, n_left * n_right_blocks // shuffle_partitions(points_df) + 1),
    )
    blocks = {
        "left_blocks": lit(n_left // height + 1),
        "right_blocks": lit(n_right_blocks),
    }
    sums_df = map_tiles(
        scored_df.withColumns(blocks),
        distinct_df.withColumns(blocks),
        [],
        _distance_sums,
        _DISTANCE_SUMS_SCHEMA,
    )
    scores_df = _silhouette_from_distance_sums(sums_df)
    return (
        scores_df
        if n_distinct == n_rows
        else _expand_scores_to_duplicates(scores_df, scored_df, points_df)
    )


def _deduplicate_with_weights(points_df: DataFrame) -> DataFrame:
    """Deduplicate on vector and labels, keeping the lowest id and the row count as ``weight``."""
    aggregates = F.min("id").alias("id"), count("*").alias("weight")
    return points_df.groupBy("vector", "labels").agg(*aggregates)


def _expand_scores_to_duplicates(
    scores_df: DataFrame, distinct_df: DataFrame, points_df: DataFrame
) -> DataFrame:
    score_list = collect_list(struct(*scores_df.drop("id").columns)).alias("scores")
    lookup_df = distinct_df.join(scores_df.groupBy("id").agg(score_list), "id").drop(
        "id", "weight"
    )
    return lookup(points_df, materialize(lookup_df), "vector", "labels").select(
        "id", inline("scores")
    )


def _silhouette_from_distance_sums(sums_df: DataFrame) -> DataFrame:
    keys = ["id", "labelling", "label"]
    score_sql = "try_divide(other_distance - own_distance, greatest(own_distance, other_distance))"
    return (
        sums_df.groupBy(*keys, "towards")
        .agg(expr("try_divide(sum(total), sum(n) - int(towards = label)) AS distance"))
        .groupBy(*keys)
        .agg(
            expr("min(distance) FILTER (WHERE towards = label) AS own_distance"),
            expr("min(distance) FILTER (WHERE towards != label) AS other_distance"),
        )
        .withColumn("silhouette", expr(f"coalesce({score_sql}, 0D)"))
    )


def required_sample_size(max_error: float, alpha: float = 0.01) -> int:
    """Return the sample size that estimates a mean silhouette within ``max_error`` (Hoeffding bound)."""
    return math.ceil(2 * math.log(2 / alpha) / max_error**2)


def _sample_labelled_rows(
    points_df: DataFrame, rates: list[float], seed: int
) -> DataFrame:
    """Sample each labelling at its own rate, and drop rows with no remaining label."""
    draw = uniform_draw(seed, "id")
    sampled = zip_with(
        "labels", lit(rates), lambda label, rate: when(draw < rate, label)
    )
    return points_df.withColumn("labels", sampled).filter(
        "exists(labels, label -> label IS NOT NULL)"
    )


def _distance_sums(scored: pa.Table, others: pa.Table) -> pa.Table:
    """Sum the distances from each row in ``scored`` to the members of each group in ``others``."""
    labellings, groups, membership = [], [], []
    for labelling in range(len(others["labels"][0])):
        encoded = (
            pc.list_element(others["labels"], labelling)
            .combine_chunks()
            .dictionary_encode()
        )
        labellings += [labelling] * len(encoded.dictionary)
        groups.append(encoded.dictionary)
        membership.append(
            membership_matrix(
                encoded.indices.fill_null(-1).to_numpy(), len(encoded.dictionary)
            )
        )
    labellings = np.array(labellings, dtype=int)
    membership = np.concatenate(membership) * others["weight"].to_numpy()

    left = as_matrix(scored["vector"])
    right = as_matrix(others["vector"])
    totals = np.zeros((len(left), len(membership)))
    for start in range(0, len(right), _STRIP_ROWS):
        strip = slice(start, start + _STRIP_ROWS)
        weights = np.ascontiguousarray(membership[:, strip].T)
        for rows, sq_distances in distance_chunks(left, right[strip]):
            totals[rows] += np.sqrt(sq_distances, out=sq_distances) @ weights
    row_idx, group_idx = (index.ravel() for index in np.indices(totals.shape))
    scored_labels = scored["labels"].combine_chunks()
    sums = {
        "id": scored["id"].take(row_idx),
        "labelling": labellings[group_idx],
        "label": scored_labels.flatten().take(
            row_idx * len(scored_labels[0]) + labellings[group_idx]
        ),
        "towards": pa.concat_arrays(groups).take(group_idx),
        "total": totals.ravel(),
        "n": membership.sum(axis=1)[group_idx],
    }
    return pa.table(sums).filter(sums["label"].is_valid())


def compute_bootstrap_stability(
    labelled_df: DataFrame,
    id_cols: Sequence[str],
    k: int,
    n_resamples: int = 20,
    search_config: Search = DEFAULT_SEARCH_CONFIG,
) -> DataFrame:
    """Measure the stability of each row and its ``cluster`` by reclustering bootstrap resamples.

    The model fitted to each resample labels all rows, and each original cluster is matched to the
    most similar new cluster (Hennig, 2007). ``cluster_stability`` is the mean Jaccard similarity of
    these matches, and ``member_stability`` is the fraction of resamples that assign the row to its
    cluster's match. All resamples share the same passes over the data.
    """
    resamples_df = (
        labelled_df.select(
            *id_cols, "vector", explode(lit(list(range(n_resamples)))).alias("group")
        )
        .withColumn("weight", poisson_draw(search_config.seed, "group", *id_cols))
        .filter("weight > 0")
    )
    models = fit_kmeans_per_group(resamples_df, id_cols, [k], search_config)
    labels = predict_labels([models[key] for key in sorted(models)])
    relabelled_df = materialize(
        labelled_df.select(
            *id_cols, "cluster", posexplode(labels).alias("resample", "label")
        )
    )

    def cluster_size(column: str) -> Column:
        return F.sum("shared").over(Window.partitionBy("resample", column))

    union_size = cluster_size("cluster") + cluster_size("label") - col("shared")
    matches_df = (
        relabelled_df.groupBy("resample", "cluster", "label")
        .agg(count("*").alias("shared"))
        .withColumn("jaccard", col("shared") / union_size)
        .groupBy("resample", "cluster")
        .agg(F.max(struct("jaccard", "label")).alias("match"))
    )
    # Safe to broadcast: there are at most k matches per resample.
    return (
        relabelled_df.join(broadcast(matches_df), ["resample", "cluster"])
        .groupBy(*id_cols, "cluster")
        .agg(
            count("*").alias("n_resamples"),
            expr("avg(int(label = match.label))").alias("member_stability"),
            avg("match.jaccard").alias("cluster_stability"),
        )
    )

"""Evaluate existing store groupings with the same metrics used for learned segments.

A store's site type is its ``location``. Features are standardised across all stores before
stores with a null site type are filtered out of the reports.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, count, count_distinct, lit, struct

from tillcast.operators import group_reports as reports
from tillcast.operators.aggregates import aggregate_to_rows
from tillcast.operators.cluster_quality import required_sample_size, compute_silhouettes
from tillcast.operators.named_centroids import refine_groups
from tillcast.plans.segment_reports import (
    BOX_METRICS,
    PROFILE_FEATURES,
    compute_store_silhouettes,
    compute_inertia,
)
from tillcast.plans.store_features import feature_table, share_features
from tillcast.plans.store_space import store_space
from tillcast.sources.warehouse import Warehouse

_HAS_SITE_TYPE = "location IS NOT NULL"


def site_type_profile(spark: SparkSession, source: str) -> DataFrame:
    """Compare site types on the profile features and category shares."""
    stores = feature_table(Warehouse(spark, source)).filter(_HAS_SITE_TYPE)
    return reports.profile(
        stores, "location", PROFILE_FEATURES + share_features(stores)
    )


def site_type_box_stats(spark: SparkSession, source: str) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts of the ``BOX_METRICS`` per site type."""
    return reports.box_stats(_metrics_with_fences(Warehouse(spark, source)), "location")


def site_type_outliers(spark: SparkSession, source: str) -> DataFrame:
    """Find outlier stores by revenue, basket value, margin or stock within each site type."""
    return reports.find_outliers(
        _metrics_with_fences(Warehouse(spark, source)), "location"
    )


def _metrics_with_fences(warehouse: Warehouse) -> DataFrame:
    stores = feature_table(warehouse, categories=[]).filter(_HAS_SITE_TYPE)
    return reports.with_fences(stores, "location", BOX_METRICS)


def site_type_inertia(spark: SparkSession, source: str) -> DataFrame:
    """Compute each site type's inertia: the sum of squared distances to its centroid."""
    stores = store_space(Warehouse(spark, source)).stores.filter(_HAS_SITE_TYPE)
    return compute_inertia(stores, "location")


def site_type_silhouette(spark: SparkSession, source: str) -> DataFrame:
    """Compute each store's exact silhouette score by site type, plus the overall mean."""
    stores = store_space(Warehouse(spark, source)).stores.filter(_HAS_SITE_TYPE)
    return compute_store_silhouettes(stores, "location")


def approx_silhouette(
    spark: SparkSession,
    source: str,
    label_columns: Sequence[str] = ("location", "country"),
    error: float = 0.03,
) -> DataFrame:
    """Estimate each label column's mean silhouette score to within ``error``, in linear time.

    A fixed number of stores are sampled by a hash of their id and scored against all other stores.
    """
    stores = store_space(Warehouse(spark, source)).stores
    labels = array(*label_columns).alias("labels")
    points = stores.select(col("store_id").alias("id"), "vector", labels)
    estimates = (
        compute_silhouettes(points, required_sample_size(error))
        .groupBy("labelling")
        .agg(avg("silhouette").alias("silhouette"))
    )
    count_exprs = [
        struct(
            lit(label_index).alias("labelling"),
            lit(column).alias("label_column"),
            count(column).alias("n_stores"),
            count_distinct(column).alias("n_groups"),
        )
        for label_index, column in enumerate(label_columns)
    ]
    return (
        aggregate_to_rows(stores, count_exprs)
        .join(estimates, "labelling", "left")
        .drop("labelling")
    )


def site_type_kmeans(spark: SparkSession, source: str) -> DataFrame:
    """Refine the site types into behavioural segments, preserving their names.

    K-means is initialised with one centroid per site type, at the mean of its stores. Stores
    without a site type are also assigned a segment.
    """
    stores = store_space(Warehouse(spark, source)).stores
    refined = refine_groups(
        stores.selectExpr("store_id AS id", "location AS name", "vector")
    )
    return refined.toDF("store_id", "location", "segment", "distance")

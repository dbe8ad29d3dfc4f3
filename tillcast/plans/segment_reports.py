"""Reports that profile and compare store segments.

Every report accepts a ``model_path`` or a ``k``, so one segmentation can be reused across reports.
If neither is given, the report selects k and clusters the stores itself.
"""

from typing import Unpack

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, avg, col, count
from pyspark.sql.types import DataType, IntegerType

from tillcast.operators import group_reports as reports
from tillcast.operators.cluster_quality import inertia, compute_silhouettes
from tillcast.operators.execution import materialize
from tillcast.plans.store_features import SHARE_PREFIX, share_features
from tillcast.plans.store_segments import SegmentOptions, label_stores, sweep_stores
from tillcast.sources.run_folder import RunFolder
from tillcast.sources.warehouse import STORE_ATTRIBUTES, Warehouse

# Features included in the summary, profile and box plot reports.
SUMMARY_FEATURES = [
    "total_revenue",
    "total_units",
    "total_receipts",
    "revenue_per_day",
    "units_per_day",
    "avg_basket_size",
    "avg_basket_value",
    "profit_margin",
    "total_stock",
    "n_products_sold",
    "n_categories_sold",
]
PROFILE_FEATURES = [
    "revenue_per_day",
    "units_per_day",
    "avg_basket_size",
    "avg_basket_value",
    "profit_margin",
    "total_stock",
    "n_products_sold",
]
BOX_METRICS = ["revenue_per_day", "avg_basket_value", "profit_margin", "total_stock"]


def category_mix(stores: DataFrame, group: str) -> DataFrame:
    """Compute each category's mean share per group, using 0 for stores that never sold it."""
    return reports.feature_means(stores, group, share_features(stores)).selectExpr(
        group,
        f"substring(feature, {len(SHARE_PREFIX) + 1}) AS category",
        "n_stores",
        "mean_value AS mean_share",
    )


def compute_inertia(stores: DataFrame, group: str) -> DataFrame:
    """Compute each group's ``inertia``, with the overall ``total_inertia`` on every row."""
    group_inertia = materialize(
        inertia(stores, group).withColumnRenamed("n_members", "n_stores")
    )
    return group_inertia.withColumn(
        "total_inertia", group_inertia.agg(F.sum("inertia")).scalar()
    )


def compute_store_silhouettes(stores: DataFrame, group: str) -> DataFrame:
    """Compute each store's exact ``silhouette``, with the overall ``mean_silhouette`` on every row."""
    points = stores.selectExpr("store_id AS id", "vector", f"array({group}) AS labels")
    return _with_mean_silhouette(
        materialize(compute_silhouettes(points)), group, stores.schema[group].dataType
    )


def _with_mean_silhouette(
    silhouettes: DataFrame, group: str, group_type: DataType
) -> DataFrame:
    return silhouettes.select(
        col("id").alias("store_id"),
        col("label").cast(group_type).alias(group),
        "own_distance",
        "other_distance",
        "silhouette",
        silhouettes.agg(avg("silhouette")).scalar().alias("mean_silhouette"),
    )


def assignments(labelled_stores: DataFrame) -> DataFrame:
    """Return each store with its segment, sorted by segment, name (nulls last) and ID."""
    stores = labelled_stores.select("store_id", *STORE_ATTRIBUTES, "cluster")
    return stores.orderBy("cluster", asc_nulls_last("storename"), "store_id")


def store_assignments(
    spark: SparkSession, source: str, **segments: Unpack[SegmentOptions]
) -> DataFrame:
    """Return the sorted store-to-segment assignments used by area managers."""
    return assignments(label_stores(Warehouse(spark, source), **segments))


def cluster_summary(
    spark: SparkSession,
    source: str,
    output_root: str | None = None,
    **segments: Unpack[SegmentOptions],
) -> DataFrame:
    """Compute each segment's size and feature means, and write the CSV ``cluster_summary``."""
    run = RunFolder(spark, "cluster_summary", output_root)
    stores = label_stores(Warehouse(spark, source), **segments)
    summary = reports.summary(stores, "cluster", SUMMARY_FEATURES)
    return run.csv("cluster_summary", summary.orderBy("cluster"))


def cluster_profile(
    spark: SparkSession, source: str, **segments: Unpack[SegmentOptions]
) -> DataFrame:
    """Compare segments on seven feature means, both raw and scaled to [0, 1]."""
    stores = label_stores(Warehouse(spark, source), **segments)
    return reports.profile(stores, "cluster", PROFILE_FEATURES)


def cluster_category_mix(
    spark: SparkSession, source: str, **segments: Unpack[SegmentOptions]
) -> DataFrame:
    """Compute the average category mix of each segment."""
    return category_mix(label_stores(Warehouse(spark, source), **segments), "cluster")


def cluster_box_stats(
    spark: SparkSession,
    source: str,
    output_root: str | None = None,
    **segments: Unpack[SegmentOptions],
) -> DataFrame:
    """Compute box plot statistics for four metrics per segment, and write ``cluster_outliers``."""
    run = RunFolder(spark, "cluster_box_stats", output_root)
    stores = label_stores(Warehouse(spark, source), **segments)
    metrics = materialize(stores.select("store_id", "cluster", *BOX_METRICS))
    metrics_with_fences = reports.with_fences(metrics, "cluster", BOX_METRICS)
    run.csv("cluster_outliers", reports.find_outliers(metrics_with_fences, "cluster"))
    return reports.box_stats(metrics_with_fences, "cluster")


def cluster_members(
    spark: SparkSession, source: str, **segments: Unpack[SegmentOptions]
) -> DataFrame:
    """List the store names in each segment."""
    return reports.list_members(
        label_stores(Warehouse(spark, source), **segments), "cluster"
    )


def cluster_inertia(
    spark: SparkSession, source: str, **segments: Unpack[SegmentOptions]
) -> DataFrame:
    """Compute inertia per segment, which indicates the segment a higher k would split first."""
    return compute_inertia(
        label_stores(Warehouse(spark, source), **segments), "cluster"
    )


def silhouette_score(
    spark: SparkSession, source: str, **segments: Unpack[SegmentOptions]
) -> DataFrame:
    """Compute each store's silhouette score. A negative score means another segment is closer."""
    if any(segments.values()):
        return compute_store_silhouettes(
            label_stores(Warehouse(spark, source), **segments), "cluster"
        )
    sweep = sweep_stores(Warehouse(spark, source))
    return _with_mean_silhouette(
        sweep.fits.filter(col("k") == sweep.best_k), "cluster", IntegerType()
    )


def segment_site_mix(
    spark: SparkSession, source: str, **segments: Unpack[SegmentOptions]
) -> DataFrame:
    """Cross-tabulate stores by segment and site type. A null site type forms its own group."""

    def store_count_by(group: str) -> Column:
        return F.sum("n_stores").over(Window.partitionBy(group))

    return (
        label_stores(Warehouse(spark, source), **segments)
        .groupBy("cluster", "location")
        .agg(count("*").alias("n_stores"))
        .withColumn("location_stores", store_count_by("location"))
        .withColumn("cluster_share", col("n_stores") / store_count_by("cluster"))
    )

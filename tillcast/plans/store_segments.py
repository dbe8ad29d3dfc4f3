"""Segment stores with k-means, using a fixed k or selecting k by silhouette score."""

from dataclasses import dataclass
from typing import TypedDict, Unpack

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, year

from tillcast.operators.cluster_quality import (
    compute_silhouettes,
    compute_bootstrap_stability,
)
from tillcast.operators.execution import materialize
from tillcast.operators.kmeans import (
    DEFAULT_SEARCH_CONFIG,
    Clustering,
    Search,
    assign_clusters,
    fit_kmeans,
    predict_labels,
)
from tillcast.operators.segment_model import DEFAULT_K, SegmentModel, segment
from tillcast.plans.scopes import dated_lines
from tillcast.plans.store_features import (
    categories_from_features,
    feature_table,
    features_from_ledger,
    model_features,
)
from tillcast.plans.store_ledger import store_ledger
from tillcast.plans.store_space import StoreSpace, store_space
from tillcast.sources.folders import new_run_folder
from tillcast.sources.saved_models import SavedModels
from tillcast.sources.warehouse import Warehouse

MAX_K = 10
WEEKDAY_SHARES = [
    f"share_{day}" for day in ("mon", "tue", "wed", "thu", "fri", "sat", "sun")
]


class SegmentOptions(TypedDict, total=False):
    """Keyword arguments that select the segmentation a job uses. See :func:`label_stores`."""

    k: int | None
    model_path: str | None


@dataclass(frozen=True)
class SweepResult:
    """The best store clustering for each k, with its mean and per-store silhouette scores."""

    space: StoreSpace
    clusterings: dict[int, Clustering]
    scores: dict[int, float]
    fits: DataFrame

    @property
    def best_k(self) -> int:
        """The smallest k whose silhouette score is within floating-point tolerance of the best."""
        best_score = max(self.scores.values())
        return min(k for k, score in self.scores.items() if score >= best_score - 1e-12)

    def labelled_stores(self) -> DataFrame:
        """Return the feature table with each store's ``cluster`` for the best k."""
        return assign_clusters(self.space.stores, self.clusterings[self.best_k])

    def model(self) -> SegmentModel:
        """Return the model with the best k, for scoring other stores or periods."""
        best = self.clusterings[self.best_k]
        return SegmentModel(self.space.scaler, best.means, best.sizes)

    def curves(self) -> DataFrame:
        """Return the elbow and silhouette curves, with one row per k."""
        k_values = sorted(self.scores)
        columns = {
            "k": pa.array(k_values, pa.int32()),
            "inertia": [self.clusterings[k].inertia for k in k_values],
            "silhouette": [self.scores[k] for k in k_values],
            "is_best": [k == self.best_k for k in k_values],
        }
        return self.space.stores.sparkSession.createDataFrame(pa.table(columns))


def sweep_stores(
    warehouse: Warehouse,
    max_k: int = MAX_K,
    search_config: Search = DEFAULT_SEARCH_CONFIG,
    sample_size: int | None = None,
) -> SweepResult:
    """Cluster the stores for every k from 2 to ``max_k``, capped at the store count minus one.

    Silhouette scores are exact by default. For very large chains, set ``sample_size`` to estimate
    them from that many stores, which takes linear rather than quadratic time.
    """
    if max_k < 2:
        raise ValueError(f"max_k must be at least 2, not {max_k}")
    space = store_space(warehouse)
    n_stores = space.stores.count()
    if n_stores < 3:
        raise ValueError(
            f"Choosing k needs at least 3 trading stores, but there are {n_stores}"
        )
    k_values = range(2, min(max_k, n_stores - 1) + 1)
    clusterings = fit_kmeans(space.stores, ["store_id"], k_values, search_config)
    labels = predict_labels([clusterings[k] for k in k_values])
    points = space.stores.select(
        col("store_id").alias("id"), "vector", labels.alias("labels")
    )
    silhouettes = compute_silhouettes(
        points, sample_size, search_config.seed
    ).withColumn("k", col("labelling") + k_values[0])
    silhouettes = materialize(silhouettes)
    return SweepResult(
        space,
        clusterings,
        dict(silhouettes.groupBy("k").avg("silhouette").collect()),
        silhouettes,
    )


def segment_stores(
    warehouse: Warehouse,
    k: int = DEFAULT_K,
    search_config: Search = DEFAULT_SEARCH_CONFIG,
) -> tuple[DataFrame, SegmentModel]:
    """Fit k-means and return the feature table with ``cluster`` and ``distance``, plus the model."""
    stores = feature_table(warehouse)
    return segment(stores, ["store_id"], model_features(stores), k, search_config)


def build_features_for_model(
    model: SegmentModel,
    ledger: DataFrame,
    warehouse: Warehouse,
    stock: DataFrame | None = None,
) -> DataFrame:
    """Build the feature table for a model, ignoring unseen categories and zero-filling missing ones."""
    return features_from_ledger(
        ledger, warehouse, categories_from_features(model.scaler.features), stock
    )


def label_stores(
    warehouse: Warehouse, k: int | None = None, model_path: str | None = None
) -> DataFrame:
    """Return the feature table with each store's ``vector``, ``cluster`` and ``distance``.

    Given ``model_path``, score the stores with the saved model in one linear pass. Given ``k``, fit
    that many clusters. Otherwise, select k by silhouette score, which is the most expensive option.
    """
    if model_path and k is not None:
        raise ValueError("A saved model has its own k; give either k or model_path")
    if model_path:
        model = SavedModels(warehouse.spark, model_path).load()
        return model.score(
            build_features_for_model(model, store_ledger(warehouse), warehouse)
        )
    if k is None:
        return sweep_stores(warehouse).labelled_stores()
    return segment_stores(warehouse, k)[0]


def k_sweep(spark: SparkSession, source: str, max_k: int = MAX_K) -> DataFrame:
    """Return the inertia and silhouette score for each k, flagging the best k."""
    return sweep_stores(Warehouse(spark, source), max_k).curves()


def store_segments(spark: SparkSession, source: str, max_k: int = MAX_K) -> DataFrame:
    """Return each store's segment for the best k and its two-dimensional PCA coordinates."""
    sweep = sweep_stores(Warehouse(spark, source), max_k)
    return sweep.labelled_stores().select(
        "store_id", "cluster", *sweep.space.components().scores()
    )


def kmeans_clusters(
    spark: SparkSession, source: str, k: int = DEFAULT_K, model_path: str | None = None
) -> DataFrame:
    """Segment the stores into ``k`` clusters and save the model, by default in a new run folder."""
    labelled, model = segment_stores(Warehouse(spark, source), k)
    SavedModels(spark, model_path or new_run_folder(spark, "segment_model")).save(model)
    return labelled.select("store_id", "cluster", "distance")


def segment_stability(
    spark: SparkSession,
    source: str,
    n_resamples: int = 20,
    **segment_options: Unpack[SegmentOptions],
) -> DataFrame:
    """Measure store and segment stability by reclustering bootstrap resamples of the stores.

    As a rule of thumb, a ``cluster_stability`` above 0.75 indicates a real segment and one below 0.5
    a sampling artefact. A low ``store_stability`` indicates a store between two segments.
    """
    stores = materialize(label_stores(Warehouse(spark, source), **segment_options))
    n_segments = stores.select("cluster").distinct().count()
    stability = compute_bootstrap_stability(
        stores, ["store_id"], n_segments, n_resamples
    )
    return stability.withColumnRenamed("member_stability", "store_stability")


def segment_migration(
    spark: SparkSession, source: str, k: int = DEFAULT_K, model_path: str | None = None
) -> DataFrame:
    """Report segment changes and new or inactive stores between the last two calendar years.

    The model is fitted on the earlier year and saved. The later year is scored with the reloaded
    model, so its data does not leak into the feature set, scaling or centroids.
    """
    warehouse = Warehouse(spark, source)
    lines = dated_lines(warehouse)
    latest_year = lit(lines.agg(year(F.max("ds"))).first()[0])
    recent_lines = lines.withColumn("years_back", latest_year - year("ds")).filter(
        "years_back <= 1"
    )
    ledgers = materialize(
        store_ledger(warehouse.with_sales(recent_lines.drop("ds")), "years_back")
    )
    stores = features_from_ledger(ledgers.filter("years_back = 1"), warehouse)
    labelled, fitted_model = segment(stores, ["store_id"], model_features(stores), k)
    saved_models = SavedModels(
        spark, model_path or new_run_folder(spark, "segment_model")
    )
    saved_models.save(fitted_model)

    model = saved_models.load() if len(fitted_model.centroids) else fitted_model
    scored = model.score(
        build_features_for_model(model, ledgers.filter("years_back = 0"), warehouse)
    )
    before = labelled.selectExpr("store_id", "cluster AS cluster_before")
    after = scored.selectExpr("store_id", "cluster AS cluster_after").dropna()
    presence = """CASE WHEN cluster_after IS NULL THEN 'before'
                       WHEN cluster_before IS NULL THEN 'after' ELSE 'both' END AS presence"""
    joined = before.join(after, "store_id", "full")
    return joined.selectExpr("store_id", presence, "cluster_before", "cluster_after")


def weekday_pattern_segments(
    spark: SparkSession, source: str, k: int = DEFAULT_K
) -> DataFrame:
    """Segment the stores by each weekday's share of units sold, independent of store size."""
    warehouse = Warehouse(spark, source)
    weekday_units = [
        expr(f"sum(unitssold) FILTER (WHERE weekday = {weekday})").alias(share)
        for weekday, share in enumerate(WEEKDAY_SHARES)
    ]
    share_exprs = [
        f"coalesce({share}, 0) / total AS {share}" for share in WEEKDAY_SHARES
    ]
    weekday_profiles = (
        dated_lines(warehouse)
        .withColumn("weekday", F.weekday("ds"))
        .groupBy("store_id")
        .agg(F.sum("unitssold").alias("total"), *weekday_units)
        .filter("total > 0")
        .join(warehouse.stores.select("store_id"), "store_id")
        .selectExpr("store_id", *share_exprs)
    )
    labelled, _ = segment(
        materialize(weekday_profiles), ["store_id"], WEEKDAY_SHARES, k
    )
    return labelled.select("store_id", *WEEKDAY_SHARES, "cluster")

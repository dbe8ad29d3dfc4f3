"""Standardised store feature vectors, with correlation, PCA and nearest-neighbour jobs."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators.execution import materialize
from tillcast.operators.feature_table import Scaler, to_long
from tillcast.operators.neighbours import nearest_neighbours
from tillcast.operators.principal_components import (
    Components,
    correlations,
    fit_components,
)
from tillcast.plans.store_features import feature_table, model_features
from tillcast.sources.warehouse import Warehouse


class StoreSpace(NamedTuple):
    """The feature table with each store's z-scores in ``vector``, and the fitted scaler."""

    stores: DataFrame
    scaler: Scaler

    def components(self, n_components: int = 2) -> Components:
        """Fit PCA on the store vectors and return the leading components."""
        return fit_components(self.stores, len(self.scaler.features), n_components)


def store_space(warehouse: Warehouse) -> StoreSpace:
    """Build, standardise and materialise the feature table to avoid rescanning the fact tables."""
    stores = feature_table(warehouse)
    scaler = Scaler.fit(stores, model_features(stores))
    return StoreSpace(materialize(scaler.transform(stores)), scaler)


def standardize_features(spark: SparkSession, source: str) -> DataFrame:
    """Return the position, raw value and z-score of each store's clustering features."""
    stores, scaler = store_space(Warehouse(spark, source))
    return to_long(stores, ["store_id", "vector"], scaler.features).selectExpr(
        "store_id", "position", "feature", "value", "vector[position - 1] AS z"
    )


def feature_correlation(spark: SparkSession, source: str) -> DataFrame:
    """Compute pairwise correlations between clustering features to identify redundant ones."""
    return correlations(*store_space(Warehouse(spark, source)))


def pca_projection(
    spark: SparkSession, source: str, n_components: int = 2
) -> DataFrame:
    """Project each store's z-scores onto the leading principal components."""
    space = store_space(Warehouse(spark, source))
    return space.stores.select("store_id", *space.components(n_components).scores())


def pca_explained_variance(
    spark: SparkSession, source: str, n_components: int = 2
) -> DataFrame:
    """Return the explained variance ratio of each leading principal component."""
    components = store_space(Warehouse(spark, source)).components(n_components)
    return spark.createDataFrame(components.explained_variance())


def similar_stores(spark: SparkSession, source: str, n_peers: int = 5) -> DataFrame:
    """Find each store's exact nearest neighbours to use as benchmarking peers."""
    return nearest_neighbours(
        store_space(Warehouse(spark, source)).stores, "store_id", n_peers
    )

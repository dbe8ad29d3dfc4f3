"""Streaming store segmentation, using either a fixed saved model or online clustering."""

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators.execution import materialize
from tillcast.operators.feature_table import Scaler
from tillcast.operators.segment_model import DEFAULT_K, SegmentModel, segment
from tillcast.plans.store_features import (
    RATIOS,
    collect_categories,
    categories_from_features,
    inventory_features,
    share_features,
    build_share_array,
    store_profiles,
)
from tillcast.plans.store_segments import build_features_for_model, segment_stores
from tillcast.sources.keyed_table import BY_STORE, KeyedTable
from tillcast.sources.saved_models import SavedModels
from tillcast.streaming.sales_stream import DEFAULT_FEED, Feed, SalesStream
from tillcast.streaming.store_totals import maintain_ledger

_SEGMENT_COLUMNS = ["store_id", "total_rows", "cluster", "distance"]
_SEGMENT_SCHEMA = "store_id long, total_rows long, cluster int, distance double"


def stream_store_segments(
    spark: SparkSession,
    source: str,
    state_folder: str | None = None,
    feed: Feed = DEFAULT_FEED,
    model_path: str | None = None,
) -> DataFrame:
    """Maintain the ``segments`` table by rescoring the stores updated in each micro-batch.

    The model is fixed. If none exists at ``model_path`` (by default in the state directory),
    the first run that finds sales in the warehouse fits one on them.
    """
    stream = SalesStream(spark, source, "stream_store_segments", state_folder, feed)
    saved_models = SavedModels(spark, model_path or f"{stream.folder}/model")
    if not saved_models.exists() and stream.has_history():
        saved_models.save(segment_stores(stream.warehouse)[1])
    if not saved_models.exists():
        return stream.postponed(_SEGMENT_SCHEMA)
    model = saved_models.load()
    table = stream.table("segments", ["store_id"], BY_STORE)
    get_inventory = _lazy_inventory_features(stream)

    def rescore_stores(ledger_df: DataFrame, batch_id: str) -> None:
        scored_df = model.score(
            build_features_for_model(
                model, ledger_df, stream.warehouse, get_inventory()
            )
        )
        table.upsert(scored_df.select(_SEGMENT_COLUMNS), batch_id)

    maintain_ledger(stream, rescore_stores)
    return table.read()


def stream_online_segments(
    spark: SparkSession,
    source: str,
    state_folder: str | None = None,
    feed: Feed = DEFAULT_FEED,
    k: int = DEFAULT_K,
    memory: float = 0.5,
) -> DataFrame:
    """Maintain the store ``profiles`` and an online ``model`` whose centroids track their drift.

    Clusters are initialized by the first micro-batch with enough distinct stores. Each later batch
    adds any new categories as features, updates the scaler from running moments, and moves the
    centroids towards the updated stores, weighting past data by the decay factor ``memory``.
    Cluster IDs are stable and the model is never refitted. An empty cluster is reseeded at the
    store farthest from its assigned centroid. Returns the result of :func:`online_segments`.

    Only ratios and category shares are used as features. Cumulative totals grow for as long as
    the stream runs, which would make every store appear to drift.
    """
    if not 0 <= memory <= 1:
        raise ValueError(f"memory must lie between 0 and 1, not {memory}")
    stream = SalesStream(spark, source, "stream_online_segments", state_folder, feed)
    saved_models, profiles_table = _online_state(spark, stream.folder)
    get_inventory = _lazy_inventory_features(stream)

    def update_model_and_profiles(ledger_df: DataFrame, batch_id: str) -> None:
        updates_df = store_profiles(ledger_df, stream.warehouse, get_inventory())
        updates_df = materialize(
            updates_df.select("store_id", "total_rows", *RATIOS, "mix")
        )
        # Save the model before the upsert, since updating it needs the stores' previous profiles.
        if not saved_models.has(batch_id):
            model = saved_models.load() if saved_models.exists() else None
            if model and len(model.centroids) >= k:
                saved_models.save(
                    _update_model(model, updates_df, profiles_table, memory), batch_id
                )
            else:
                stores_df = _merge_store_profiles(updates_df, profiles_table)
                stores_df = stores_df.select(
                    "*", build_share_array(collect_categories(stores_df))
                )
                saved_models.save(
                    segment(stores_df, ["store_id"], _drift_features(stores_df), k)[1],
                    batch_id,
                )
        profiles_table.upsert(updates_df, batch_id)

    maintain_ledger(stream, update_model_and_profiles)
    return online_segments(spark, stream.folder)


def online_segments(spark: SparkSession, state_folder: str) -> DataFrame:
    """Assign each store a segment with the latest model of a :func:`stream_online_segments` job."""
    saved_models, profiles_table = _online_state(spark, state_folder)
    if not (saved_models.exists() and profiles_table.exists()):
        return spark.createDataFrame([], _SEGMENT_SCHEMA)
    model = saved_models.load()
    stores_df = profiles_table.read().select(
        "*", build_share_array(categories_from_features(model.scaler.features))
    )
    return model.score(stores_df).select(_SEGMENT_COLUMNS)


def _lazy_inventory_features(stream: SalesStream) -> Callable[[], DataFrame]:
    """Return a memoized loader that aggregates the static inventory once, on first use."""
    return cache(lambda: materialize(inventory_features(stream.warehouse)))


def _online_state(
    spark: SparkSession, state_folder: str
) -> tuple[SavedModels, KeyedTable]:
    profiles_table = KeyedTable(
        spark, f"{state_folder}/profiles", ["store_id"], BY_STORE
    )
    return SavedModels(spark, f"{state_folder}/model"), profiles_table


def _update_model(
    model: SegmentModel,
    updates_df: DataFrame,
    profiles_table: KeyedTable,
    memory: float,
) -> SegmentModel:
    """Return the updated model. Other stores are read only if a cluster gets no updated store."""
    shares = build_share_array(
        sorted(
            {
                *categories_from_features(model.scaler.features),
                *collect_categories(updates_df),
            }
        )
    )
    current_df = updates_df.select("*", shares)
    previous_df = profiles_table.read(matching=updates_df.select("store_id")).select(
        "*", shares
    )
    added_stats, removed_stats = (
        Scaler.fit(df, _drift_features(current_df)) for df in (current_df, previous_df)
    )
    updated_model = model.rescaled(
        model.scaler.exchanged(removed_stats, added_stats)
    ).adapted_to(current_df, memory)
    if (updated_model.sizes > memory * model.sizes).all():
        return updated_model
    return updated_model.revived_on(
        _merge_store_profiles(updates_df, profiles_table).select("*", shares)
    )


def _merge_store_profiles(
    updates_df: DataFrame, profiles_table: KeyedTable
) -> DataFrame:
    if not profiles_table.exists():
        return updates_df
    return (
        profiles_table.read()
        .join(updates_df, "store_id", "left_anti")
        .unionByName(updates_df)
    )


def _drift_features(stores_df: DataFrame) -> list[str]:
    return [*RATIOS, *share_features(stores_df)]

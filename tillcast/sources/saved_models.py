"""Persistence for segment models."""

import logging
import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from tillcast.operators.feature_table import Scaler
from tillcast.operators.segment_model import SegmentModel
from tillcast.sources.keyed_table import KeyedTable

log = logging.getLogger(__name__)

_DOUBLE_LIST = pa.list_(pa.float64())
_SCHEMA = pa.schema(
    {
        "features": pa.list_(pa.string()),
        "means": _DOUBLE_LIST,
        "deviations": _DOUBLE_LIST,
        "n_rows": pa.int64(),
        "centroids": pa.list_(_DOUBLE_LIST),
        "sizes": _DOUBLE_LIST,
    }
)


class SavedModels:
    """Versioned storage for a segment model, with one Parquet row per version."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, keys=[])

    def exists(self) -> bool:
        return self._table.exists()

    def has(self, version: str) -> bool:
        return self._table.has(version)

    def save(self, model: SegmentModel, version: str | None = None) -> None:
        """Save the model as the latest version, unless ``version`` already exists.

        A model with no centroids cannot assign clusters, so it is not saved.
        """
        if not len(model.centroids):
            log.warning(
                "No rows to learn segments from; nothing is saved in %s",
                self._table.path,
            )
            return
        row = vars(model.scaler) | {
            "centroids": model.centroids.tolist(),
            "sizes": model.sizes,
        }
        model_df = self._table.spark.createDataFrame(
            pa.Table.from_pylist([row], _SCHEMA)
        )
        self._table.replace(model_df, version or uuid.uuid4().hex)

    def load(self) -> SegmentModel:
        """Load the latest model version."""
        row = self._table.read().first()
        centroids = np.array(row.centroids).reshape(-1, len(row.features))
        scaler = Scaler(row.features, row.means, row.deviations, row.n_rows)
        return SegmentModel(scaler, centroids, np.array(row.sizes))

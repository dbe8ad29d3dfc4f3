"""Sum fixed-size arrays over a DataFrame by computing and then merging per-partition sums."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BatchSum = Callable[[pa.RecordBatch], np.ndarray]

# Up to this many partial sums are collected directly to the driver, avoiding a shuffle per pass.
_FEW_PARTITIONS = 32


def cell_sums(df: DataFrame, batch_sum: BatchSum, size: int) -> DataFrame:
    """Sum ``batch_sum`` over all Arrow batches, returning one ``total`` per flat index ``cell``."""
    partial_df = _compute_partial_sums(df, batch_sum, size).selectExpr(
        "posexplode(sums) AS (cell, total)"
    )
    return partial_df.groupBy("cell").agg(F.sum("total").alias("total"))


def array_sum(df: DataFrame, batch_sum: BatchSum, size: int) -> np.ndarray:
    """Sum ``batch_sum`` over all Arrow batches into a flat array. ``df`` should be materialised."""
    total = np.zeros(size)
    if df.rdd.getNumPartitions() <= _FEW_PARTITIONS:
        return sum(
            _compute_partial_sums(df, batch_sum, size).toArrow()["sums"].to_numpy(),
            total,
        )
    cells = cell_sums(df, batch_sum, size).toArrow()
    total[cells["cell"].to_numpy()] = cells["total"].to_numpy()
    return total


def _compute_partial_sums(df: DataFrame, batch_sum: BatchSum, size: int) -> DataFrame:
    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = sum(
            (batch_sum(batch).ravel() for batch in batches if len(batch)),
            np.zeros(size),
        )
        yield pa.record_batch({"sums": pa.array([sums])})

    return df.mapInArrow(sum_partition, "sums array<double>")

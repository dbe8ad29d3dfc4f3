"""Partition sizing and skew handling that keep task size bounded as the input grows."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillcast.operators.execution import materialize, shuffle_partitions
from tillcast.operators.lookup import lookup

SKEW_THRESHOLD_ROWS = 200_000

# A sales line takes about 6 bytes on disk and 100 bytes in an aggregation.
_TASK_BYTES = 16 << 20
_SAMPLES_PER_HOT_KEY = 50


@contextmanager
def temporarily(spark: SparkSession, settings: Mapping[str, int]) -> Iterator[None]:
    """Override session settings within the block and restore them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def count_input_splits(table: DataFrame) -> int:
    """Count a table's size-capped input splits. Pass a plain scan, as any shuffle would be run."""
    with temporarily(table.sparkSession, small_task_settings(table.sparkSession)):
        return max(table.select("*").rdd.getNumPartitions(), 1)


def choose_shuffle_partitions(table: DataFrame) -> int:
    """Return the larger of the session's shuffle partition count and the table's split count."""
    return max(shuffle_partitions(table), count_input_splits(table))


@contextmanager
def bounded_tasks(table: DataFrame) -> Iterator[None]:
    """Run the block with capped partition sizes and a shuffle partition count scaled to the table."""
    shuffle_conf = {"spark.sql.shuffle.partitions": choose_shuffle_partitions(table)}
    with temporarily(
        table.sparkSession, small_task_settings(table.sparkSession) | shuffle_conf
    ):
        yield


def split_hot_keys(
    df: DataFrame, keys: Sequence[str], crowded_rows: int = SKEW_THRESHOLD_ROWS
) -> tuple[DataFrame, DataFrame | None]:
    """Split into regular-key rows and hot-key rows. The latter is None if no key is hot.

    Hot keys have about ``crowded_rows`` rows or more and are detected by sampling. Keys must not
    be null. Sampling only affects routing: all rows of a key go to exactly one of the outputs.
    """
    fraction = min(_SAMPLES_PER_HOT_KEY / crowded_rows, 1.0)
    counts = df.select(*keys).sample(fraction, seed=0).groupBy(*keys).count()
    hot_keys = materialize(
        counts.filter(col("count") >= fraction * crowded_rows).toDF(*keys, "_drawn")
    )
    if hot_keys.isEmpty():
        return df, None
    flagged = lookup(df, hot_keys, *keys, how="left")
    is_hot_key = col("_drawn").isNotNull()
    return flagged.filter(~is_hot_key).drop("_drawn"), flagged.filter(is_hot_key).drop(
        "_drawn"
    )


def small_task_settings(spark: SparkSession) -> dict[str, int]:
    """Return settings that cap file split and shuffle read sizes, keeping lower session values."""
    names = [
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    ]
    as_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    return {name: min(as_bytes(spark.conf.get(name)), _TASK_BYTES) for name in names}

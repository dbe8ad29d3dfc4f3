"""Skew-tolerant aggregations, joins and cumulative sums over groups of any size.

Each operation splits a group into as many buckets as there are shuffle partitions, then combines
only one row per bucket. Buckets are derived from row hashes, so assignment is deterministic across
task retries. Keys must not be null; wrap nullable keys in a struct.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tillcast.operators.execution import shuffle_partitions

_CHUNK_BYTES = 1 << 20


def with_group_aggregates(
    rows: DataFrame,
    key: str,
    salt_cols: Sequence[str],
    **aggregates: tuple[Callable[..., Column], Column | str],
) -> DataFrame:
    """Add group aggregates to every row, each specified as ``(F.sum, F.min or F.max, column)``."""
    salted = _with_salt(rows, salt_cols)
    partial_aggs = salted.groupBy(key, "_salt").agg(
        *[
            agg_func(column).alias(name)
            for name, (agg_func, column) in aggregates.items()
        ]
    )
    group_window = Window.partitionBy(key)
    final_aggs = {
        name: agg_func(name).over(group_window)
        for name, (agg_func, _) in aggregates.items()
    }
    return salted.join(partial_aggs.withColumns(final_aggs), [key, "_salt"]).drop(
        "_salt"
    )


def salted_left_join(
    rows: DataFrame, lookup: DataFrame, key: str, salt_cols: Sequence[str]
) -> DataFrame:
    """Left-join a lookup table with unique keys, replicating each row only for salts its key uses."""
    salted = _with_salt(rows, salt_cols)
    salted_lookup = salted.select(key, "_salt").distinct().join(lookup, key)
    return salted.join(salted_lookup, [key, "_salt"], "left").drop("_salt")


def with_shuffled_offset(
    rows: DataFrame,
    key: str,
    id_cols: Sequence[str],
    size: Column,
    output_col: str,
    seed: int = 0,
) -> DataFrame:
    """Add each row's offset: the sum of ``size`` over preceding rows in its randomly ordered group.

    A group's order depends only on ``id_cols`` and the seed, not on the partitioning.
    """
    sort_hash = shiftrightunsigned(xxhash64(lit(seed), key, *id_cols), 32)
    sliced = rows.withColumns(
        {
            "_draw": sort_hash,
            "_slice": shiftright(sort_hash * shuffle_partitions(rows), 32),
            "_size": size,
        }
    )

    def exclusive_cumsum(window) -> Column:
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum("_size").over(running_window) - col("_size")

    slice_sizes = sliced.groupBy(key, "_slice").agg(F.sum("_size").alias("_size"))
    base_offsets = slice_sizes.select(
        key,
        "_slice",
        exclusive_cumsum(Window.partitionBy(key).orderBy("_slice")).alias("_base"),
    )
    local_offset = exclusive_cumsum(
        Window.partitionBy(key, "_slice").orderBy("_draw", *id_cols)
    )
    return sliced.join(base_offsets, [key, "_slice"]).select(
        *rows.columns, (col("_base") + local_offset).alias(output_col)
    )


def into_tiles(
    rows: DataFrame, group: str, block: Column, n_partners: Column
) -> DataFrame:
    """Replicate each row into tiles that pair its block with each of the first ``n_partners`` blocks.

    The ``tile`` column is a struct of the group key and the pair's ``low`` and ``high`` block ids.
    """
    with_block = rows.withColumn("block", block.cast("long"))
    paired = with_block.withColumn(
        "_partner", explode(sequence(lit(0), n_partners - 1))
    )
    block_pair = least("block", "_partner").alias("low"), greatest(
        "block", "_partner"
    ).alias("high")
    return paired.withColumn("tile", struct(group, *block_pair)).drop("_partner")


def map_groups(
    rows: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``func(batch, group_offsets)`` to batches of complete groups, about 1 MB at a time.

    The key must be numeric or a struct of numeric fields. The caller must bound the group size.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        remainder = None
        for batch in batches:
            batch = (
                batch if remainder is None else pa.concat_batches([remainder, batch])
            )
            offsets = _group_offsets(batch[key])
            rows_per_chunk = max(1, len(batch) * _CHUNK_BYTES // batch.nbytes)
            boundaries = np.flatnonzero(
                np.diff(offsets[:-1] // rows_per_chunk, prepend=-1)
            )
            for start, end in zip(boundaries, boundaries[1:]):
                chunk = batch.slice(offsets[start], offsets[end] - offsets[start])
                yield func(chunk, offsets[start : end + 1] - offsets[start])
            remainder = batch.slice(offsets[boundaries[-1]])
        if remainder is not None:
            yield func(remainder, _group_offsets(remainder[key]))

    partitioned = rows.repartition(shuffle_partitions(rows), key).sortWithinPartitions(
        key
    )
    return partitioned.mapInArrow(process_partition, schema)


def _group_offsets(keys: pa.Array) -> np.ndarray:
    fields = keys.flatten() if pa.types.is_struct(keys.type) else [keys]
    key_changed = np.any([np.diff(field.to_numpy()) != 0 for field in fields], axis=0)
    return np.concatenate([[0], np.flatnonzero(key_changed) + 1, [len(keys)]])


def _with_salt(rows: DataFrame, salt_cols: Sequence[str]) -> DataFrame:
    return rows.withColumn(
        "_salt", pmod(xxhash64(*salt_cols), lit(shuffle_partitions(rows)))
    )

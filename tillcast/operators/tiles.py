"""Blockwise comparison of two sets of vectors, without materialising their cross join."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.pandas.types import from_arrow_schema

BLOCK_ROWS = 4096


def map_tiles(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: pa.Schema,
) -> DataFrame:
    """Call ``compare`` once for every pair of left and right blocks within each key.

    Both sides need an ``id``, plus ``left_blocks`` and ``right_blocks``, the number of blocks that
    each side of the key is hash-partitioned into. Each call loads only two blocks, however large
    the key, and should return a summary per row rather than per pair.
    """

    def group_by_tile(df: DataFrame, side: str, other_side: str) -> GroupedData:
        # Re-alias the columns to avoid ambiguous references when both sides come from one table.
        tiled = df.toDF(*df.columns).selectExpr(
            "*",
            f"pmod(xxhash64(id), {side}_blocks) AS {side}_block",
            f"explode(sequence(0L, {other_side}_blocks - 1)) AS {other_side}_block",
        )
        return tiled.drop("left_blocks", "right_blocks").groupBy(
            *keys, "left_block", "right_block"
        )

    def compare_blocks(left_block: pa.Table, right_block: pa.Table) -> pa.Table:
        if not len(left_block) or not len(right_block):
            return schema.empty_table()
        return compare(left_block, right_block).cast(schema)

    tiles = group_by_tile(left, "left", "right").cogroup(
        group_by_tile(right, "right", "left")
    )
    return tiles.applyInArrow(compare_blocks, from_arrow_schema(schema))

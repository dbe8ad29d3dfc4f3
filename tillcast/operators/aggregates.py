"""Sums, exact distinct counts and row numbers that never send a large group to a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    grouping,
    inline,
    lit,
    shiftright,
    spark_partition_id,
    when,
)

from tillcast.operators.execution import materialize


def sum_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and sum all other columns, preserving their names."""
    totals = [
        F.sum(column).alias(column) for column in df.columns if column not in keys
    ]
    return df.groupBy(*keys).agg(*totals)


def when_grouped_by(key: str, aggregate: Column) -> Column:
    """Return ``aggregate`` for grouping sets that include ``key``, and null otherwise."""
    return when(grouping(key) == 0, aggregate)


def aggregate_to_rows(df: DataFrame, agg_structs: Sequence[Column]) -> DataFrame:
    """Return one row per struct of aggregates in a single pass, even if the input is empty."""
    return df.agg(array(*agg_structs).alias("rows")).select(inline("rows"))


def bitmap_word(value: Column) -> Column:
    """Return the index of the 64-bit bitmap word that contains the integer ``value``."""
    return shiftright(value, 6)


def bitmap_bit(value: Column) -> Column:
    """Return the single-bit mask for ``value`` within its :func:`bitmap_word`."""
    return call_function(
        "shiftleft", lit(1).cast("long"), value.bitwiseAND(63).cast("int")
    )


def count_distinct_bits(bits: Column | str) -> Column:
    """Return an aggregate that counts the distinct bits set across rows.

    Grouping by :func:`bitmap_word` and summing the counts gives an exact distinct count of integers.
    Dense values such as days or sequential ids shuffle up to 64 times fewer rows than with
    ``count(DISTINCT)``, and sparse values shuffle no more. A hot key is spread across as many tasks
    as it has bitmap words.
    """
    return coalesce(bit_count(bit_or(bits)), lit(0)).cast("long")


def collect_distinct_up_to(df: DataFrame, column: str, at_most: int) -> list | None:
    """Collect a column's sorted distinct non-null values, or None if there are over ``at_most``."""
    rows = df.select(column).dropna().distinct().limit(at_most + 1).collect()
    return sorted(row[0] for row in rows) if len(rows) <= at_most else None


def with_position(df: DataFrame, *order_by: str) -> DataFrame:
    """Add ``position``, a 1-based global row number, by numbering each range partition separately."""
    ranged_df = materialize(df).repartitionByRange(*order_by)
    ranged_df = materialize(ranged_df.withColumn("_range", spark_partition_id()))
    sizes = dict(ranged_df.groupBy("_range").count().collect())
    offsets = list(
        accumulate((sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0)
    )
    row_number = F.row_number().over(Window.partitionBy("_range").orderBy(*order_by))
    return ranged_df.withColumn(
        "position", lit(offsets)[col("_range")] + row_number
    ).drop("_range")

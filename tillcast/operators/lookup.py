"""Fact-to-dimension joins that handle large dimensions and skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import BooleanType, DateType, NumericType

from tillcast.operators.aggregates import bitmap_bit, bitmap_word, sum_by
from tillcast.operators.execution import shuffle_partitions

MAX_BROADCAST_BYTES = 256 << 20
MAX_BROADCAST_WORDS = 1 << 20

# Spark estimates sizes from compressed files. In memory, rows may be larger by this factor.
_MEMORY_EXPANSION_FACTOR = 64
_ROW_OVERHEAD, _FIELD_BYTES = 32, 8

# At this ratio, a key with a third of all rows gives a task under three times the average load.
_PARTITIONS_PER_SALT, _MIN_SALTS = 8, 16
_MAX_HOT_KEYS = 10_000


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    *keys: str,
    how: str = "inner",
    additive: Sequence[str] = (),
    max_bytes: int = MAX_BROADCAST_BYTES,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Join batch or streaming facts to a dimension that has one row per key.

    The dimension is broadcast, which avoids shuffling the facts, if its size is within
    ``spark.sql.autoBroadcastJoinThreshold`` and it takes at most ``max_bytes`` in memory.
    Otherwise a salted shuffle join is used. If the caller only sums some ``additive`` columns,
    batch facts are pre-aggregated by all the other columns before that join.

    Salting replicates the dimension many times. Given a ``probe``, a table that is cheap to scan
    and has roughly the facts' key distribution, only its hot keys are salted and replicated.
    """
    if fits_a_broadcast(dimension, max_bytes):
        return facts.join(broadcast(dimension), list(keys), how)
    if additive and not facts.isStreaming:
        facts = sum_by(facts, facts.drop(*additive).columns)
    # Without the hint, Spark might underestimate the size and broadcast anyway.
    return _salted_join(facts, dimension.hint("merge"), keys, how, probe)


def with_membership(
    facts: DataFrame, members: DataFrame, key: str, flag_column: str
) -> DataFrame:
    """Add a boolean ``flag_column`` that marks whether each fact's integer key is in ``members``.

    The members are encoded as a bitmap, which has up to 64 times fewer rows, and never more. It is
    broadcast unless it exceeds :data:`MAX_BROADCAST_WORDS` or the session disables broadcasts.
    """
    word = bitmap_word(col(key)).alias("_word")
    bit = bitmap_bit(col(key))
    facts = facts.select("*", word)
    bitmap = members.groupBy(word).agg(bit_or(bit).alias("_bits"))
    is_broadcast_enabled = members.sparkSession._jconf.autoBroadcastJoinThreshold() > 0
    if is_broadcast_enabled and bitmap.count() <= MAX_BROADCAST_WORDS:
        joined = facts.join(broadcast(bitmap), "_word", "left")
    else:
        joined = _salted_join(facts, bitmap.hint("merge"), ("_word",), "left")
    is_member = coalesce(col("_bits").bitwiseAND(bit) != 0, lit(False))
    return joined.withColumn(flag_column, is_member).drop("_word", "_bits")


def fits_a_broadcast(
    dimension: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> bool:
    """Check whether the dimension can be broadcast. Scans it only if plan statistics are inconclusive."""
    threshold = dimension.sparkSession._jconf.autoBroadcastJoinThreshold()
    estimated_bytes = (
        dimension._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    if estimated_bytes <= threshold:
        return (
            estimated_bytes * _MEMORY_EXPANSION_FACTOR <= max_bytes
            or _estimate_memory_bytes(dimension) <= max_bytes
        )
    # A checkpoint inherits the size estimate of its entire lineage.
    may_be_overestimated = threshold > 0 and not dimension.inputFiles()
    return may_be_overestimated and _estimate_memory_bytes(dimension) <= min(
        threshold, max_bytes
    )


def _salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: tuple[str, ...],
    how: str,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Join with a salt that spreads hot keys over tasks; AQE splits any partitions still skewed.

    The salt is a hash of the fact row, so a retried task sends every row to the same partition. It
    reads every column of the facts, so drop wide ones that are not needed first.
    """
    n_partitions = shuffle_partitions(facts)
    n_salts = lit(max(n_partitions // _PARTITIONS_PER_SALT, _MIN_SALTS)).cast("long")
    if probe is not None:
        n_salts = when(_is_hot_key(probe, keys, n_partitions), n_salts).otherwise(1)
    salted = facts.withColumn("_salt", pmod(xxhash64(*facts.columns), n_salts))
    replicated = dimension.withColumn("_salt", explode(sequence(lit(0), n_salts - 1)))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def _is_hot_key(rows: DataFrame, keys: tuple[str, ...], n_partitions: int) -> Column:
    """Match every key with over half an average partition's rows, allowing a few false positives."""
    key_hash = xxhash64(*keys)
    min_support = 1 / min(2 * n_partitions, _MAX_HOT_KEYS)
    return key_hash.isin(
        rows.select(key_hash.alias("key")).freqItems(["key"], min_support).first()[0]
    )


def _estimate_memory_bytes(df: DataFrame) -> int:
    lengths = [
        F.sum(octet_length(col(field.name).cast("string")))
        for field in df.schema
        if not isinstance(field.dataType, NumericType | BooleanType | DateType)
    ]
    n_rows, *variable_bytes = df.agg(count("*"), *lengths).first()
    fixed_row_bytes = _ROW_OVERHEAD + _FIELD_BYTES * len(df.columns)
    return n_rows * fixed_row_bytes + sum(filter(None, variable_bytes))

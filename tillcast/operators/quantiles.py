"""Exact quantiles per group, without collecting a group's values in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, percentile_approx, struct

from tillcast.functions.expressions import sql_double
from tillcast.operators.execution import materialize
from tillcast.operators.lookup import lookup

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, float] = QUARTILES,
    sketch_accuracy: int = 10_000,
    interpolate: bool = True,
) -> DataFrame:
    """Compute each key's count ``n`` and linearly interpolated quantiles of non-null ``value``.

    Without ``interpolate``, quantile ``p`` is the ``ceil(p * n)``-th smallest value.

    Spark's ``percentile`` keeps all of a group's values in one buffer. Here a sketch defines a
    narrow bucket around each quantile. Only buckets that contain a target rank are sorted; the
    others are just counted. The sketch's accuracy affects the bucket width, never the result.
    """
    values = df.select(struct(*keys).alias("key"), "value").filter("value IS NOT NULL")
    margin = 2 / sketch_accuracy
    probabilities = [
        min(max(p + offset, 0.0), 1.0)
        for p in quantiles.values()
        for offset in (-margin, margin)
    ]
    boundaries = materialize(
        values.groupBy("key").agg(
            count("*").alias("n"),
            percentile_approx("value", probabilities, sketch_accuracy).alias("cuts"),
        )
    )
    # A value equal to a boundary gets its own bucket, so heavy ties do not inflate adjacent ones.
    bucket_sql = (
        "aggregate(cuts, 0, (i, cut) -> i + int(cut < value) + int(cut <= value))"
    )
    value_counts = values.groupBy("key", "value").agg(count("*").alias("copies"))
    bucketed = (
        lookup(value_counts, boundaries, "key")
        .withColumn("slice", expr(bucket_sql))
        .drop("cuts")
    )

    target_ranks = {
        name: (
            f"({sql_double(p)} * (n - 1))"
            if interpolate
            else f"greatest(ceil({p}BD * n) - 1, 0)"
        )
        for name, p in quantiles.items()
    }
    rank_conditions = [
        f"({rank} > below - 1 AND {rank} < below + copies)"
        for rank in target_ranks.values()
    ]
    target_buckets = (
        bucketed.groupBy("key", "n", "slice")
        .agg(F.sum("copies").alias("copies"))
        .withColumn("below", _preceding_count(["key"], "slice"))
        .filter(" OR ".join(rank_conditions))
        .select("key", "slice", "below")
    )
    ranked = lookup(bucketed, materialize(target_buckets), "key", "slice").withColumn(
        "rank", col("below") + _preceding_count(["key", "slice"], "value")
    )
    columns = [_value_at_rank(rank).alias(name) for name, rank in target_ranks.items()]
    return ranked.groupBy("key", "n").agg(*columns).select("key.*", "n", *quantiles)


def _preceding_count(keys: list[str], order_column: str) -> Column:
    window = (
        Window.partitionBy(*keys)
        .orderBy(order_column)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("copies").over(window) - col("copies")


def _value_at_rank(rank_sql: str) -> Column:
    """Aggregate to the value at a fractional rank, given the first ``rank`` of each nearby value."""
    low, high = (
        f"max(if(rank <= {round_fn}({rank_sql}), value, NULL))"
        for round_fn in ("floor", "ceil")
    )
    return expr(f"{low} + ({high} - {low}) * ({rank_sql} - floor({rank_sql}))")
